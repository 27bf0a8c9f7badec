"""A decision tree that predicts the listening context from time and audio features.

One model is trained for all listeners. MLlib fits trees from distributed split statistics,
so the training rows are never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.enrich import nan_to_null

TIME_FEATURES = ["hour", "weekday"]
TRAINING_ROWS = 5_000_000
AUDIO_FEATURES = ["energy", "tempo", "danceability", "valence"]


def feature_columns(df: DataFrame) -> list[str]:
    """hour and weekday, then whichever of energy, tempo, danceability and valence exist."""
    return TIME_FEATURES + [c for c in AUDIO_FEATURES if c in df.columns]


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with every feature present (NaN counts as missing), their types unchanged."""
    cond = F.lit(True)
    for c in features:
        cond = cond & nan_to_null(F.col(c).cast("double")).isNotNull()
    return df.where(cond)


def train_context_predictor(labelled: DataFrame, max_depth: int = 5, max_bins: int = 256,
                            seed: int = 42, features: Sequence[str] | None = None,
                            max_rows: int = TRAINING_ROWS) -> PipelineModel:
    """Fit the tree on rows with every feature present; an empty training set is an error.

    ``labelled`` carries the features and a ``context`` label. The returned model adds
    ``predicted_context``. Fitting passes over the rows several times (label index, split
    candidates, one pass per tree level), so only the feature and label columns are kept, in
    memory and spilling to disk, for the duration of the fit. That copy is spread over the
    configured shuffle partitions (at least one per core), so every pass runs on the whole
    cluster even when the input arrives in a few large partitions. Of more than ``max_rows`` rows
    about that many are sampled: a tree this shallow gains nothing from more.
    """
    features = list(features or feature_columns(labelled))
    spark = labelled.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    rows = complete_rows(labelled, features).where(F.col("context").isNotNull()).select(*features, "context")
    found = rows.count()
    if found > max_rows:
        rows = rows.sample(max_rows / found, seed)
    rows = (rows.repartition(parts)
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _fit(rows, features, max_depth, max_bins, seed)
    finally:
        rows.unpersist()


def _fit(rows: DataFrame, features: list[str], max_depth: int, max_bins: int, seed: int) -> PipelineModel:
    if rows.limit(1).count() == 0:
        raise ValueError("no complete row to train the context predictor on")
    indexer = StringIndexer(inputCol="context", outputCol="_label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                                  rawPredictionCol="_raw", probabilityCol="_probability",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)
    fitted = Pipeline(stages=[indexer, assembler, tree]).fit(rows)
    labels = fitted.stages[0].labels
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_context", labels=labels)
    return PipelineModel(stages=[fitted.stages[1], fitted.stages[2], to_label])


def predict_context(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_context``; every feature the model was trained on must be present."""
    assembler = model.stages[0]
    missing = [c for c in assembler.getInputCols() if c not in rows.columns]
    if missing:
        raise ValueError(f"prediction needs feature columns {missing}")
    return model.transform(rows).drop("_features", "_raw", "_probability", "_prediction")
