"""What a job has finished, as a short list of entries beside its tables.

An entry is written as one new file, after everything that it names. So a reader finds the state
before a change or the one after it, and a run that stops halfway changes nothing. The newest entry
counts; older ones stay. One job at a time may add to a ledger.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ENTRIES = "number bigint, entry string"


def read_json_if_saved(spark: SparkSession, schema: str | T.StructType, path: str) -> DataFrame | None:
    """The JSON lines saved under ``path``, or None when there is no such path."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _newest(spark: SparkSession, folder: str) -> tuple[int, dict | None]:
    entries = read_json_if_saved(spark, _ENTRIES, os.path.join(folder, "ledger"))
    row = entries and entries.orderBy(F.desc("number")).first()
    return (row["number"], json.loads(row["entry"])) if row else (0, None)


def latest(spark: SparkSession, folder: str) -> dict | None:
    """The newest entry of the ledger in ``folder``, or None when nothing has been finished there."""
    return _newest(spark, folder)[1]


def record(spark: SparkSession, folder: str, entry: dict) -> None:
    """Add an entry, which counts from now on."""
    number = _newest(spark, folder)[0] + 1
    (spark.createDataFrame([(number, json.dumps(entry))], _ENTRIES).coalesce(1)
     .write.mode("append").json(os.path.join(folder, "ledger")))
