"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read again, so a stopped run
loses one stage at most. ``run`` applies all of them to the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.bytelevel import tokenizer_file
from encore.llm.line_quality import keep_good
from encore.llm.near_duplicates import drop_near_duplicates
from encore.llm.packing import pack
from encore.llm.quality_rules import keep_passing
from encore.llm.tables import Scratch, read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines a model trained on the labels finds bad."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def documents_within_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents beyond the risk-controlled cutoffs of the quality rules."""
    return keep_passing(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents' token ids into windows of 2048; the ids come with each piece."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", documents_within_rules),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
