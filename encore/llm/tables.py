"""Reading the corpus tables and keeping intermediate ones in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import work_dir


class Scratch:
    """One run's intermediate tables, written to a new folder under the session's shared root.

    Writing a table and reading it back cuts the lineage: a lost executor costs the tasks it was
    running, never the steps before. Spark's own cleaner or the folder's owner removes them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self._made = spark, work_dir(spark, job), 0

    def save(self, table: DataFrame, name: str) -> DataFrame:
        self._made += 1
        path = f"{self.folder}/{self._made:02d}-{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
