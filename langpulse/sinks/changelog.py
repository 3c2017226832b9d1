"""Changelogs: keyed messages of changed groups, one folder per micro-batch.

Spark's file sinks refuse update mode, so each micro-batch's changed groups
are written by ``foreachBatch`` into ``batch_id=<n>``, replacing that folder.
A retried batch therefore rewrites the same rows instead of adding copies.
The current value of a key is its message with the highest batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langpulse.session import path_exists


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing (key, value) rows of one batch idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
        ).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


CHANGELOG_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
     T.StructField("batch_id", T.LongType())]
)


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """All messages; none where no micro-batch has published yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], CHANGELOG_SCHEMA)
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(folder)


def latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """The value of each key's latest message (NULL keys form one key)."""
    return read_changelog(spark, folder).groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
