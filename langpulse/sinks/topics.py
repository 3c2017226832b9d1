"""Publishing rows as messages on file-backed topics.

A topic root holds one folder per topic (``topic=<name>``) of Parquet files
with Kafka's record columns: key and value bytes and a timestamp, plus the
source line a message came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_records(messages: DataFrame, key: str | None = None) -> DataFrame:
    """Rows of (topic, key, value, timestamp, ...) ready to publish; value is text."""
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    extra = [c for c in messages.columns if c not in ("topic", "value", key)]
    return messages.select(
        "topic", k.alias("key"), F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"), *extra,
    )


def publish(messages: DataFrame, topics_root: str, key: str | None = None) -> None:
    """Append messages (columns topic, value, optional key) to their topics."""
    as_records(messages, key).write.mode("append").partitionBy("topic").parquet(topics_root)


def write_to_kafka(messages: DataFrame, servers: str, key: str | None = None) -> None:
    """Publish to Kafka, one topic per row. Needs the Kafka connector on the classpath."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    messages.select("topic", k.alias("key"), F.col("value").cast("string").alias("value")).write.format(
        "kafka"
    ).option("kafka.bootstrap.servers", servers).save()


def read_published(spark: SparkSession, topics_root: str) -> DataFrame:
    return spark.read.parquet(topics_root)
