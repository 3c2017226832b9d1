"""Unpacking relayed HTTP log batches into events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langpulse.functions.json_fields import one_json_value, text_at


def parse_batches(batches: DataFrame) -> DataFrame:
    """Each batch with its events parsed, or NULL events when the payload is not a JSON array."""
    return batches.withColumn("_events", one_json_value(F.col("payload"), T.ArrayType(T.VariantType())))


def batch_events(parsed: DataFrame) -> DataFrame:
    """One row per element: its 1-based position, header host and timestamp, and body.

    What is missing or no string is NULL, also where an element is no object.
    """
    return parsed.filter(F.col("_events").isNotNull()).select(
        "batch_id", F.posexplode("_events").alias("_pos", "_e")
    ).select(
        "batch_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        text_at(F.col("_e"), "$.headers.host").alias("host"),
        text_at(F.col("_e"), "$.headers.timestamp").alias("header_ts"),
        text_at(F.col("_e"), "$.body").alias("body"),
    )


def batch_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_events").isNull()).select("batch_id", "sent_at", "payload")
