"""Topics: append-only logs of (key, value) byte records.

A topic is either a Kafka topic or a folder of Parquet files holding the
columns a Kafka source yields (partition, offset, timestamp, key, value).
The same readers serve batch and streaming; typed streams declare a fixed
projection of a topic's JSON values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.functions.json_fields import json_object_map, typed_field
from langpulse.schemas import QUESTION_STREAM_FIELDS, TOPIC_SCHEMA, USER_STREAM_FIELDS
from langpulse.sources.tables import stream_path


def read_topic(spark: SparkSession, path: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """All records of a file-backed topic from its earliest record."""
    if not stream:
        return spark.read.schema(TOPIC_SCHEMA).parquet(path)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, stream: bool = True,
                     starting: str = "earliest") -> DataFrame:
    """A Kafka topic from its earliest offset. Needs the Kafka connector on the classpath."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


KAFKA_SCHEME = "kafka://"


def kafka_location(location: str) -> tuple[str, str] | None:
    """(bootstrap servers, topic) of a ``kafka://host:port[,host:port]/topic`` location, else None."""
    if not location.startswith(KAFKA_SCHEME):
        return None
    servers, _, topic = location[len(KAFKA_SCHEME):].partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://servers/topic, got {location!r}")
    return servers, topic


def open_topic(spark: SparkSession, location: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic by location: ``kafka://servers/topic`` or a folder of Parquet records.

    Both give the Kafka source's columns, read from the earliest record.
    """
    kafka = kafka_location(location)
    if kafka:
        return read_kafka_topic(spark, kafka[0], kafka[1], stream=stream).select(
            "partition", "offset", "timestamp", "key", "value"
        )
    return read_topic(spark, location, stream=stream, max_files_per_trigger=max_files_per_trigger)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes decoded as UTF-8 text; NULL stays NULL."""
    return records.select(
        "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def preview(records: DataFrame, n: int = 10) -> DataFrame:
    """The first n records of a topic, by (offset, partition)."""
    return decode_records(records).orderBy("offset", "partition").limit(n)


def _typed(records: DataFrame, fields) -> DataFrame:
    """Each message parsed once. The typed fields come out of a one-row
    generator, so that filters on them (a join's NOT NULL on the key, for
    instance) run after the parse rather than being pushed below it, where
    each condition would parse the message again."""
    parsed = json_object_map(F.col("value").cast("string"))
    cols: list[Column] = [typed_field(F.col("_fields"), n, t) for n, t in fields]
    return records.select(
        "partition", "offset", F.col("timestamp").alias("record_ts"), parsed.alias("_fields")
    ).select("partition", "offset", "record_ts", F.inline(F.array(F.struct(*cols))))


def typed_question_stream(records: DataFrame) -> DataFrame:
    """The questions stream: Id, PostTypeId, CreationDate, ViewCount, OwnerUserId, Tags.

    One row per record, malformed ones included (with NULL fields). Ids are
    64-bit so that real ids beyond the 32-bit range survive.
    """
    return _typed(records, QUESTION_STREAM_FIELDS)


def typed_user_stream(records: DataFrame) -> DataFrame:
    """The users stream: Id, Reputation (32-bit), LastAccessDate, Location."""
    return _typed(records, USER_STREAM_FIELDS)
