"""The connected flow from dump lines to running counts, each stage a stream of its own.

1. Dump lines are parsed once and published: messages to the Users, Question
   and Post topics, unreadable lines to a quarantine.
2. The published Users and Question messages are joined into the activity topic.
3. Both running counts follow the activity topic and publish what changed.

Every stage reads what the stage before has stored and keeps its progress in
its own checkpoint, so any of them can stop and go on without losing or
repeating a message, and the result does not depend on how lines were cut into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langpulse.operators.posts import QUESTION_TOPIC, USERS_TOPIC
from langpulse.sources.tables import stream_path
from langpulse.streaming.activity_stream import start_activity_join
from langpulse.streaming.common import FILES_PER_TRIGGER, run_to_end, with_trigger
from langpulse.streaming.dump_ingest import dump_outputs
from langpulse.streaming.running_counts import (
    activity_stream_rows, current_location_counts, current_tag_counts, location_changelog, start_changelog, tag_changelog,
)

LOCATION_COUNTS_TOPIC, TAG_COUNTS_TOPIC = "UserLocation_Counts", "TagLocation_Counts"

#: The log that dumps are published to: topic records, and rejects with their source and line.
DUMP_LOG_SCHEMA = ("partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, source STRING, line STRING, "
                   "output STRING, topic STRING")


def dump_log(post_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """One log row per line that is no wrapper. A line's id is its offset, so publishing again gives the same records."""
    is_row = F.col("kind") == "row"
    return dump_outputs(post_lines, user_lines).select(
        F.lit(0).alias("partition"), F.col("line_id").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.when(~is_row, F.col("source")).alias("source"), "line",
        F.when(is_row, "topics").otherwise("rejects").alias("output"), "topic")


def publish_dumps(post_lines: DataFrame, user_lines: DataFrame, out: str) -> None:
    """Append both dumps to the log at ``out`` in one pass over each."""
    dump_log(post_lines, user_lines).write.mode("append").partitionBy("output", "topic").parquet(out)


def start_publishing(post_lines: DataFrame, user_lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Publish streams of dump lines to the log at ``out`` as they land."""
    writer = dump_log(post_lines, user_lines).writeStream.format("parquet").outputMode("append").partitionBy(
        "output", "topic").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()


def read_dump_log(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(DUMP_LOG_SCHEMA).parquet(out)


def dump_topic(spark: SparkSession, out: str, topic: str, stream: bool = False,
               max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The records of one topic of the log; only that topic's files are read."""
    if stream:
        log = spark.readStream.schema(DUMP_LOG_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(
            stream_path(spark, out))
    else:
        log = read_dump_log(spark, out)
    return log.filter((F.col("output") == "topics") & (F.col("topic") == topic)).select(
        "partition", "offset", "timestamp", "key", "value")


def run_dump_flow(spark: SparkSession, post_lines: DataFrame, user_lines: DataFrame, out: str) -> None:
    """Bring all stages up to date with the lines that have landed; call it again for those that land later."""
    log, activity, checkpoints = f"{out}/log", f"{out}/activity", f"{out}/checkpoints"
    run_to_end(start_publishing(post_lines, user_lines, log, f"{checkpoints}/publish"))
    users, questions = (dump_topic(spark, log, topic, stream=True) for topic in (USERS_TOPIC, QUESTION_TOPIC))
    run_to_end(start_activity_join(users, questions, activity, f"{checkpoints}/activity"))
    run_to_end(*[start_changelog(changes(activity_stream_rows(spark, activity)), f"{out}/{topic}", f"{checkpoints}/{topic}", None)
                 for topic, changes in ((LOCATION_COUNTS_TOPIC, location_changelog), (TAG_COUNTS_TOPIC, tag_changelog))])


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """topic, USERLOCATION, Tag and count of the latest message per key of both count topics."""
    places = current_location_counts(spark, f"{out}/{LOCATION_COUNTS_TOPIC}").select(
        F.lit(LOCATION_COUNTS_TOPIC).alias("topic"), "USERLOCATION", F.lit(None).cast("string").alias("Tag"),
        F.col("LocationCount").alias("count"))
    return places.unionByName(current_tag_counts(spark, f"{out}/{TAG_COUNTS_TOPIC}").select(
        F.lit(TAG_COUNTS_TOPIC).alias("topic"), "USERLOCATION", "Tag", F.col("TagCountByLocation").alias("count")))
