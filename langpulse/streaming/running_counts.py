"""All-time running counts over the activity topic, published as changelogs.

Two queries run side by side over the same topic: rows per location, and
tag pieces per (location, tag). Each trigger publishes only the groups that
changed, keyed by the location, or by the location and tag together. State
never expires: totals cover all time. Each query resumes from its own
checkpoint.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langpulse.operators.activity import location_counts, tag_location_counts
from langpulse.schemas import ACTIVITY_SCHEMA
from langpulse.sinks.changelog import batch_writer, latest_values
from langpulse.sources.topics import kafka_location, open_topic
from langpulse.streaming.common import start_query, use_rocksdb_state, with_trigger


def activity_stream_rows(spark: SparkSession, activity_topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    records = open_topic(spark, activity_topic, stream=True, max_files_per_trigger=max_files_per_trigger)
    return records.select(F.from_json(F.col("value").cast("string"), ACTIVITY_SCHEMA).alias("a")).select("a.*")


def location_changelog(act: DataFrame) -> DataFrame:
    counts = location_counts(act)
    return counts.select(
        F.col("USERLOCATION").alias("key"), F.to_json(F.struct("USERLOCATION", "LocationCount")).alias("value")
    )


def tag_changelog(act: DataFrame, key_by_tag_only: bool = False) -> DataFrame:
    """Changed (location, tag) counts. ``key_by_tag_only`` keys messages by the tag
    alone, as older consumers did; a reader keeping the latest message per key
    then sees one location per tag."""
    counts = tag_location_counts(act)
    key = F.col("Tag") if key_by_tag_only else F.to_json(F.struct("USERLOCATION", "Tag"))
    return counts.select(key.alias("key"), F.to_json(F.struct("USERLOCATION", "Tag", "TagCountByLocation")).alias("value"))


def start_changelog(changes: DataFrame, out: str, checkpoint: str, name: str | None, available_now: bool = True,
                    processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Publish changed groups each trigger: to Kafka for ``kafka://servers/topic``
    (its sink takes update mode directly), else into per-batch folders."""
    kafka = kafka_location(out)
    if kafka:
        writer = (
            changes.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
            .writeStream.format("kafka").outputMode("update")
            .option("kafka.bootstrap.servers", kafka[0]).option("topic", kafka[1])
            .option("checkpointLocation", checkpoint)
        )
    else:
        writer = (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(batch_writer(out))
        )
    if name:
        writer = writer.queryName(name)
    return start_query(changes.sparkSession, with_trigger(writer, available_now, processing_time), state_partitions)


def start_running_counts(spark: SparkSession, activity_topic: str, out_root: str, checkpoint_root: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both count queries; their changelogs land in ``out_root/locations`` and ``out_root/tags``.

    With ``out_root`` of the form ``kafka://servers/prefix``, they go to the
    Kafka topics ``prefix-locations`` and ``prefix-tags``.
    """
    use_rocksdb_state(spark)
    sep = "-" if kafka_location(out_root) else "/"
    loc = start_changelog(
        location_changelog(activity_stream_rows(spark, activity_topic, max_files_per_trigger)),
        f"{out_root}{sep}locations", f"{checkpoint_root}/locations", None, available_now, processing_time,
        state_partitions,
    )
    tags = start_changelog(
        tag_changelog(activity_stream_rows(spark, activity_topic, max_files_per_trigger)),
        f"{out_root}{sep}tags", f"{checkpoint_root}/tags", None, available_now, processing_time,
        state_partitions,
    )
    return loc, tags


def current_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    v = latest_values(spark, folder)
    return v.select(F.from_json("value", "USERLOCATION STRING, LocationCount BIGINT").alias("m")).select("m.*")


def current_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    v = latest_values(spark, folder)
    return v.select(
        F.from_json("value", "USERLOCATION STRING, Tag STRING, TagCountByLocation BIGINT").alias("m")
    ).select("m.*")


def main(argv: list[str] | None = None) -> None:
    """Run both count queries as a long-lived job until stopped."""
    p = argparse.ArgumentParser(description="Running location and tag counts over the activity topic")
    p.add_argument("--activity-topic", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--trigger", default="10 seconds")
    p.add_argument("--state-partitions", type=int, default=None)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("running-counts").getOrCreate()
    start_running_counts(spark, a.activity_topic, a.out, a.checkpoints, available_now=False, processing_time=a.trigger,
                         state_partitions=a.state_partitions)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
