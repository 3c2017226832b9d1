"""Streaming jobs run to the end of their input, returning what they stored.

Each run takes a new folder under the shared root for its outputs and
checkpoints, reads its topics from the earliest record, processes all
available records and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.schemas import ACTIVITY_SCHEMA
from langpulse.session import run_dir
from langpulse.sinks.changelog import latest_values
from langpulse.sources.tables import read_table_stream, table_path
from langpulse.sources.topics import read_topic
from langpulse.streaming import dump_flow, dump_ingest, log_relay, weekly_trend
from langpulse.streaming.activity_stream import start_activity_stream
from langpulse.streaming.common import FILES_PER_TRIGGER, run_to_end
from langpulse.streaming.replay import replay
from langpulse.streaming.running_counts import (
    activity_stream_rows, current_location_counts, current_tag_counts, start_changelog, tag_changelog,
)


def read_activity_topic(spark: SparkSession, topic: str) -> DataFrame:
    records = read_topic(spark, topic)
    return records.select(F.from_json(F.col("value").cast("string"), ACTIVITY_SCHEMA).alias("a")).select("a.*")


def activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the continuous join over both topics; returns the stored activity rows."""
    out = run_dir(spark, "activity_stream")
    run_to_end(start_activity_stream(
        spark, table_path(tables_dir, "user_records"), table_path(tables_dir, "question_records"),
        f"{out}/activity", f"{out}/checkpoint",
    ))
    return read_activity_topic(spark, f"{out}/activity")


def _replayed(spark: SparkSession, tables_dir: str, job: str):
    return replay(spark, table_path(tables_dir, "user_records"), table_path(tables_dir, "question_records"),
                  run_dir(spark, job))


def activity_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new generation of the activity stream and both counts; returns its activity rows."""
    gen = _replayed(spark, tables_dir, "activity_replay")
    return read_activity_topic(spark, gen.activity_topic)


def running_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published count per location after the streams have caught up."""
    gen = _replayed(spark, tables_dir, "running_counts")
    return current_location_counts(spark, f"{gen.counts}/locations")


def running_tag_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    gen = _replayed(spark, tables_dir, "running_counts")
    return current_tag_counts(spark, f"{gen.counts}/tags")


def tag_counts_tag_keyed_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag counts published keyed by tag alone: the latest message per tag hides
    every other location's count for that tag."""
    out = run_dir(spark, "tag_counts_tag_keyed")
    run_to_end(start_activity_stream(
        spark, table_path(tables_dir, "user_records"), table_path(tables_dir, "question_records"),
        f"{out}/activity", f"{out}/checkpoints/activity",
    ))
    run_to_end(start_changelog(tag_changelog(activity_stream_rows(spark, f"{out}/activity"), key_by_tag_only=True),
                               f"{out}/tags", f"{out}/checkpoints/tags", None))
    v = latest_values(spark, f"{out}/tags")
    return v.select(
        F.col("key").alias("Tag"),
        F.from_json("value", "USERLOCATION STRING, Tag STRING, TagCountByLocation BIGINT").alias("m"),
    ).select("Tag", "m.USERLOCATION", "m.TagCountByLocation")


def dump_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "dump_incremental_ingest")
    run_to_end(dump_ingest.start_dump_ingest(
        spark, read_table_stream(spark, tables_dir, "post_xml"), read_table_stream(spark, tables_dir, "user_xml"),
        out, f"{out}/checkpoint",
    ))
    return dump_ingest.published_messages(spark, out)


def dump_to_running_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish both dumps, join the published topics and keep both running counts under ``out``, a new folder by default.

    With the folder of an earlier run, only lines that have landed since are processed.
    """
    out = out or run_dir(spark, "dump_to_running_counts")
    dump_flow.run_dump_flow(spark, read_table_stream(spark, tables_dir, "post_xml"),
                            read_table_stream(spark, tables_dir, "user_xml"), out)
    return dump_flow.current_counts(spark, out)


def weekly_tag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "weekly_tag_trend")
    questions = read_topic(spark, table_path(tables_dir, "question_records"), stream=True,
                           max_files_per_trigger=FILES_PER_TRIGGER)
    run_to_end(weekly_trend.start_weekly_trend(spark, questions, f"{out}/weeks", f"{out}/checkpoint"))
    return weekly_trend.current_weekly_trend(spark, f"{out}/weeks")


def log_relay_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "log_relay_ingest")
    run_to_end(log_relay.start_log_relay(spark, read_table_stream(spark, tables_dir, "log_batches"), out,
                                         f"{out}/checkpoint"))
    return log_relay.relayed_events(spark, out)


def log_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "log_archive_files")
    run_to_end(log_relay.start_log_archive(spark, read_table_stream(spark, tables_dir, "log_batches"),
                                           f"{out}/archive", f"{out}/checkpoint"))
    return spark.read.text(f"{out}/archive").select(F.col("value").alias("body"))
