"""Weekly tag mentions by record time, kept as a changelog of changed weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langpulse.functions.tags import explode_tags
from langpulse.sinks.changelog import latest_values
from langpulse.sources.topics import typed_question_stream
from langpulse.streaming.common import use_rocksdb_state
from langpulse.streaming.running_counts import start_changelog

# Weeks start on Mondays: 1970-01-05 is the first Monday after the epoch,
# four days in, and 2024-01-01 falls on the same weekly grid.
WEEK_OFFSET = "4 days"


def weekly_mentions(questions: DataFrame) -> DataFrame:
    """Tag occurrences per 7-day window of record time, start included, end excluded.

    The state is one count per week and tag, so it is kept for good and no
    record is too late.
    """
    occ = explode_tags(typed_question_stream(questions).select("record_ts", "Tags"), "Tags", "Tag")
    return (
        occ.groupBy(F.window("record_ts", "7 days", "7 days", WEEK_OFFSET).alias("w"), "Tag")
        .agg(F.count("*").alias("mentions"))
        .select(F.col("w.start").alias("week_start"), "Tag", "mentions")
    )


def start_weekly_trend(spark: SparkSession, questions: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    use_rocksdb_state(spark)
    changes = weekly_mentions(questions).select(
        F.to_json(F.struct("week_start", "Tag")).alias("key"),
        F.to_json(F.struct(F.date_format("week_start", "yyyy-MM-dd'T'HH:mm:ss").alias("week_start"), "Tag",
                           "mentions")).alias("value"),
    )
    return start_changelog(changes, out, checkpoint, None, available_now, processing_time)


def current_weekly_trend(spark: SparkSession, out: str) -> DataFrame:
    m = latest_values(spark, out).select(F.from_json("value", "week_start STRING, Tag STRING, mentions BIGINT").alias("m"))
    return m.select(F.to_timestamp("m.week_start").alias("week_start"), "m.Tag", "m.mentions")
