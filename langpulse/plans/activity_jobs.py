"""Batch jobs over the Users and Question topics: the joined activity and its counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.functions.json_fields import encode_json, object_field, parse_object
from langpulse.functions.tags import explode_tags
from langpulse.operators import activity as A
from langpulse.operators import geo
from langpulse.operators.as_of import latest_before
from langpulse.operators.sketches import approx_distinct_per_group, heavy_hitters, quantiles_per_group
from langpulse.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA
from langpulse.sources.tables import read_table, table_path
from langpulse.sources.topics import decode_records, preview, read_topic, typed_question_stream, typed_user_stream


def users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_user_stream(read_topic(spark, table_path(tables_dir, "user_records")))


def questions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_question_stream(read_topic(spark, table_path(tables_dir, "question_records")))


def activity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user record joined to every question record of that user within 7 days."""
    return A.activity(users_stream(spark, tables_dir), questions_stream(spark, tables_dir))


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.location_counts(activity_join(spark, tables_dir))


def tag_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: question tag pieces per user location over the joined activity."""
    return A.tag_location_counts(activity_join(spark, tables_dir))


def top_tags_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_tags_per_location(tag_location_counts(spark, tables_dir), k=5)


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.country_summary(activity_join(spark, tables_dir), k=3)


def country_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.country_geocode(country_summary(spark, tables_dir), read_table(spark, tables_dir, "country_coords"))


def country_map_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.country_map_feed(country_summary(spark, tables_dir), read_table(spark, tables_dir, "country_coords"))


def typed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions_stream(spark, tables_dir)


def typed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_stream(spark, tables_dir)


def question_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty tag piece of each question record, with its position."""
    q = questions_stream(spark, tables_dir).select("partition", "offset", "Tags")
    return explode_tags(q, "Tags", "Tag", position_name="position").select(
        "partition", "offset", "position", "Tag"
    )


def activity_messages(act: DataFrame) -> DataFrame:
    """Activity rows as JSON messages; NULL fields are left out."""
    return act.select(encode_json(*ACTIVITY_COLUMNS).alias("value"))


def parse_activity(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Activity messages back to the nine typed fields.

    Keys match exactly. A mistyped or out-of-range field is NULL on its own;
    a message that is not a JSON object gives a row of NULLs but is kept.
    """
    return messages.select(parse_object(F.col(value_col).cast("string"), ACTIVITY_SCHEMA).alias("a")).select(
        *[object_field(F.col("a"), field) for field in ACTIVITY_SCHEMA]
    )


def activity_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_messages(activity_join(spark, tables_dir))


def activity_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_activity(activity_encode(spark, tables_dir))


def topic_read_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Question topic from its first record, key and value decoded to text."""
    return decode_records(read_topic(spark, table_path(tables_dir, "question_records")))


def topic_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(read_topic(spark, table_path(tables_dir, "question_records")), 10)


def approx_active_users_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active developers per location, estimated with HyperLogLog++."""
    return approx_distinct_per_group(activity_join(spark, tables_dir), "USERLOCATION", "USERID", "users")


def approx_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter tags of the joined activity (each at least 1% of all pieces)."""
    return heavy_hitters(A.tag_occurrences(activity_join(spark, tables_dir)), "Tag", share=0.01)


def approx_view_quantiles_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of question view counts per tag occurrence."""
    q = questions_stream(spark, tables_dir).select("ViewCount", "Tags")
    occ = explode_tags(q, "Tags", "Tag")
    out = quantiles_per_group(occ, "Tag", "ViewCount", {"p50": 0.5, "p90": 0.9})
    return out.select("Tag", F.col("questions").cast("bigint"), F.col("p50").cast("int"), F.col("p90").cast("int"))


WEEK_ORIGIN = "2024-01-01 00:00:00"  # a Monday; weeks repeat every 7 days before and after


def weekly_location_tag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag pieces of the joined activity per week of question record time and user location.

    Weeks are 7-day windows aligned to Monday 2024-01-01. Shows where a
    language rises first; the NULL location is a group of its own.
    """
    joined = A.interval_join(users_stream(spark, tables_dir), questions_stream(spark, tables_dir))
    origin = F.unix_micros(F.lit(WEEK_ORIGIN).cast("timestamp"))
    week = F.floor((F.unix_micros("q_record_ts") - origin) / F.lit(7 * A.DAY_US))
    rows = joined.select(
        F.timestamp_micros(origin + week * F.lit(7 * A.DAY_US)).alias("week_start"),
        F.col("u_Location").alias("USERLOCATION"), F.col("q_Tags").alias("QUESTIONTAGS"),
    )
    return explode_tags(rows, "QUESTIONTAGS", "Tag").groupBy("week_start", "USERLOCATION", "Tag").agg(
        F.count("*").alias("mentions")
    )


REPUTATION_BANDS = [(0, "under 100"), (100, "100 to 999"), (1000, "1,000 to 9,999"), (10000, "10,000 and up")]  # lower bounds


def reputation_band(reputation: Column) -> Column:
    """The band label of a reputation; NULL (unknown or out of range) stays NULL."""
    band = None
    for (_, label), (upper, _) in zip(REPUTATION_BANDS, REPUTATION_BANDS[1:]):
        band = F.when(reputation < upper, label) if band is None else band.when(reputation < upper, label)
    return F.when(reputation.isNotNull(), band.otherwise(REPUTATION_BANDS[-1][1]))


def tag_location_counts_by_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag pieces per (location, reputation band, tag), to weigh trends by experienced users.

    The band is that of the user record in each joined pair; counting follows
    the tag counts per location.
    """
    act = activity_join(spark, tables_dir).withColumn("band", reputation_band(F.col("USERREPUTATION")))
    pieces = explode_tags(act.select("USERLOCATION", "band", "QUESTIONTAGS"), "QUESTIONTAGS", "Tag")
    return pieces.groupBy("USERLOCATION", "band", "Tag").agg(F.count("*").alias("TagCount"))


def first_seen_tags_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week each tag first appears in each location's activity, and its mentions since.

    Built on the weekly location tag trend: a min and a sum per (location, tag),
    so it shows where a new language lands first.
    """
    weekly = weekly_location_tag_trend(spark, tables_dir)
    return weekly.groupBy("USERLOCATION", "Tag").agg(
        F.min("week_start").alias("first_week"), F.sum("mentions").alias("mentions")
    )


def question_author_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question once, with its author's reputation and location as last published when it was asked.

    A redelivered question counts by its first record. Questions whose author
    was not yet published, or is unknown, keep NULL author fields.
    """
    first = F.struct("record_ts", "partition", "offset")
    questions = questions_stream(spark, tables_dir).filter(F.col("Id").isNotNull()).groupBy("Id").agg(
        F.min_by(F.struct("record_ts", "OwnerUserId", "Tags"), first).alias("q"))
    questions = questions.select(F.col("Id").alias("question_id"), "q.record_ts", F.col("q.OwnerUserId").alias("user_id"), "q.Tags")
    authors = users_stream(spark, tables_dir).withColumnRenamed("Id", "user_id").drop("LastAccessDate")
    found = latest_before(questions, authors, "user_id", "record_ts", ["partition", "offset"])
    return found.select("question_id", F.col("record_ts").alias("question_ts"), "user_id", "Tags",
                        F.col("record.record_ts").alias("author_ts"), "record.Reputation", "record.Location")
