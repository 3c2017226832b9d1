"""Joining users to their questions and counting the joined activity.

The interval join pairs every user record with every question record of the
same user whose record times lie within a bound of each other. Counting
follows the running counts: rows per location, and tag pieces per
(location, tag).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langpulse.functions.tags import explode_tags, split_tags
from langpulse.session import materialize

DAY_US = 86_400 * 1_000_000


def _time_bucket(ts: Column, width_days: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_days * DAY_US))


def interval_join(users: DataFrame, questions: DataFrame, within_days: int = 7,
                  user_ts: str = "record_ts", question_ts: str = "record_ts") -> DataFrame:
    """Pairs (user record, question record) with u.Id = q.OwnerUserId and
    q time within ``within_days`` of u time, both bounds included.

    NULL keys never match; repeated records on either side multiply pairs.
    The join key is (user id, time bucket of the question): each user record
    is offered to the bucket before, its own and the one after, so a pair is
    found in exactly one bucket. This keeps a prolific user's records apart by
    week instead of comparing all of them with all of their questions in one
    task, and it gives the streaming join an event-time bound for its state.
    Returns both sides' columns prefixed ``u_`` and ``q_``.
    """
    u = users.select([F.col(c).alias(f"u_{c}") for c in users.columns]).filter(
        F.col("u_Id").isNotNull()
    )
    u = u.withColumn(
        "u_bucket",
        F.explode(
            F.sequence(
                _time_bucket(F.col(f"u_{user_ts}"), within_days) - 1,
                _time_bucket(F.col(f"u_{user_ts}"), within_days) + 1,
            )
        ),
    )
    q = questions.select([F.col(c).alias(f"q_{c}") for c in questions.columns]).filter(
        F.col("q_OwnerUserId").isNotNull()
    )
    q = q.withColumn("q_bucket", _time_bucket(F.col(f"q_{question_ts}"), within_days))
    bound = F.expr(f"INTERVAL {int(within_days)} DAYS")
    cond = (
        (F.col("u_Id") == F.col("q_OwnerUserId"))
        & (F.col("u_bucket") == F.col("q_bucket"))
        & (F.col(f"q_{question_ts}") >= F.col(f"u_{user_ts}") - bound)
        & (F.col(f"q_{question_ts}") <= F.col(f"u_{user_ts}") + bound)
    )
    return u.join(q, cond, "inner").drop("u_bucket", "q_bucket")


def activity_projection(joined: DataFrame) -> DataFrame:
    """The nine activity fields of a joined pair, in message order."""
    return joined.select(
        F.col("u_Id").cast("bigint").alias("USERID"),
        F.col("q_Id").cast("bigint").alias("QUESTIONID"),
        F.col("q_PostTypeId").cast("int").alias("POSTTYPEID"),
        F.col("q_CreationDate").alias("QUESTIONCREATIONDATE"),
        F.col("q_ViewCount").cast("int").alias("QUESTIONVIEWCOUNT"),
        F.col("q_Tags").alias("QUESTIONTAGS"),
        F.col("u_Reputation").cast("int").alias("USERREPUTATION"),
        F.col("u_LastAccessDate").alias("USERLASTACCESSDATE"),
        F.col("u_Location").alias("USERLOCATION"),
    )


def activity(users: DataFrame, questions: DataFrame, within_days: int = 7) -> DataFrame:
    """Joined activity rows: every user record paired with its questions in the bound."""
    return activity_projection(interval_join(users, questions, within_days))


def location_counts(act: DataFrame) -> DataFrame:
    """Activity rows per location. count(location) is used on purpose: the
    NULL location forms a group whose count is 0, as the running counts show it."""
    return act.groupBy("USERLOCATION").agg(F.count("USERLOCATION").alias("LocationCount"))


def tag_occurrences(act: DataFrame) -> DataFrame:
    """(USERLOCATION, USERID, QUESTIONVIEWCOUNT, Tag) per non-empty tag piece."""
    return explode_tags(act.select("USERLOCATION", "USERID", "QUESTIONTAGS"), "QUESTIONTAGS").drop(
        "QUESTIONTAGS"
    )


def tag_location_counts(act: DataFrame) -> DataFrame:
    """Tag pieces per (location, tag); the NULL location gets real counts."""
    return (
        tag_occurrences(act)
        .groupBy("USERLOCATION", "Tag")
        .agg(F.count("Tag").alias("TagCountByLocation"))
    )


def top_tags_per_location(tag_counts: DataFrame, k: int = 5) -> DataFrame:
    """The k most used tags of each non-NULL location, ties broken by tag text.

    The window runs over already aggregated counts, so a location's partition
    holds at most its number of distinct tags.
    """
    w = Window.partitionBy("USERLOCATION").orderBy(F.desc("TagCountByLocation"), F.asc("Tag"))
    return (
        tag_counts.filter(F.col("USERLOCATION").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("USERLOCATION", F.col("rank").cast("int"), "Tag", "TagCountByLocation")
    )


def country_summary(act: DataFrame, k: int = 3) -> DataFrame:
    """Per country (the exact location text): distinct developers and top k tags.

    Both results come from one pre-aggregated table at the grain (country,
    user, tag), tag NULL for a question without tags. It is written once to
    the shared folder, so the join behind the activity runs once
    rather than once per branch. A large country is spread over its
    (user, tag) groups; the top tags come from the aggregated counts.
    """
    pieces = F.filter(split_tags(F.col("QUESTIONTAGS")), lambda t: t != "")
    grain = (
        act.filter(F.col("USERLOCATION").isNotNull())
        .select(F.col("USERLOCATION").alias("country"), "USERID", F.explode_outer(pieces).alias("Tag"))
        .groupBy("country", "USERID", "Tag")
        .agg(F.count("Tag").alias("n"))
    )
    grain = materialize(grain, "country-summary-grain")
    developers = grain.groupBy("country").agg(F.countDistinct("USERID").alias("developers"))
    counts = grain.filter(F.col("Tag").isNotNull()).groupBy("country", "Tag").agg(
        F.sum("n").alias("TagCountByLocation")
    )
    top = top_tags_per_location(counts.withColumnRenamed("country", "USERLOCATION"), k)
    languages = top.groupBy(F.col("USERLOCATION").alias("country")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "Tag"))), lambda x: x["Tag"]).alias(
            "languages"
        )
    )
    return developers.join(languages, "country", "left").select(
        "country",
        F.col("developers").cast("bigint"),
        F.coalesce(F.col("languages"), F.array().cast("array<string>")).alias("languages"),
    )
