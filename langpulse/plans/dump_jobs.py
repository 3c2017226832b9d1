"""Batch jobs over the XML dumps: scans, rejects, routing, messages and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.functions.tags import distinct_tags, explode_tags
from langpulse.operators import posts as P
from langpulse.operators.ordinals import attach_from_end, take_last
from langpulse.schemas import POST_FIELDS, USER_FIELDS
from langpulse.session import run_dir
from langpulse.sinks.topics import publish, read_published
from langpulse.sources import xml_dump as X
from langpulse.sources.tables import read_table
from langpulse.streaming.dump_flow import dump_topic, publish_dumps, read_dump_log

LEGACY_LAST_LINES = 100_000  # lines the older producer took from the end of each dump


def posts_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.scan_posts(read_table(spark, tables_dir, "post_xml"))


def users_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.scan_users(read_table(spark, tables_dir, "user_xml"))


def xml_posts_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.rows_of(posts_scan(spark, tables_dir), POST_FIELDS)


def xml_users_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.rows_of(users_scan(spark, tables_dir), USER_FIELDS)


def xml_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of both dumps that are neither wrapper lines nor readable rows."""
    return X.rejects_of(posts_scan(spark, tables_dir), "posts").unionByName(
        X.rejects_of(users_scan(spark, tables_dir), "users")
    )


def route_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.route_posts(xml_posts_scan(spark, tables_dir)).select("line_id", "Id", "PostTypeId", "topic")


def route_posts_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.route_posts(xml_posts_scan(spark, tables_dir), legacy=True).select(
        "line_id", "Id", "PostTypeId", "topic"
    )


def zero_fill_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.fill_zero_values(xml_posts_scan(spark, tables_dir), POST_FIELDS)


def user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.user_messages(xml_users_scan(spark, tables_dir)).select("line_id", "value")


def take_last_lines(spark: SparkSession, tables_dir: str, n: int = LEGACY_LAST_LINES) -> DataFrame:
    return take_last(read_table(spark, tables_dir, "post_xml"), n).select("rank", "line_id", "line")


def side_location_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations from the side list by position from the end of both lists."""
    users = xml_users_scan(spark, tables_dir).select("line_id", "Id")
    locations = read_table(spark, tables_dir, "location_list")
    return attach_from_end(users, "line_id", locations, "line_no", "location", "Location")


def _publish_and_read(spark: SparkSession, job: str, messages: DataFrame, rejects: DataFrame) -> DataFrame:
    out = run_dir(spark, job)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    publish(messages, f"{out}/topics")
    return read_published(spark, f"{out}/topics").select(
        "topic", "line_id", F.col("value").cast("string").alias("value")
    )


def dump_to_topics(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Appends both dumps to the topics under ``out``, a new folder by default; returns all their messages."""
    out = out or run_dir(spark, "dump_to_topics")
    publish_dumps(read_table(spark, tables_dir, "post_xml"), read_table(spark, tables_dir, "user_xml"), out)
    return read_dump_log(spark, out).filter("output = 'topics'").select(
        "topic", F.col("offset").alias("line_id"), F.col("value").cast("string").alias("value"))


def legacy_dump_messages(spark: SparkSession, tables_dir: str,
                         n: int = LEGACY_LAST_LINES) -> tuple[DataFrame, DataFrame]:
    """The older producer's messages: last n lines, side-file locations, legacy routing."""
    post_lines = take_last(read_table(spark, tables_dir, "post_xml"), n).drop("rank")
    user_lines = take_last(read_table(spark, tables_dir, "user_xml"), n).drop("rank")
    posts = X.scan_posts(post_lines)
    users = X.scan_users(user_lines)
    located = attach_from_end(
        X.rows_of(users, USER_FIELDS).drop("Location"), "line_id",
        read_table(spark, tables_dir, "location_list"), "line_no", "location", "Location",
    )
    messages = P.post_messages(X.rows_of(posts, POST_FIELDS), legacy=True).unionByName(
        P.user_messages(located)
    )
    rejects = X.rejects_of(posts, "posts").unionByName(X.rejects_of(users, "users"))
    return messages, rejects


def dump_to_topics_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, rejects = legacy_dump_messages(spark, tables_dir)
    return _publish_and_read(spark, "dump_to_topics_legacy", messages, rejects)


def published_tag_counts(spark: SparkSession, out: str) -> DataFrame:
    """Tags per location over the published messages: each question counts for every message of its owner.

    Questions are first counted per owner and tag and users per id and
    location, so an owner of very many questions meets their messages in a few rows.
    """
    owned = dump_topic(spark, out, P.QUESTION_TOPIC).select(
        F.from_json(F.col("value").cast("string"), "OwnerUserId BIGINT, Tags STRING").alias("q")).select("q.*")
    owned = explode_tags(owned, "Tags", "Tag").groupBy("OwnerUserId", "Tag").agg(F.count("*").alias("questions"))
    users = dump_topic(spark, out, P.USERS_TOPIC).select(
        F.from_json(F.col("value").cast("string"), "Id BIGINT, Location STRING").alias("u")).select("u.*")
    users = users.groupBy("Id", F.col("Location").alias("USERLOCATION")).agg(F.count("*").alias("messages"))
    return owned.join(users, owned["OwnerUserId"] == users["Id"]).groupBy("USERLOCATION", "Tag").agg(
        F.sum(F.col("questions") * F.col("messages")).alias("TagCountByLocation"))


def dump_tag_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole Q&A flow in batch: parse, publish, join questions to their owners, count tags per location.

    All messages of one run are published within one week, so the time bound
    holds for every pair and the join is on the owner id alone. Values are
    those of the messages: an empty Location is left out there and counts as
    NULL, and a question without an owner belongs to user 0.
    """
    out = run_dir(spark, "dump_tag_location_counts")
    publish_dumps(read_table(spark, tables_dir, "post_xml"), read_table(spark, tables_dir, "user_xml"), out)
    return published_tag_counts(spark, out)


def _latest_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions of the posts dump, each Id once: the row with the largest line_id."""
    q = xml_posts_scan(spark, tables_dir).filter(F.col("PostTypeId") == 1)
    return q.groupBy("Id").agg(
        F.max_by(F.struct("CreationDate", "Tags"), "line_id").alias("p")
    ).select("Id", "p.CreationDate", "p.Tags")


def tag_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = _latest_questions(spark, tables_dir).filter(F.col("CreationDate").isNotNull())
    tags = q.select("Id", F.substring("CreationDate", 1, 4).alias("year"),
                    F.explode(distinct_tags(F.col("Tags"))).alias("Tag"))
    return tags.groupBy("year", "Tag").agg(F.count("*").alias("questions"))


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions carrying both tags of each unordered pair of different tags.

    Pairs are formed inside one question's own small tag set, then counted
    with a map-side partial aggregation.
    """
    q = _latest_questions(spark, tables_dir).select(
        F.array_sort(distinct_tags(F.col("Tags"))).alias("tags")
    ).filter(F.size("tags") >= 2)
    pairs = q.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("tags") - 1),
        lambda i: F.transform(F.sequence(i + 1, F.size("tags")),
                              lambda j: F.struct(F.element_at("tags", i).alias("tag_a"),
                                                 F.element_at("tags", j).alias("tag_b"))),
    ))).alias("pair"))
    return pairs.groupBy("pair.tag_a", "pair.tag_b").agg(F.count("*").alias("questions"))


def _latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post of the dump once per Id: the row with the largest line_id."""
    posts = xml_posts_scan(spark, tables_dir)
    return posts.groupBy("Id").agg(
        F.max_by(F.struct("PostTypeId", "AcceptedAnswerId", "CreationDate", "Tags"), "line_id").alias("p")
    ).select("Id", "p.*")


def answer_latency_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast questions get their accepted answer, per tag and creation year.

    A question (type 1) with an AcceptedAnswerId is matched to the post with
    that Id; the latency is the answer's creation time minus the question's,
    in hours. Per (year, Tag): answered questions, mean hours and an
    approximate median. Questions whose answer is missing or whose dates do
    not parse are left out.
    """
    latest = _latest_posts(spark, tables_dir)
    ts = F.try_to_timestamp(F.col("CreationDate"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS"))
    questions = latest.filter((F.col("PostTypeId") == 1) & F.col("AcceptedAnswerId").isNotNull()).select(
        "AcceptedAnswerId", "Tags", F.substring("CreationDate", 1, 4).alias("year"), ts.alias("asked")
    )
    answers = latest.select(F.col("Id").alias("AcceptedAnswerId"), ts.alias("answered"))
    joined = questions.join(answers, "AcceptedAnswerId").filter(
        F.col("asked").isNotNull() & F.col("answered").isNotNull()
    ).select(
        "year", F.explode(distinct_tags(F.col("Tags"))).alias("Tag"),
        ((F.unix_micros("answered") - F.unix_micros("asked")) / F.lit(3_600_000_000.0)).alias("hours"),
    )
    return joined.groupBy("year", "Tag").agg(
        F.count("*").alias("answered"),
        F.avg("hours").alias("mean_hours"),
        F.percentile_approx("hours", 0.5, 10_000).alias("median_hours"),
    )


def tag_answer_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of questions per tag and creation year that have an accepted answer.

    Questions are the dump's type-1 posts, once per Id (largest line_id);
    rows with NULL CreationDate are left out. A question counts as answered
    when its AcceptedAnswerId is set.
    """
    q = _latest_posts(spark, tables_dir).filter((F.col("PostTypeId") == 1) & F.col("CreationDate").isNotNull())
    tags = q.select(
        F.substring("CreationDate", 1, 4).alias("year"), F.explode(distinct_tags(F.col("Tags"))).alias("Tag"),
        F.col("AcceptedAnswerId").isNotNull().cast("int").alias("answered"),
    )
    return tags.groupBy("year", "Tag").agg(
        F.count("*").alias("questions"), F.sum("answered").cast("bigint").alias("answered")
    ).withColumn("answer_rate", F.col("answered") / F.col("questions"))
