"""Batch jobs that read both data sources: the Q&A dump and the developer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langpulse.functions.names import holds_name, name_key, name_pieces
from langpulse.functions.tags import distinct_tags
from langpulse.operators.forecast import forecast_year, month_number
from langpulse.plans.profile_jobs import flatten_repos
from langpulse.session import materialize
from langpulse.sources.tables import read_table
from langpulse.sources.xml_dump import rows_of, scan_lines

QUESTION_FIELDS = [("Id", T.LongType()), ("PostTypeId", T.LongType()), ("CreationDate", T.StringType()), ("Title", T.StringType()),
                   ("Tags", T.StringType())]


def dated_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and q (CreationDate, Title, Tags) of the dump's questions with a date, each Id once by its last line."""
    posts = rows_of(scan_lines(read_table(spark, tables_dir, "post_xml"), QUESTION_FIELDS, "posts"), QUESTION_FIELDS)
    latest = posts.filter(F.col("PostTypeId") == 1).groupBy("Id").agg(F.max_by(F.struct("CreationDate", "Title", "Tags"), "line_id").alias("q"))
    return latest.filter("q.CreationDate is not null")


def language_mentions(questions: DataFrame, languages: DataFrame) -> DataFrame:
    """year, language, in_title, in_tags, in_both: how many questions name a language in their title or tags.

    ``questions`` holds (Id, year, title, tags), each Id once, ``languages`` the distinct names
    (language), both in lower case. A title is cut into pieces once, and each
    piece looks up the names that begin with it, so titles are never compared
    with names they share nothing with. Only the names found that way are then
    searched for as a whole.
    """
    keyed = languages.select("language", name_key(F.col("language")).alias("piece"))
    titles = questions.select("Id", "year", "title", F.explode(name_pieces(F.col("title"))).alias("piece"))
    named = titles.join(keyed, "piece").filter(holds_name(F.col("title"), F.col("language"))).select(
        "Id", "year", "language", F.lit(1).alias("title"), F.lit(0).alias("tag"))
    tagged = questions.select("Id", "year", F.explode("tags").alias("language")).join(languages, "language", "left_semi").select(
        "Id", "year", "language", F.lit(0).alias("title"), F.lit(1).alias("tag"))
    found = named.union(tagged).groupBy("Id", "year", "language").agg(F.max("title").alias("title"), F.max("tag").alias("tag"))
    return found.groupBy("year", "language").agg(
        F.sum("title").alias("in_title"), F.sum("tag").alias("in_tags"), F.sum(F.col("title") * F.col("tag")).alias("in_both"))


def title_language_mentions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions per year whose title names a language, beside those tagged with it.

    Languages are those of the repositories in the profile dump. A question
    counts once, by its last line in the dump.
    """
    questions = dated_questions(spark, tables_dir).select(
        "Id", F.substring("q.CreationDate", 1, 4).alias("year"), F.lower("q.Title").alias("title"),
        distinct_tags(F.lower("q.Tags")).alias("tags"))
    languages = flatten_repos(spark, tables_dir).select(F.lower("language").alias("language")).filter("language != ''").distinct()
    return language_mentions(materialize(questions, "question-titles"), materialize(languages, "language-names"))


def tag_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's monthly questions in the dump's last year and the next, beside forecasts made before each year.

    Questions whose date is in no calendar month are left out.
    """
    month = month_number(F.substring("q.CreationDate", 1, 7))
    asked = dated_questions(spark, tables_dir).select(month.alias("month"), F.explode(distinct_tags(F.col("q.Tags"))).alias("Tag"))
    counts = asked.filter("month is not null").groupBy("Tag", "month").agg(F.count("*").alias("n"))
    return forecast_year(counts, "Tag")
