"""Relational import and SQL over the exported profile tables."""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.operators import profiles as OP
from langpulse.session import run_dir
from langpulse.sinks.csv_export import read_csv, write_csv
from langpulse.sources import profiles as SP
from langpulse.sources.tables import read_table


def import_table(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Replace ``folder`` with the rows as comma-delimited text, and read them back.

    No header; NULL written as null, dates as YYYY-MM-DD, values holding a
    comma, quote or newline quoted with inner quotes doubled.
    """
    write_csv(source, folder, header=False)
    return read_csv(spark, folder, source.schema, header=False)


def employee_import(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Copy the whole employees table into ``out``, a folder of comma-delimited text files; a new one by default."""
    source = read_table(spark, tables_dir, "employees")
    return import_table(spark, source, out or run_dir(spark, "employee_import") + "/employees")


class RefusedStatement(ValueError):
    """A statement that would change data or tables, or an ambiguous result."""


def check_read_only(spark: SparkSession, sql: str) -> None:
    """Refuse, before anything runs, whatever Spark's own grammar does not read as one query."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(sql.strip().removesuffix(";"))
    except ParseException as e:
        raise RefusedStatement(f"only a single query is allowed: {e}") from e


def register_profile_tables(spark: SparkSession, profiles: DataFrame) -> None:
    """users, repos and commits as temporary views for SQL."""
    OP.flatten_users(profiles, line_no=False).createOrReplaceTempView("users")
    OP.flatten_repos(profiles).drop("line_no", "position", "user_id").createOrReplaceTempView("repos")
    OP.flatten_commits(profiles).drop("line_no", "position", "user_id").createOrReplaceTempView("commits")


def to_records(result: DataFrame) -> DataFrame:
    """Each row as one JSON object keyed by column name, NULL written as null."""
    names = result.columns
    if len({n.lower() for n in names}) != len(names):
        raise RefusedStatement("the result repeats a column name")
    return result.select(F.to_json(F.struct(*[F.col(f"`{n}`") for n in names]), {"ignoreNullFields": "false"}).alias("record"))


def run_sql(spark: SparkSession, query: str | None = None, args: dict | None = None) -> DataFrame:
    """The caller's read-only query as JSON records; the default is ten rows of users."""
    sql = query or "SELECT * FROM users LIMIT 10"
    check_read_only(spark, sql)
    return to_records(spark.sql(sql, args) if args else spark.sql(sql))


def answer(spark: SparkSession, query: str | None = None) -> tuple[DataFrame | None, str | None]:
    """(records, None) on success, or (None, error message) when refused or failing."""
    try:
        return run_sql(spark, query), None
    except Exception as e:
        return None, str(e)


LANGUAGE_COUNT_QUERY = "SELECT language, count(*) AS n FROM repos GROUP BY language"


def sql_records(spark: SparkSession, tables_dir: str, query: str = LANGUAGE_COUNT_QUERY) -> DataFrame:
    register_profile_tables(spark, SP.profile_json_scan(read_table(spark, tables_dir, "profile_dump")))
    return run_sql(spark, query)
