"""Batch jobs over the developer profile dump."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langpulse.operators import profiles as OP
from langpulse.operators.graph import connected_components, pagerank, vertices_and_links
from langpulse.operators.model import score_profiles
from langpulse.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA, export_name
from langpulse.session import materialize, run_dir
from langpulse.sinks.bucketed_table import merge_bucketed
from langpulse.sinks.csv_export import read_csv, write_csv
from langpulse.sources import profiles as SP
from langpulse.sources.tables import read_table


def profile_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.profile_json_scan(read_table(spark, tables_dir, "profile_dump"))


def profile_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.profile_rejects(read_table(spark, tables_dir, "profile_dump"))


def flatten_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OP.flatten_users(profile_scan(spark, tables_dir))


def flatten_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OP.flatten_repos(profile_scan(spark, tables_dir))


def flatten_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OP.flatten_commits(profile_scan(spark, tables_dir))


def profile_id_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OP.profile_id_lists(profile_scan(spark, tables_dir))


def location_override(spark: SparkSession, tables_dir: str, value: str = "Nowhere") -> DataFrame:
    """Every profile's location replaced by one constant (off unless asked for)."""
    return OP.override_column(profile_scan(spark, tables_dir), "location", value).select("line_no", "id", "location")


def latest_lines(profiles: DataFrame) -> DataFrame:
    """The profile lines chosen as each developer's latest version."""
    return OP.latest_per_id(profiles)


def upsert_latest(spark: SparkSession, updates: DataFrame, table: str) -> DataFrame:
    """Merge flattened profile rows into the users table at ``table``, keyed by id.

    New ids are inserted and older versions replaced. The merge is a max per
    id, so merging the same rows again, or in pieces in any order, gives the
    same table. Only buckets that hold ids of the update are rewritten.
    """
    return merge_bucketed(updates, table, "id", OP.latest_per_id)


def profile_latest(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the profile dump into the users table at ``table``; a new one by default."""
    return upsert_latest(spark, flatten_users(spark, tables_dir), table or run_dir(spark, "profile_latest") + "/users")


def profile_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the profile dump into the table of all profile versions at ``table``; a new one by default.

    Unreadable lines go to a quarantine beside it.
    """
    root = run_dir(spark, "profile_history")
    profile_rejects(spark, tables_dir).write.parquet(f"{root}/rejects")
    versions = OP.profile_versions(flatten_users(spark, tables_dir).filter(F.col("id").isNotNull()))
    return merge_bucketed(versions, table or f"{root}/versions", "id", OP.merged_versions)


def _latest_scan(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Each developer's latest profile; given ``columns``, only those are shuffled."""
    profiles = profile_scan(spark, tables_dir)
    return OP.latest_per_id(profiles.select("line_no", "id", "updated_at", *columns) if columns else profiles)


def language_commit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits per repository language per month, over each developer's latest profile."""
    latest = _latest_scan(spark, tables_dir)
    repos = OP.latest_by_key(
        OP.flatten_repos(latest).filter(F.col("id").isNotNull()).select("id", "language", "line_no"),
        "id", "line_no",
    ).select(F.col("id").alias("repo_id"), "language")
    commits = OP.flatten_commits(latest).filter(F.col("commit_at").isNotNull()).select(
        "repo_id", "committer_id", F.substring("commit_at", 1, 7).alias("month")
    )
    joined = commits.join(repos, "repo_id").filter(F.col("language").isNotNull())
    return joined.groupBy("language", "month").agg(
        F.count("*").alias("commits"), F.countDistinct("committer_id").alias("committers")
    )


def language_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest_scan(spark, tables_dir, "location", "repo_list")
    repos = latest.select("line_no", "id", "location", F.explode("repo_list").alias("r")).filter(
        F.col("r.language").isNotNull()
    )
    return repos.groupBy("location", F.col("r.language").alias("language")).agg(
        F.count("*").alias("repos"), F.countDistinct("id").alias("developers")
    )


def top_repos_by_stars(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    latest = _latest_scan(spark, tables_dir)
    repos = OP.flatten_repos(latest).filter(
        F.col("id").isNotNull() & F.col("language").isNotNull() & F.col("stargazers_count").isNotNull()
    ).select("id", "language", "full_name", "stargazers_count", "line_no")
    unique = OP.latest_by_key(repos, "id", "line_no")
    top = OP.top_k_per_group(unique, "language", [F.desc("stargazers_count"), F.asc("id")], k, salt_col="id")
    return top.select("language", "rank", "id", "full_name", "stargazers_count")


def export_tables(profiles: DataFrame, folder: str, cache: bool = True) -> None:
    """Write the users, repos and commits CSV folders, replacing earlier exports.

    The three writes read the same parsed profiles; with ``cache`` they are
    kept (memory, then disk) for the length of the export instead of being
    parsed three times.
    """
    if cache:
        profiles = profiles.persist(StorageLevel.MEMORY_AND_DISK)
    users = OP.flatten_users(profiles, line_no=False)
    repos = OP.flatten_repos(profiles).drop("line_no", "position", "user_id")
    commits = OP.flatten_commits(profiles).drop("line_no", "position", "user_id")
    for name, df in (("users", users), ("repos", repos), ("commits", commits)):
        write_csv(df, f"{folder}/{name}", names={c: export_name(c) for c in df.columns})
    if cache:
        profiles.unpersist()


def profile_csv_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Export the three flat tables as CSV under ``out``, replacing an earlier export; returns the flattened users."""
    lines = read_table(spark, tables_dir, "profile_dump")
    out = out or run_dir(spark, "profile_csv_export")
    parsed = SP.parse_profiles(lines).persist(StorageLevel.MEMORY_AND_DISK)
    parsed.filter(~F.col("readable")).select("line_no", "line").write.mode("overwrite").parquet(f"{out}/rejects")
    profiles = parsed.filter("readable").select("line_no", *[F.col(f"p.{c}").alias(c) for c in PROFILE_COLUMNS])
    export_tables(profiles, f"{out}/csv", cache=False)
    parsed.unpersist()
    return OP.flatten_users(SP.profile_json_scan(lines))


USERS_TABLE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name in ("follower_list", "commit_list", "following_list", "repo_list")
                   else f.dataType) for f in PROFILE_SCHEMA.fields]
)


def define_users_table(spark: SparkSession, folder: str, name: str = "users") -> None:
    """Drop any earlier definition of the table (never its files) and define it over ``folder``.

    A table that owns its files is refused, as dropping it would delete them.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its files")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in USERS_TABLE_SCHEMA.fields)
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING csv "
        f"OPTIONS (header 'true', nullValue 'null', escape '\"', multiLine 'true', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') LOCATION '{folder}'"
    )


def profile_sql_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users CSV export as a SQL table, and the default ten-row query on it."""
    lines = read_table(spark, tables_dir, "profile_dump")
    out = run_dir(spark, "profile_sql_table")
    export_tables(SP.profile_json_scan(lines), f"{out}/csv")
    define_users_table(spark, f"{out}/csv/users")
    return spark.sql("SELECT * FROM users LIMIT 10")


DELIMITED_USERS_COLUMNS = [
    ("hirable", "boolean"), ("public_repos", "bigint"), ("is_suspicious", "boolean"), ("updated_at", "string"),
    ("id", "bigint"), ("blog", "string"), ("followers", "bigint"), ("location", "string"),
    ("follower_list", "int"), ("type", "string"), ("commit_list", "int"), ("bio", "string"),
    ("commits", "bigint"), ("company", "string"), ("following_list", "array<string>"),
    ("public_gists", "bigint"), ("name", "string"), ("created_at", "string"), ("email", "string"),
    ("followings", "bigint"), ("login", "string"), ("repo_list", "int"),
]  # the delimited table's declared columns, in order


def _delimited_value(text, kind: str):
    null = text.isNull() | (text == F.lit("\\N"))
    if kind == "string":
        v = text
    elif kind == "boolean":
        v = F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
    elif kind == "array<string>":
        v = F.array(text)
    else:
        # an integer column takes the digits before a decimal point, so 1.5 reads as 1
        v = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"), F.split(text, r"\.").getItem(0).try_cast(kind))
    return F.when(null, F.lit(None).cast(kind)).otherwise(v)


def read_delimited_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users CSV as a plain comma-delimited table reads it: split by position.

    Quotes are not understood, the header is a row, 'null' stays text while
    \\N is NULL, integers drop a decimal part, booleans take only true or
    false, other values that do not fit a column's type are NULL, and short
    rows are padded with NULL.
    """
    parts = spark.read.text(folder).select(F.split(F.col("value"), ",", -1).alias("f"))
    return parts.select(*[_delimited_value(F.get(F.col("f"), i), kind).alias(name)
                          for i, (name, kind) in enumerate(DELIMITED_USERS_COLUMNS)])


def legacy_delimited_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "profile_dump")
    out = run_dir(spark, "legacy_delimited_users")
    export_tables(SP.profile_json_scan(lines), f"{out}/csv")
    return read_delimited_users(spark, f"{out}/csv/users")


def read_users_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv(spark, folder, USERS_TABLE_SCHEMA)


def stored_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The follower graph's vertices and links, from one parse of the dump."""
    lists = materialize(_latest_scan(spark, tables_dir, "follower_list", "following_list"), "follower-lists")
    vertices, links = vertices_and_links(lists)
    return materialize(vertices, "follower-vertices"), materialize(links, "follower-links")


def follower_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    vertices, links = stored_graph(spark, tables_dir)
    return connected_components(vertices, links)


def follower_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    vertices, links = stored_graph(spark, tables_dir)
    return pagerank(vertices, links)


def suspicious_profile_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold suspicion scores for every latest profile; saves the full model."""
    model_path = run_dir(spark, "suspicious_profile_model") + "/model"
    return score_profiles(_latest_scan(spark, tables_dir), model_path)


def profile_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable profile lines with their 22 nested fields."""
    return profile_scan(spark, tables_dir)


def repo_language_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each language among repositories created in a year.

    Repos are those of each developer's latest profile, once per id (the row
    from the largest line_no), with a language and a creation date. share is
    repos / all such repos of that year.
    """
    repos = OP.flatten_repos(_latest_scan(spark, tables_dir)).filter(F.col("id").isNotNull()).select(
        "id", "language", "created_at", "line_no"
    )
    unique = OP.latest_by_key(repos, "id", "line_no").filter(
        F.col("language").isNotNull() & F.col("created_at").isNotNull()
    )
    counts = unique.groupBy(F.substring("created_at", 1, 4).alias("year"), "language").agg(F.count("*").alias("repos"))
    totals = counts.groupBy("year").agg(F.sum("repos").alias("_total"))
    return counts.join(totals, "year").select("year", "language", "repos", (F.col("repos") / F.col("_total")).alias("share"))
