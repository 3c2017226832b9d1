"""Flattening nested profiles and keeping each developer's latest profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse.functions.ids import child_ids, child_ids_legacy, join_ids
from langpulse.schemas import COMMIT_SCHEMA, PROFILE_COLUMNS, REPO_SCHEMA

COMMIT_FIELDS = [f.name for f in COMMIT_SCHEMA.fields]
REPO_FIELDS = [f.name for f in REPO_SCHEMA.fields]


def flatten_users(profiles: DataFrame, line_no: bool = True) -> DataFrame:
    """One 22-column row per profile; the four lists become ';'-joined id text.

    Follower and following ids keep their exact digits and repeats. Commits
    give their committer ids and repos their own ids, skipping NULL ids.
    """
    lists = {
        "follower_list": join_ids(F.col("follower_list")),
        "following_list": join_ids(F.col("following_list")),
        "commit_list": child_ids(F.col("commit_list"), "committer_id"),
        "repo_list": child_ids(F.col("repo_list"), "id"),
    }
    cols = [lists[c].alias(c) if c in lists else F.col(c) for c in PROFILE_COLUMNS]
    return profiles.select(*(["line_no"] if line_no else []), *cols)


def profile_id_lists(profiles: DataFrame) -> DataFrame:
    """The id strings of each profile's lists, in the intended and the legacy form."""
    return profiles.select(
        "line_no", "id",
        join_ids(F.col("follower_list")).alias("follower_ids"),
        join_ids(F.col("following_list")).alias("following_ids"),
        child_ids(F.col("commit_list"), "committer_id").alias("commit_ids"),
        child_ids(F.col("repo_list"), "id").alias("repo_ids"),
        child_ids_legacy(F.col("commit_list"), "committer_id").alias("commit_ids_legacy"),
        child_ids_legacy(F.col("repo_list"), "owner_id").alias("repo_ids_legacy"),
    )


def _flatten_children(profiles: DataFrame, list_col: str, fields: list[str]) -> DataFrame:
    exploded = profiles.select(
        "line_no", F.col("id").alias("user_id"),
        F.posexplode(list_col).alias("_pos", "_child"),
    )
    return exploded.select(
        "line_no", (F.col("_pos") + 1).cast("int").alias("position"), "user_id",
        *[F.col(f"_child.{f}").alias(f) for f in fields],
    )


def flatten_repos(profiles: DataFrame) -> DataFrame:
    """One row per embedded repo; NULL or empty lists give none."""
    return _flatten_children(profiles, "repo_list", REPO_FIELDS)


def flatten_commits(profiles: DataFrame) -> DataFrame:
    """One row per embedded commit; commits carry no id and are not de-duplicated."""
    return _flatten_children(profiles, "commit_list", COMMIT_FIELDS)


def override_column(df: DataFrame, column: str, value: str) -> DataFrame:
    """Every row's ``column`` replaced by one constant."""
    return df.withColumn(column, F.lit(value))


def latest_per_id(rows: DataFrame, id_col: str = "id", time_col: str = "updated_at",
                  tie_col: str = "line_no") -> DataFrame:
    """For each non-NULL id, the row with the latest time (NULL oldest), then largest tie_col.

    A max over a (time, tie, row) struct is a partial aggregation, so a
    developer with many versions does not concentrate work in one task, and
    the result is the same whatever order or grouping the rows came in.
    """
    cols = rows.columns
    parsed = F.col(time_col).try_cast("timestamp")
    ts = F.coalesce(parsed, F.lit("0001-01-01 00:00:00").cast("timestamp"))
    ranked = rows.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"),
        F.struct(parsed.isNotNull().alias("_has_t"), ts.alias("_t"), F.col(tie_col).alias("_tie"),
                 F.struct(*cols).alias("_row")).alias("_v"),
    )
    return ranked.groupBy("_id").agg(F.max("_v").alias("_v")).select("_v._row.*")


def profile_versions(rows: DataFrame) -> DataFrame:
    """Flattened profile rows as open versions, each valid from the time in ``updated_at``.

    A missing or unreadable time is NULL and counts as older than all others.
    """
    rest = [c for c in rows.columns if c != "id"]
    return rows.select("id", F.col("updated_at").try_cast("timestamp").alias("valid_from"),
                       F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("current"), *rest)


def merged_versions(versions: DataFrame) -> DataFrame:
    """Each version once, valid until the next one of its id; only the last is current.

    Rows with the same id and time are one version, the one with the largest
    line_no. The times are worked out anew for stored and new versions
    together, so one that arrives late closes where the next begins.
    """
    columns = versions.columns
    one = versions.groupBy("id", "valid_from").agg(F.max_by(F.struct(*columns), "line_no").alias("v")).select("v.*")
    by_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    return one.withColumn("valid_to", F.lead("valid_from").over(by_time)).withColumn(
        "current", F.lead("id").over(by_time).isNull()).select(*columns)


def latest_by_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """For each key, the row with the largest ``order_col``."""
    cols = rows.columns
    return rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r")).select("_r.*")


def top_k_per_group(rows: DataFrame, group: str, order: list, k: int, rank_name: str = "rank",
                    salt_buckets: int = 64, salt_col: str | None = None) -> DataFrame:
    """The first k rows of each group by ``order``, with their 1-based rank.

    Two rounds: first the top k inside each (group, salt) slice, then the top k
    among those few candidates. A group holding much of the data is thereby
    spread over ``salt_buckets`` tasks instead of one.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col) if salt_col else F.struct(*rows.columns)), F.lit(salt_buckets))
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    candidates = rows.withColumn("_salt", salt).withColumn("_r", F.row_number().over(first)).filter(
        F.col("_r") <= k
    ).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final).cast("int")).filter(
        F.col(rank_name) <= k
    )
