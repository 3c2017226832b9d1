"""As-of join: each row with the latest record of the same key at or before its own time.

There is no bound on how old that record may be, so a key's rows can't simply
be paired within a window of time. Instead, time is cut into days. Within one
key and day, rows and records are merged in time order; a row that finds no
record there takes the last one of an earlier day, carried forward over a small
table with one row per key and day. A key with millions of records is thereby
spread over its days, and nothing is paired that is not part of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse.session import materialize

DAY_SECONDS = 86_400


def latest_before(rows: DataFrame, records: DataFrame, key: str, at: str, tie: list[str],
                  span_seconds: int = DAY_SECONDS) -> DataFrame:
    """``rows`` with ``record``: the latest of ``records`` with the same ``key`` and ``at`` no later than theirs.

    Of records at the same time, the one with the largest ``tie`` columns
    counts. ``record`` is a struct of all columns of ``records``, NULL where there
    is none; it may itself hold NULLs. Rows and records without a key or time
    find nothing. ``span_seconds`` is the length of the pieces that a key's time
    is cut into; choose it so that one key's records of one piece fit a task.
    """
    span = F.floor(F.unix_micros(at) / F.lit(span_seconds * 1_000_000))
    whole = F.struct(F.col(at), *tie, F.struct(*records.columns).alias("record"))
    row = F.struct(*rows.columns)
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    columns = [F.col(key).alias("key"), span.alias("span"), F.col(at).alias("at")]
    # Inputs are often parsed from messages; storing the few columns avoids doing so for each of the two passes.
    merged = materialize(records.filter(usable).select(*columns, whole.alias("found")).unionByName(
        rows.filter(usable).select(*columns, row.alias("row")), allowMissingColumns=True), "as-of")

    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("key", "span").agg(F.max("found").alias("last")).select(
        "key", "span", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # Records come before rows of the same time, in the order of their tie columns.
    so_far = Window.partitionBy("key", "span").orderBy("at", F.col("row").isNotNull(), "found").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = merged.withColumn("near", F.last("found", ignorenulls=True).over(so_far)).filter("row is not null")
    found = placed.join(carried, ["key", "span"]).select("row.*", F.coalesce("near", "carried")["record"].alias("record"))
    return found.unionByName(rows.filter(~usable), allowMissingColumns=True)
