"""Positions counted from the end of a table, without one global window.

Rows are cut into blocks of the key range. Rows per block are counted (a
table of at most ``max_blocks`` rows), running totals of that small table
give each block's offset, and a window inside each block gives the local
position. No task ever holds more than one block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse.session import materialize as store_once

DEFAULT_BLOCKS = 1 << 16


def _blocked(df: DataFrame, key: str, max_blocks: int) -> tuple[DataFrame, DataFrame] | None:
    stats = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return None
    width = max(1, math.ceil((stats["hi"] - stats["lo"] + 1) / max_blocks))
    blocked = df.withColumn("_block", F.floor((F.lit(stats["hi"]) - F.col(key)) / F.lit(width)))
    counts = blocked.groupBy("_block").agg(F.count("*").alias("_n"), F.min(key).alias("_low"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_block", "_low", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return blocked, offsets


def rank_from_end(df: DataFrame, key: str, name: str = "rank", limit: int | None = None,
                  max_blocks: int = DEFAULT_BLOCKS, materialize: bool = False) -> DataFrame:
    """Adds ``name``: 1 for the row with the largest ``key``, 2 for the next, ...

    ``key`` must be an integer column without repeats or NULLs. With
    ``limit``, only rows ranked 1..limit are kept, and blocks wholly beyond
    the limit are not read. The input is read three
    times (range, block counts, rows); ``materialize=True`` writes an
    expensive input to the shared folder first, so it is computed once.
    """
    if materialize:
        df = store_once(df, "ranked-rows")
    parts = _blocked(df, key, max_blocks)
    if parts is None:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    blocked, offsets = parts
    if limit is not None:
        offsets = offsets.filter(F.col("_before") < limit)
        # A literal bound reaches the scan, which then skips the row groups of earlier blocks.
        blocked = blocked.filter(F.col(key) >= F.lit(offsets.agg(F.min("_low")).first()[0]))
    local = F.row_number().over(Window.partitionBy("_block").orderBy(F.desc(key)))
    ranked = blocked.join(F.broadcast(offsets), "_block").withColumn(
        name, (F.col("_before") + local).cast("bigint")
    ).drop("_block", "_before", "_low")
    if limit is not None:
        ranked = ranked.filter(F.col(name) <= limit)
    return ranked


def take_last(lines: DataFrame, n: int, key: str = "line_id") -> DataFrame:
    """The n rows with the largest key, ranked from 1 (last) on; the input is not changed."""
    return rank_from_end(lines, key, "rank", limit=n)


def attach_from_end(rows: DataFrame, row_key: str, values: DataFrame, value_key: str,
                    value_col: str, name: str) -> DataFrame:
    """The nth row from the end gets the nth value from the end; past the list, NULL.

    ``rows`` is usually parsed from a dump, so it is materialized once.
    """
    r = rank_from_end(rows, row_key, "_pos", materialize=True)
    v = rank_from_end(values.select(value_key, value_col), value_key, "_pos").select(
        "_pos", F.col(value_col).alias(name)
    )
    return r.join(v, "_pos", "left").drop("_pos")
