"""Approximate aggregates that stay small however large the input grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, name: str, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per group; exact in effect for small groups, within 1% for large ones."""
    sketch = F.hll_sketch_agg(value, F.lit(log2_buckets))
    return df.groupBy(group).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name))


def heavy_hitters(df: DataFrame, item: str, share: float = 0.01, k: int | None = None,
                  tracked: int = 100_000, name: str = "mentions") -> DataFrame:
    """Items whose count is at least about ``share`` of all rows, in one pass.

    A frequent-items sketch tracks at most ``tracked`` items per task and
    merges across tasks; the total comes from the same aggregation. Items
    are kept from three quarters of ``share`` up, so every item at ``share``
    or above appears and none far below it does.
    """
    top_k = k or max(1, int(2 / share))
    agg = df.agg(
        F.count(item).alias("_total"),
        F.expr(f"approx_top_k({item}, {top_k}, {tracked})").alias("_top"),
    )
    return agg.select("_total", F.explode("_top").alias("_t")).filter(
        F.col("_t.count") >= F.lit(0.75 * share) * F.col("_total")
    ).select(F.col("_t.item").alias(item), F.col("_t.count").cast("double").alias(name))


def quantiles_per_group(df: DataFrame, group: str, value: str, probs: dict[str, float],
                        accuracy: int = 10_000, count_name: str = "questions") -> DataFrame:
    """Approximate quantiles per group; each is a value of the group, rank error ~1/accuracy."""
    keys = list(probs)
    arr = F.percentile_approx(value, [probs[k] for k in keys], accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(value).alias(count_name), arr.alias("_q")
    )
    return out.select(group, count_name, *[F.col("_q")[i].alias(k) for i, k in enumerate(keys)])
