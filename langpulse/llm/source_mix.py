"""Mix sources to target weights by weighted sampling without replacement.

Within a source, each document draws the key ``-ln(u) / weight`` with u fixed
by its id: documents taken in key order form an Efraimidis-Spirakis sample, so
good documents tend to come first. A target larger than the source is first
met by whole epochs; the rest is filled in key order up to the word budget.

No source is ever sorted in one task. Keys fall into bins of equal expected
size; totals per bin say how much of a budget is left at the start of a bin, and
documents are put in order only within their bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langpulse.session import materialize
from langpulse.sources.tables import read_table

BINS = 4096


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """source, source_size, target: the words each source gives to the mix.

    ``totals`` has one row per source. Sources in code-point order, null last,
    take the weights in turn and share the total size of all. A source at
    ``max_epochs`` times its size stops there and the others share the rest by
    weight: every target is ``min(cap, level * weight)`` with one common level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    w = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")
    ranked = totals.select("source", "source_size", w.alias("w")).withColumn("cap", F.col("source_size") * max_epochs)
    by_cap = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    # The level if exactly the sources before this one were at their caps.
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("w").over(whole) - F.coalesce(F.sum("w").over(before), F.lit(0.0)))
    levels = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("w") <= F.col("cap"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(whole)).select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.col("level") * F.col("w")).alias("target"))


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, seed: int = 1,
                weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, size) with source_size, target and taken.

    ``taken`` counts the words that the mix takes of a document: its size for
    every whole epoch, once more if the sample holds it, and the part that
    fits for the one document at which the source's budget ends. ``quality``
    (doc_id, weight above 0) makes documents likelier; others weigh 1. Equal
    keys are ordered by doc_id; rows repeated in full share one place in the
    order and the cut. Empty documents take 0. The same rows give the same mix.
    """
    at = ["doc_id", "source", "size"]
    if quality is not None:
        weight = quality.groupBy("doc_id").agg(F.max("weight").alias("weight"))
        docs = docs.join(weight, "doc_id", "left")
    else:
        docs = docs.withColumn("weight", F.lit(1.0))
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) + 0.5) / float(2**52)
    # 1 - exp(-key): in key order, and spread over (0, 1).
    place = 1 - F.pow(u, 1 / F.coalesce("weight", F.lit(1.0)))
    keyed = docs.select(*at, place.alias("place")).withColumn(
        "bin", F.least(F.floor(F.col("place") * BINS), F.lit(BINS - 1)).cast("int"))
    bins = keyed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    totals = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    same = F.col("b.source").eqNullSafe(F.col("t.source"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    plan = bins.alias("b").join(targets.alias("t"), same).select("b.*", "source_size", "target", "epochs", "rest")
    plan = plan.withColumn("room", F.col("rest") - F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    k, p = keyed.alias("k"), plan.alias("p")
    placed = k.join(p, F.col("k.source").eqNullSafe(F.col("p.source")) & (F.col("k.bin") == F.col("p.bin"))).select(
        "k.*", "source_size", "target", "epochs", "room")
    in_bin = Window.partitionBy("source", "bin").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("room") - F.coalesce(F.sum("size").over(in_bin), F.lit(0))
    cut = placed.withColumn("part", F.greatest(F.lit(0), F.least("size", left)))
    return cut.select(
        *at, "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def label_weights(labels: DataFrame) -> DataFrame:
    """doc_id, weight: documents labelled good are drawn twice as readily as unlabelled ones, bad ones half."""
    return labels.filter(F.col("quality").isNotNull()).select(
        "doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, size, source_size, target, taken and source for every document."""
    sizes = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    docs = materialize(sizes, "mix-sizes")
    out = mix_sources(docs, label_weights(read_table(spark, tables_dir, "labels")))
    return out.select("doc_id", "size", "source_size", "target", "taken", "source")
