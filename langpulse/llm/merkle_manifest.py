"""A Merkle tree over the rows of a table, to prove later that a row is still the same.

Every row is a leaf: a hash of its columns. The leaves of one group (such as a
language) are ordered by their id, and every eight neighbours are hashed into
a node of the next level until one node, the group's root, remains; the group
roots are joined in the same way. A row's proof holds the siblings it meets on
the way up, so whoever knows the root can check one row without the others.

Only every third level is stored. The levels between are recomputed where a
proof needs them, for one aligned subtree of at most 512 stored nodes at a
time, and dropped again. Everything runs as DataFrame functions, and no task
holds more than its rows and one subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langpulse.session import materialize

FAN_OUT = 8
#: Levels from one stored level to the next, and the stored nodes of a subtree that spans them.
STEP = 3
SUBTREE = FAN_OUT ** STEP


@dataclass(frozen=True)
class Manifest:
    """Stored levels (tree, place, hash, total) from the leaves up; the last holds one row per tree.

    ``total`` counts the nodes that the tree has on that level.
    """

    columns: list[str]
    key: str
    groups: list[DataFrame]
    roots: list[DataFrame]

    def root(self) -> str | None:
        """The hash over the whole table; None for an empty one."""
        top = self.roots[-1].first()
        return top and top["hash"]


def row_hash(columns: list[str]) -> Column:
    """Lower-case hex SHA-256 of a row: per column its text behind the length in bytes and a colon, or - for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, and the tree's ``total``.

    Rows are dealt out by ranges of that order, so a tree with most of the rows
    is spread over many tasks; only the counts per range and tree are summed up.
    """
    by = ["tree", *order]
    at = F.monotonically_increasing_id()  # the range's number, then the place in the range
    ranged = materialize(rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", at.alias("at"), F.shiftright(at, 33).alias("range")), "merkle-order")
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("total"))
    return ranged.join(counts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def subtrees(nodes: DataFrame, *more: str) -> DataFrame:
    """One row per aligned subtree: its stored ``members`` in order, and the levels recomputed above them.

    ``level0`` to ``level3`` hold the hashes, of which ``steps`` lead up.
    """
    def above(level: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.expr(f"(size({level}) - 1) div {FAN_OUT}")), lambda run: F.sha2(
            F.array_join(F.slice(level, run * FAN_OUT + 1, FAN_OUT), ""), 256))

    steps = F.lit(STEP)
    for i in reversed(range(STEP)):
        steps = F.when(F.col("total") <= FAN_OUT ** i, i).otherwise(steps)
    found = nodes.groupBy("tree", F.expr(f"place div {SUBTREE}").alias("parent")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", *more))).alias("members"), F.first("total").alias("total"))
    found = found.withColumn("steps", steps).withColumn("level0", F.col("members.hash"))
    for i in range(STEP):
        found = found.withColumn(f"level{i + 1}", above(f"level{i}"))
    return found


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels over ``leaves`` (tree, place, hash, total)."""
    levels = [leaves]
    while not levels[-1].filter("total > 1").isEmpty() or len(levels) == 1:
        tops = F.get(F.array(*[F.get(f"level{i}", 0) for i in range(STEP + 1)]), "steps")
        levels.append(materialize(subtrees(levels[-1]).select(
            "tree", F.col("parent").alias("place"), tops.alias("hash"),
            F.ceil(F.col("total") / SUBTREE).alias("total")), "merkle-level"))
    return levels


def build_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang") -> Manifest:
    """Hash every row of ``docs`` over ``columns`` and store the tree.

    Groups follow each other by their UTF-8 bytes, rows without one first. Rows
    with equal keys are ordered by their hashes, those without a key come
    first. An empty table has no root.
    """
    # Equal rows may be a large part of all; numbering them lets them be dealt over several ranges.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = materialize(docs.select(tree.alias("tree"), F.col(key).alias("key"), row_hash(columns).alias("hash"),
                                     F.monotonically_increasing_id().alias("copy")), "merkle-leaves")
    groups = grow(materialize(in_order(hashed, "key", "hash", "copy").drop("copy"), "merkle-level"))
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash")
    return Manifest(columns, key, groups, grow(materialize(in_order(tops, "key"), "merkle-level")))


def proofs(levels: list[DataFrame], above: DataFrame, *more: str) -> DataFrame:
    """The leaves of ``levels`` with their ``proof``, the columns ``more``, and those of their tree in ``above``.

    A proof has a (left, right) pair for each step up: the siblings before and after, joined.
    """
    def siblings(level: str, i: Column) -> Column:
        place = i % FAN_OUT
        return F.struct(F.array_join(F.slice(level, i - place + 1, place), "").alias("left"),
                        F.array_join(F.slice(level, i + 2, FAN_OUT - 1 - place), "").alias("right"))

    def own(member: Column, i: Column) -> Column:
        steps = F.array(*[siblings(f"level{k}", F.floor(i / FAN_OUT ** k).cast("int")) for k in range(STEP)])
        return F.struct(member.alias("member"), F.slice(steps, F.lit(1), F.col("steps")).alias("steps"))

    known = above.withColumn("parent", F.lit(0).cast("long"))
    kept = [c for c in above.columns if c not in ("tree", "proof")]
    for level in reversed(levels[:-1]):
        extra = more if level is levels[0] else ()
        found = subtrees(level, *extra).join(known, ["tree", "parent"]).select(
            "tree", *kept, "proof", F.explode(F.transform("members", own)).alias("node"))
        known = found.select("tree", *kept, F.concat("node.steps", "proof").alias("proof"),
                             F.col("node.member.place").alias("parent"), "node.member.hash",
                             *[f"node.member.{c}" for c in extra])
        kept = [c for c in kept if c != "hash"]
        known = known if level is levels[0] else known.drop("hash")
    return known.drop("parent")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def check_rows(manifest: Manifest, presented: DataFrame) -> DataFrame:
    """Fold the hash of each presented row with the proof stored for its key.

    Returns a row per leaf: the key, ``leaf``, ``subroot``, ``root``, ``proof``,
    ``folded_root`` and ``verified``, which is true where the fold ends in the
    root. A leaf whose row is not presented is not verified. A key that several
    presented rows share stands for the one with the smallest hash, so equal
    copies are verified and different rows under one key are not all.
    """
    hashes = presented.groupBy(F.col(manifest.key).alias("shown_key")).agg(
        F.min(row_hash(manifest.columns)).alias("shown"))
    leaves = manifest.groups[0]
    leaves = leaves.join(hashes, leaves["key"].eqNullSafe(hashes["shown_key"]), "left").drop("shown_key")
    start = manifest.roots[-1].select("tree", F.col("hash").alias("root"), F.array().cast(
        "array<struct<left: string, right: string>>").alias("proof"))
    subroots = proofs(manifest.roots, start, "key").select(
        F.col("key").alias("tree"), "root", F.col("hash").alias("subroot"), "proof")
    found = proofs([leaves, *manifest.groups[1:]], subroots, "key", "shown")
    found = found.withColumn("folded_root", fold(F.col("shown"), F.col("proof")))
    return found.select(F.col("key").alias(manifest.key), F.col("hash").alias("leaf"), "subroot", "root", "proof", "folded_root",
                        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def proof_hash(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)
