"""Find near copies among embeddings by a neighbour graph that refines itself.

Every vector keeps a list of the nearest ones met so far. The first lists come
from buckets of random projections. Then neighbours of a common neighbour are
compared with each other, round after round, as they are likely to be near
each other, too. After each round, a sample of vectors is compared with all
rows; rounds go on until the lists hold what this audit finds. Vectors travel
as one signed byte per component meanwhile, since lists only rank.

A list full of near copies is too short: there may be more. Storing longer
lists would write out all pairs of a large group of copies. Instead, the
search is repeated among every eighth of the vectors with full lists, which
makes each list reach eight times as far, until none is full. Vectors with
full lists are counted against their whole group, block by block, and only
the counts leave the tasks.

Two groups may touch in a few vectors whose lists hold nothing but their own
group. So vectors with full lists are also gathered in balls, and balls of
different groups that are not too far apart for a link are compared vector by
vector. All links are decided on the full vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.llm.text_arrays import text_buffers
from langpulse.operators.graph import component_labels
from langpulse.session import materialize
from langpulse.sources.tables import read_table

#: Neighbours in a list.
NEIGHBOURS = 16
#: Vectors compared with each other at once, about; larger groups are split at random, anew each round.
GROUP = 64
#: First rounds, which use random projections, and rounds before the first audit.
PROJECTIONS, ROUNDS = 4, 6
#: Vectors of the audit, the share of their neighbours that the lists must hold, and the most rounds until then.
AUDITED, RECALL, MOST_ROUNDS = 1000, 0.99, 40
#: One of so many vectors with full lists takes part in the next search.
THINNING = 8
#: Least and most vectors in a block of a group.
BLOCKS = 128, 4096
#: How far a similarity of the one-byte vectors may be off.
SLACK = 0.01


def units(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    rows = pa.compute.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def coded(codes: pa.Array) -> np.ndarray:
    """One-byte vectors of one size as rows of length 1."""
    rows = text_buffers(codes)[0].view(np.int8).reshape(len(codes), -1).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one other than 0."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows (vec_id, a, b: a 128-bit digest, null if unusable), and the distinct vectors.

    Those have a number ``node``, ``first_id``, ``copies``, the vector, its ``size`` and its ``code``.
    """
    good = usable(F.col("embedding"))
    digest = [F.when(good, F.xxhash64(*more, "embedding")).alias(name) for name, more in (("a", []), ("b", [F.lit(1)]))]
    keyed = rows.select("vec_id", *digest, F.when(good, F.col("embedding")).alias("embedding"))
    found = keyed.filter("a is not null").groupBy("a", "b").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.empty(batch.num_rows, object)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                rows = units(batch.column("embedding").take(pa.array(at)), int(size))
                rows = np.rint(127 * rows / np.abs(rows).max(axis=1, keepdims=True)).astype(np.int8)
                codes[at] = [r.tobytes() for r in rows]
            yield batch.append_column("code", pa.array(codes, pa.binary()))

    found = found.select("*", F.size("embedding").alias("size"), F.monotonically_increasing_id().alias("node"))
    schema = found.schema.add("code", "binary")
    return keyed.drop("embedding"), materialize(materialize(found, "embedding-distinct").mapInArrow(encode, schema), "embedding-nodes")


def projected(nodes: DataFrame, count: int, seed: int) -> DataFrame:
    """group, node: each vector in the bucket of the sides of random planes that it lies on, with about GROUP others."""
    bits = max(0, int(np.ceil(np.log2(max(1, count) / GROUP))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            group = np.zeros(batch.num_rows, np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                planes = np.random.default_rng([seed, size]).standard_normal((size, bits)).astype(np.float32)
                sides = coded(batch.column("code").take(pa.array(at))) @ planes > 0
                group[at] = sides @ (1 << np.arange(bits)) + (int(size) << 40)
            yield pa.RecordBatch.from_arrays([pa.array(group), batch.column("node")], ["group", "node"])

    return nodes.select("node", "size", "code").mapInArrow(run, "group long, node long")


def around(nodes: DataFrame, lists: DataFrame) -> DataFrame:
    """group, node: a group for each vector, with its neighbours and those that have it as a neighbour."""
    links = lists.select("node", F.explode("near.other").alias("other"))
    return links.select(F.col("node").alias("group"), F.col("other").alias("node")).union(
        links.select(F.col("other").alias("group"), "node")).union(nodes.select("node", "node")).distinct()


def compare_groups(groups: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
    """node, other, similarity: for each member of a group the nearest others, if nearer than ``least``.

    ``groups`` holds (group, node), ``nodes`` (node, code, least). Groups that are much
    larger than GROUP are dealt out at random into parts of that size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
            column = batch.column("members")
            node, code, least = column.flatten().flatten()
            node, least = node.to_numpy(), least.to_numpy()
            at = column.offsets.to_numpy() - column.offsets[0].as_py()
            for a, b in zip(at[:-1], at[1:], strict=True):
                rows = coded(code.slice(a, b - a))
                near = np.round(rows @ rows.T, 4)
                near[np.diag_indices(b - a)] = -2
                best = np.argpartition(-near, min(NEIGHBOURS, b - a) - 1, axis=1)[:, :NEIGHBOURS]
                values = np.take_along_axis(near, best, axis=1)
                own, rank = np.nonzero(values > np.maximum(least[a:b, None], -1.5))
                for out, x in zip(found, (node[a + own], node[a + best[own, rank]], values[own, rank]), strict=True):
                    out.append(x)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["node", "other", "similarity"])

    groups = materialize(groups, "embedding-groups")
    large = groups.groupBy("group").agg(F.count("*").alias("n")).filter(F.col("n") > 2 * GROUP)
    part = F.pmod(F.xxhash64("node", F.lit(seed)), F.coalesce(F.ceil(F.col("n") / GROUP), F.lit(1)))
    placed = groups.join(large, "group", "left").select("group", part.alias("part"), "node").join(nodes, "node")
    return placed.groupBy("group", "part").agg(F.collect_list(F.struct("node", "code", "least")).alias("members")).filter(
        "size(members) > 1").select("members").mapInArrow(run, "node long, other long, similarity float")


def merged(lists: DataFrame | None, found: DataFrame) -> DataFrame:
    """The nearest of the old and the new neighbours, nearest first.

    A vector that is near very many others is found in many groups, so lists are cut to length in two steps.
    """
    pair = F.struct("similarity", "other")
    found = found.select("node", pair.alias("near"))
    if lists is not None:
        found = found.union(lists.select("node", F.explode("near")))
    cut = lambda near: F.slice(F.sort_array(near, asc=False), 1, NEIGHBOURS)
    found = found.groupBy("node", F.pmod(F.xxhash64("near.other"), F.lit(16)).alias("salt")).agg(
        cut(F.collect_set("near")).alias("near"))
    return found.groupBy("node").agg(cut(F.flatten(F.collect_list("near"))).alias("near"))


def audit(nodes: DataFrame, lists: DataFrame, threshold: float) -> float:
    """The share of near copies of sampled vectors that their lists hold, as far as these have room."""
    sample = nodes.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "size", "code").toArrow()
    ids, lengths, codes = (sample.column(i).combine_chunks() for i in range(3))
    ids, lengths = ids.to_numpy(), lengths.to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size = batch.column("node").to_numpy(), batch.column("size").to_numpy()
            for length in np.intersect1d(lengths, size):
                ask, rows = np.flatnonzero(lengths == length), np.flatnonzero(size == length)
                near = coded(codes.take(pa.array(ask))) @ coded(batch.column("code").take(pa.array(rows))).T
                near = np.round(near, 4) >= threshold
                near &= ids[ask][:, None] != node[rows]
                yield pa.RecordBatch.from_arrays([pa.array(ids[ask]), pa.array(near.sum(axis=1))], ["node", "n"])

    true = nodes.select("node", "size", "code").mapInArrow(run, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    held = F.size(F.filter("near", lambda x: x["similarity"] >= threshold))
    room = F.least("n", F.lit(NEIGHBOURS))
    found = true.join(lists, "node", "left").agg(
        F.sum(F.least(F.coalesce(held, F.lit(0)), room)).alias("held"), F.sum(room).alias("true")).first()
    return found["held"] / found["true"] if found["true"] else 1.0


def neighbour_lists(nodes: DataFrame, threshold: float, seed: int = 0) -> DataFrame:
    """node and ``near``: up to NEIGHBOURS (similarity, other) of each vector, nearest first."""
    lists, count = None, nodes.count()
    for step in range(MOST_ROUNDS):
        known = nodes.select("node", "code", F.lit(-2.0).cast("float").alias("least"))
        if lists is not None:
            least = F.when(F.size("near") == NEIGHBOURS, F.element_at("near", -1)["similarity"])
            known = known.drop("least").join(lists.select("node", least.alias("least")), "node", "left").fillna({"least": -2.0})
        # Every third of the later rounds has new projections, for vectors that no chain of neighbours leads to.
        refine = step >= PROJECTIONS and (step - PROJECTIONS) % 3 != 2
        groups = around(nodes, lists) if refine else projected(nodes, count, seed + step)
        lists = materialize(merged(lists, compare_groups(groups, known, seed + step)), "embedding-lists")
        # A group of all vectors has compared them all.
        if count <= 2 * GROUP or step + 1 >= ROUNDS and audit(nodes, lists, threshold) >= RECALL:
            return lists
    raise RuntimeError(f"the neighbour lists lack near copies after {MOST_ROUNDS} rounds")


def exact_links(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """src, dst: the pairs of the lists, smaller node first, whose full vectors are as near as that."""
    pairs = lists.select("node", F.explode("near").alias("n")).filter(F.col("n.similarity") >= threshold - SLACK).select(
        F.least("node", "n.other").alias("src"), F.greatest("node", "n.other").alias("dst")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for length in np.unique(size):
                part = batch.take(pa.array(np.flatnonzero(size == length)))
                near = np.einsum("ij,ij->i", *(units(part.column(c), int(length)) for c in ("u", "v"))) >= threshold
                yield part.select(["src", "dst"]).filter(pa.array(near))

    full = nodes.select("node", "size", "embedding")
    pairs = pairs.join(full.toDF("src", "size", "u"), "src").join(full.select("node", "embedding").toDF("dst", "v"), "dst")
    return pairs.select("src", "dst", "size", "u", "v").mapInArrow(run, "src long, dst long")


def in_pairs(rows: DataFrame, key: str) -> DataFrame:
    """The rows once for each pair (i, j) of the ``parts`` that a hash of their key deals them into; ``own`` is theirs."""
    rows = rows.withColumn("own", F.pmod(F.xxhash64(key), F.col("parts")).cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumn("i", F.least("own", "with")).withColumn("j", F.greatest("own", "with")).drop("parts", "with")


def gather_balls(members: DataFrame, threshold: float) -> DataFrame:
    """Balls that hold all ``members``: component, ball, size, centre, reach (an angle) and their nodes.

    Each ball is made of the vectors near to one that no other ball holds yet.
    """
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCKS[1]).cast("int").alias("parts"))
    placed = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))

    def run(table: pa.Table) -> pa.Table:
        rows = units(table.column("embedding").combine_chunks(), table.column("size")[0].as_py())
        node, left, found = table.column("node").to_numpy(), np.arange(len(rows)), []
        while len(left):
            near = rows[left] @ rows[left[0]] >= threshold
            near[0] = True
            inside, left = left[near], left[~near]
            centre = rows[inside].sum(axis=0)
            centre /= np.linalg.norm(centre)
            found.append((node[inside[0]], centre, np.arccos(np.clip(rows[inside] @ centre, -1, 1)).max(), node[inside]))
        ball, centre, reach, nodes = (list(x) for x in zip(*found, strict=True))
        same = table.select(["component", "size"]).slice(0, 1).take([0] * len(found))
        return pa.table({"component": same.column(0), "ball": ball, "size": same.column(1), "centre": centre, "reach": reach, "nodes": nodes})

    return placed.select("component", "part", "node", "size", "embedding").groupBy("component", "part").applyInArrow(
        run, "component long, ball long, size int, centre array<double>, reach double, nodes array<long>")


def close_balls(balls: DataFrame, threshold: float) -> DataFrame:
    """one, other: balls of different components that are near enough for a link between their vectors."""
    parts = balls.groupBy("size").agg(F.ceil(F.count("*") / BLOCKS[1]).cast("int").alias("parts"))
    widest = np.arccos(threshold) + 1e-6

    def run(table: pa.Table) -> pa.Table:
        centre = units(table.column("centre").combine_chunks(), table.column("size")[0].as_py())
        own, ball, component, reach = (table.column(c).to_numpy() for c in ("own", "ball", "component", "reach"))
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        first, second, found = np.flatnonzero(own == i), np.flatnonzero(own == j), []
        for start in range(0, len(first), 512):
            at = first[start:start + 512]
            angle = np.arccos(np.clip(centre[at] @ centre[second].T, -1, 1))
            near = (angle <= reach[at, None] + reach[second] + widest) & (component[at, None] != component[second])
            if i == j:
                near &= ball[at, None] < ball[second]
            a, b = np.nonzero(near)
            found.append((ball[at[a]], ball[second[b]]))
        return pa.table({name: np.concatenate([f[k] for f in found] or [ball[:0]]) for k, name in enumerate(("one", "other"))})

    placed = in_pairs(balls.drop("nodes").join(parts, "size"), "ball")
    return placed.groupBy("size", "i", "j").applyInArrow(run, "one long, other long")


def links_between_components(members: DataFrame, threshold: float) -> DataFrame:
    """src, dst: for all components with a link between their ``members``, at least one such link."""
    balls = materialize(gather_balls(members, threshold), "embedding-balls")
    pairs = materialize(close_balls(balls, threshold), "embedding-close-balls")

    def run(table: pa.Table) -> pa.Table:
        rows = units(table.column("embedding").combine_chunks(), table.column("size")[0].as_py())
        node, inside = table.column("node").to_numpy(), table.column("ball").to_numpy() == table.column("one").to_numpy()
        first, second = np.flatnonzero(inside), np.flatnonzero(~inside)
        for start in range(0, len(first), 512):
            a, b = np.nonzero(rows[first[start:start + 512]] @ rows[second].T >= threshold)
            if len(a):
                return pa.table({"src": node[first[start + a[:1]]], "dst": node[second[b[:1]]]})
        return pa.table({"src": node[:0], "dst": node[:0]})

    sides = pairs.withColumn("ball", F.explode(F.array("one", "other")))
    placed = sides.join(balls.select("ball", F.explode("nodes").alias("node")), "ball").join(
        members.select("node", "size", "embedding"), "node")
    return placed.groupBy("one", "other").applyInArrow(run, "src long, dst long")


def count_in_components(members: DataFrame, threshold: float) -> DataFrame:
    """node, n: how many rows the ``members`` (component, node, size, copies, embedding) link with in their component.

    Each row counts itself, too. Blocks of a component are compared pair by pair.
    """
    low, high = BLOCKS
    block = F.greatest(F.lit(low), F.least(F.lit(high), F.count("*") / 8))
    wide = members.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    placed = in_pairs(members.join(wide, "component"), "node")

    def run(table: pa.Table) -> pa.Table:
        rows = units(table.column("embedding").combine_chunks(), table.column("size")[0].as_py())
        own, copies = table.column("own").to_numpy(), table.column("copies").to_numpy()
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        first, second, n = np.flatnonzero(own == i), np.flatnonzero(own == j), np.zeros(len(rows), np.int64)
        for start in range(0, len(first), 512):
            at = first[start:start + 512]
            near = rows[at] @ rows[second].T >= threshold
            n[at] += near @ copies[second]
            if i != j:
                n[second] += copies[at] @ near
        return pa.table({"node": table.column("node"), "n": pa.array(n)})

    return placed.groupBy("component", "i", "j").applyInArrow(run, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def linked_groups(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each node of a link reaches."""
    linked = materialize(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "embedding-linked")
    return materialize(component_labels(linked, links).toDF("node", "component"), "embedding-components")


def near_copies(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``rows`` (vec_id, embedding).

    Rows link if the cosine of their vectors is at least ``threshold``.
    ``n_links`` counts the other rows that a row links with, ``component_id``
    is the smallest vec_id that it reaches over links, itself included, and a
    row with that id is kept. Null vectors, those without a component other
    than 0, and those with a null or non-finite one link with nothing; neither
    do vectors of different sizes. Rows that share a vec_id are judged by
    their own vectors; a row without one is never kept.
    """
    keyed, nodes = distinct_vectors(rows)
    active, links, crowded, seed = nodes, None, None, 0
    while not active.isEmpty():
        lists = neighbour_lists(active, threshold, seed)
        found = exact_links(active, lists, threshold)
        links = materialize(found if links is None else links.union(found).distinct(), "embedding-links")
        full = lists.filter((F.size("near") == NEIGHBOURS) & (F.element_at("near", -1)["similarity"] >= threshold - SLACK))
        crowded = crowded or materialize(full.select("node"), "embedding-crowded")
        seed += MOST_ROUNDS
        few = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(THINNING)) == 0
        active = materialize(active.join(full.filter(few), "node", "left_semi"), "embedding-thinned")
    if links is None:
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.col("vec_id").isNotNull().alias("kept"))

    both = links.toDF("node", "other").union(links.select("dst", "src"))
    groups = linked_groups(links)
    full = crowded.join(nodes, "node").select("node", "size", "copies", "embedding")
    placed = lambda: materialize(full.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "embedding-members")
    members = placed()
    between = materialize(links_between_components(members, threshold), "embedding-between")
    if not between.isEmpty():
        groups = linked_groups(materialize(links.union(between), "embedding-all-links"))
        members = placed()
    inside = count_in_components(members, threshold)
    one_crowded, other_crowded = (crowded.select(F.col("node").alias(c), F.lit(True).alias(f"{c}_crowded")) for c in ("node", "other"))
    copies = nodes.select("node", "copies")
    listed = both.join(one_crowded, "node", "left").join(other_crowded, "other", "left").filter(
        "node_crowded is null or other_crowded is null").join(copies.toDF("other", "n"), "other").select("node", "n")
    others = inside.join(copies, "node").select("node", (F.col("n") - F.col("copies")).alias("n")).union(listed).groupBy("node").agg(
        F.sum("n").alias("n"))

    ids = nodes.select("node", "a", "b", "first_id", "copies")
    first = groups.join(ids, "node").groupBy("component").agg(F.min("first_id").alias("smallest"))
    known = ids.join(others, "node", "left").join(groups.join(first, "component").drop("component"), "node", "left").select(
        "a", "b", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("smallest", "first_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return keyed.join(known, ["a", "b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all rows of the embeddings table."""
    return near_copies(read_table(spark, tables_dir, "embeddings"))
