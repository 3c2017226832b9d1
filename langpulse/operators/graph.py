"""The follower graph: connected groups of developers and PageRank.

Both are iterative DataFrame jobs. Every round's result is written to the
shared folder and read back, which cuts the lineage so that a lost executor
recomputes one round, not all of them; rounds alternate between two folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.functions.values import to_integer
from langpulse.session import RoundTables, materialize

#: Tasks that the vertices of one label are spread over when they look something up by it.
LABEL_SALTS = 16


def vertices_and_links(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertex ids, and directed links follower -> followed from both lists.

    f -> p for each f in p's follower list, p -> g for each g in its
    following list. Only list elements that read as an integer equal to
    another vertex's id count; repeated links count once.
    """
    vertices = profiles.select("id").filter(F.col("id").isNotNull()).distinct()
    followers = profiles.select(F.explode("follower_list").alias("x"), F.col("id").alias("p")).select(
        to_integer(F.trim(F.col("x"))).alias("src"), F.col("p").alias("dst")
    )
    following = profiles.select(F.col("id").alias("p"), F.explode("following_list").alias("x")).select(
        F.col("p").alias("src"), to_integer(F.trim(F.col("x"))).alias("dst")
    )
    links = followers.unionByName(following).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    ).distinct()
    v = vertices.select(F.col("id").alias("_v"))
    links = links.join(v, links.src == v._v, "left_semi").join(v, links.dst == v._v, "left_semi")
    return vertices, links


def component_labels(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id reachable over undirected links.

    Each round merges every vertex into the first of itself and its neighbours,
    in the order of a hash, and keeps the links between merged vertices. The
    hash makes chains of rising ids shrink as fast as other graphs, so the
    links fall by a factor each round and the first rounds cost the most. It
    ends when no link is left. Both tables should be stored, not computed.
    """
    rounds = RoundTables(vertices.sparkSession, "components-links")
    merges = []
    while True:
        links = rounds.store(links.filter("src != dst").select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy(F.col("src").alias("id")).agg(F.min_by("dst", F.xxhash64("dst")).alias("near"))
        merged = materialize(first.select(
            "id", F.when(F.xxhash64("near") < F.xxhash64("id"), F.col("near")).otherwise(F.col("id")).alias("label")
        ), "components-merged")
        merges.append(merged)
        links = links.join(merged.toDF("src", "a"), "src").join(merged.toDF("dst", "b"), "dst").select(
            F.col("a").alias("src"), F.col("b").alias("dst"))
    if not merges:
        return vertices.select("id", F.col("id").alias("component"))
    labels = merges.pop()
    while merges:
        labels = join_by_label(merges.pop(), labels.toDF("label", "next")).select(
            "id", F.coalesce("next", "label").alias("label"))
    labels = materialize(labels, "components-labels")
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    found = join_by_label(labels, smallest).select("id", "component")
    return vertices.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def join_by_label(labels: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join of (id, label) with one row of facts per label.

    In a giant component almost all vertices carry one label. The facts are
    repeated per salt, so that the vertices of one label meet them in several
    tasks.
    """
    facts = facts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1))))
    salted = labels.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(LABEL_SALTS)).cast("int"))
    return salted.join(facts, ["label", "salt"], "left").drop("salt")


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component, size): each vertex with the smallest id it reaches, and how many reach it."""
    labels = component_labels(vertices, links).withColumnRenamed("component", "label")
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return join_by_label(labels, sizes).select("id", F.col("label").alias("component"), "size")


def pagerank(vertices: DataFrame, links: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_rounds: int = 1000) -> DataFrame:
    """(id, rank): the PageRank fixed point; the rank of vertices without
    out-links is shared evenly by all vertices, so ranks sum to 1."""
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank"))
    rounds = RoundTables(vertices.sparkSession, "pagerank-rounds")
    # The joins shuffle at every size: a broadcast would send a table through the driver in each of the many rounds.
    targets = links.groupBy(F.col("src").alias("id")).agg(F.collect_list("dst").alias("targets"))
    ranks = materialize(vertices.select("id").join(targets.hint("merge"), "id", "left").withColumn("rank", F.lit(1.0 / n)),
                        "pagerank-start")
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        flow = ranks.select(F.explode("targets").alias("id"), (F.col("rank") / F.size("targets")).alias("share")).groupBy("id").agg(
            F.sum("share").alias("inflow"))
        sink_mass = ranks.filter("targets is null").select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        new = rounds.store(ranks.join(flow.hint("merge"), "id", "left").select(
            "id", "targets",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + sink_mass / F.lit(n))).alias("rank"),
            F.col("rank").alias("old"),
        ))
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.drop("old")
        if delta is None or delta <= tol:
            return ranks.select("id", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")
