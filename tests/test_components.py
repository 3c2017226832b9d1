"""Component labels against a plain union-find."""

from __future__ import annotations

import random

import pytest

from langpulse.operators.graph import component_labels, pagerank
from langpulse.session import RoundTables

RANDOM = random.Random(1)
CASES = {
    "path": (200, [(i, i + 1) for i in range(199)]),
    "star": (1000, [(500, i) for i in range(900)]),
    "random": (1000, [(RANDOM.randrange(1000), RANDOM.randrange(1000)) for _ in range(600)]),
    "loops and repeats": (4, [(1, 1), (2, 3), (3, 2), (2, 3)]),
    "no links": (5, []),
}


def smallest_reached(n: int, links: list[tuple[int, int]]) -> dict[int, int]:
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in range(n)}


@pytest.mark.parametrize("case", CASES)
def test_component_labels(spark, case):
    n, links = CASES[case]
    found = component_labels(spark.range(n), spark.createDataFrame(links, "src long, dst long")).collect()
    assert len(found) == n
    assert {r["id"]: r["component"] for r in found} == smallest_reached(n, links)


def test_rank_rounds_send_no_table_through_the_driver(spark, monkeypatch, capsys):
    store = RoundTables.store
    monkeypatch.setattr(RoundTables, "store", lambda self, df: df.explain() or store(self, df))
    vertices = spark.createDataFrame([(i,) for i in range(4)], "id long")
    links = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 3)], "src long, dst long")
    ranks = {r.id: r.rank for r in pagerank(vertices, links, tol=1e-3).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and ranks[0] == ranks[3]
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
