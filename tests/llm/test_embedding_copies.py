"""Links and groups of near copies against all pairs; the vectors are made up for the test."""

import numpy as np

from langpulse.llm.embedding_copies import near_copies

SCHEMA = "vec_id long, embedding array<double>, node string, size string"


def all_pairs(rows, threshold=0.9):
    """n_links and component_id of every row from the full matrix of cosines."""
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= threshold
    smallest, changed = ids.copy(), True
    while changed:
        found = np.array([smallest[near].min() for near in linked])
        changed = bool((found != smallest).any())
        smallest = found
    return dict(zip(ids.tolist(), zip((linked.sum(axis=1) - 1).tolist(), smallest.tolist(), strict=True), strict=True))


def test_links_and_groups_match_all_pairs(spark):
    """Random vectors, pairs, exact and scaled copies, and a group with far more members than a list has room for."""
    rng = np.random.default_rng(5)
    around = lambda centre, n, noise: centre + noise * rng.standard_normal((n, 32)) * np.linalg.norm(centre) / 32 ** 0.5
    centres = rng.standard_normal((30, 32))
    vectors = [*rng.standard_normal((400, 32)), *around(centres[0], 300, 0.2), *np.repeat(centres[1:2], 40, axis=0),
               *[3 * centres[1]], *[v for c in centres[2:] for v in around(c, 3, 0.15)]]
    order = rng.permutation(len(vectors))
    rows = [(int(i), vectors[i].tolist()) for i in order]
    found = near_copies(spark.createDataFrame([(*r, "?", "?") for r in rows], SCHEMA).repartition(4)).collect()
    expected = all_pairs(rows)
    assert len(found) == len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    missed = [r for r in found if (r["n_links"], r["component_id"]) != expected[r["vec_id"]]]
    assert len(missed) <= 2, missed


def test_large_groups_that_touch_in_one_pair(spark):
    """The two vectors that link the groups have many nearer ones in their own group."""
    rng = np.random.default_rng(8)
    degrees = np.radians([0] * 40 + [8, 32] + [40] * 40 + [180] * 30)
    vectors = np.stack([np.cos(degrees), np.sin(degrees)] + [np.zeros(len(degrees))] * 6, axis=1)
    vectors += 0.002 * rng.standard_normal(vectors.shape)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_copies(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    expected = all_pairs(rows)
    assert expected[81][1] == 0
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_vectors_without_a_direction_and_rows_without_an_id(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 0.0]),
            (8, [1e200, 1.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.001]), (7, [0.0, 1.0])]
    found = near_copies(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    got = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in found)
    assert got == [(0, 2, 7, False), *[(i, 0, i, True) for i in range(1, 7)], (7, 0, 7, True), (7, 2, 7, True),
                   (8, 2, 7, False), (9, 0, 9, True)]


def test_an_empty_table_gives_an_empty_result(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
