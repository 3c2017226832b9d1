"""Operators keep exact results when one key holds a large share of the rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from langpulse.operators.profiles import latest_per_id, top_k_per_group
from langpulse.operators.sketches import heavy_hitters


def test_salted_top_k_matches_a_plain_sort(spark):
    rnd = random.Random(7)
    rows = [("hot", i, rnd.randint(0, 50)) for i in range(5000)] + [("cold", i, rnd.randint(0, 5)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, id long, stars long")
    got = {(r.g, r.rank): (r.id, r.stars) for r in
           top_k_per_group(df, "g", [F.desc("stars"), F.asc("id")], 3, salt_col="id", salt_buckets=16).collect()}
    want = {}
    for g in ("hot", "cold"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want.update({(g, i + 1): (r[1], r[2]) for i, r in enumerate(ordered)})
    assert got == want


def test_latest_version_of_a_hot_id(spark):
    rows = [(i, 1001, f"2024-01-{1 + i % 28:02d}T00:00:00Z") for i in range(3000)] + [(9000, 5, None), (9001, 5, None)]
    df = spark.createDataFrame(rows, "line_no long, id long, updated_at string")
    got = {r.id: r.line_no for r in latest_per_id(df).collect()}
    newest = max((r for r in rows if r[1] == 1001), key=lambda r: (r[2], r[0]))
    assert got == {1001: newest[0], 5: 9001}


def test_heavy_hitters_on_a_skewed_stream(spark):
    # made-up tag stream: one tag holds a third of all rows, a long tail of rare ones
    tags = ["python"] * 3000 + ["go"] * 300 + ["rust"] * 90 + ["zig"] * 20 + [f"t{i}" for i in range(5600)]
    spark_df = spark.createDataFrame([(t,) for t in tags], "Tag string").repartition(8)
    got = {r.Tag: r.mentions for r in heavy_hitters(spark_df, "Tag", share=0.01).collect()}
    total, true = len(tags), Counter(tags)
    for t, c in true.items():
        if c >= 0.01 * total:
            assert abs(got[t] - c) <= 0.01 * c
        if c < 0.005 * total:
            assert t not in got
