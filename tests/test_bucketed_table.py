"""Tables merged by key: only touched buckets change, and versions find their place in any order."""

import glob
import itertools
import os

from compare import rows_of_df
from langpulse.operators.profiles import merged_versions, profile_versions
from langpulse.session import run_dir
from langpulse.sinks.bucketed_table import current_buckets, merge_bucketed, read_bucketed

SCHEMA = "line_no long, id long, updated_at string"


def biggest(rows):
    return rows.groupBy("id").agg({"line_no": "max"}).toDF("id", "line_no")


def test_a_small_update_leaves_other_buckets_alone(spark):
    table = run_dir(spark, "bucketed")
    merge_bucketed(spark.range(1000).selectExpr("id", "id AS line_no"), table, "id", biggest)
    before = current_buckets(spark, table)[1]
    merged = merge_bucketed(spark.createDataFrame([(7, 5000), (8, 1)], "id long, line_no long"), table, "id", biggest)
    after = current_buckets(spark, table)[1]
    assert len(before) == len(after) == 64
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    assert {r.id: r.line_no for r in merged.collect()} == {i: 5000 if i == 7 else i for i in range(1000)}


def test_an_unfinished_run_does_not_count(spark):
    table = run_dir(spark, "bucketed")
    merge_bucketed(spark.createDataFrame([(1, 1)], "id long, line_no long"), table, "id", biggest)
    merge_bucketed(spark.createDataFrame([(1, 2)], "id long, line_no long"), table, "id", biggest)
    for mark in glob.glob(f"{table}/run=1/*_SUCCESS*") + glob.glob(f"{table}/run=1/.*_SUCCESS*"):
        os.remove(mark)
    assert [r.line_no for r in read_bucketed(spark, table).collect()] == [1]
    assert [r.line_no for r in merge_bucketed(
        spark.createDataFrame([(1, 3)], "id long, line_no long"), table, "id", biggest).collect()] == [3]


def test_versions_loaded_in_any_order_give_one_history(spark):
    rows = [(1, 5, "2024-01-02 00:00:00"), (2, 5, None), (3, 5, "2024-03-01 00:00:00"), (4, 5, "no date"),
            (5, 5, "2024-01-02T00:00:00Z"), (6, 6, "2024-01-01 00:00:00")]
    pieces, histories = [rows[:2], rows[2:3], rows[3:]], []
    for order in [*itertools.permutations(pieces)][::2] + [(rows,), (rows, rows)]:
        table = run_dir(spark, "versions")
        for piece in order:
            merge_bucketed(profile_versions(spark.createDataFrame(piece, SCHEMA)), table, "id", merged_versions, buckets=2)
        histories.append(rows_of_df(read_bucketed(spark, table)))
    assert all(h == histories[0] for h in histories)
    found = sorted((r.id, r.line_no, r.valid_to and r.valid_to.month, r.current) for r in read_bucketed(spark, table).collect())
    assert found == [(5, 3, None, True), (5, 4, 1, False), (5, 5, 3, False), (6, 6, None, True)]


def test_an_empty_first_load_gives_an_empty_table(spark):
    none = spark.createDataFrame([], "id long, line_no long")
    table = run_dir(spark, "bucketed")
    assert merge_bucketed(none, table, "id", biggest).collect() == []
    assert merge_bucketed(spark.createDataFrame([(1, 1)], none.schema), table, "id", biggest).count() == 1
