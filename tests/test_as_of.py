"""The as-of join against a search through all records, with ties, gaps of years and one very active key."""

import datetime as dt
import random

from langpulse.operators.as_of import latest_before

START = dt.datetime(2024, 1, 1)


def test_each_row_finds_the_latest_earlier_record(spark):
    rng = random.Random(2)
    hours = lambda: START + dt.timedelta(hours=rng.randrange(-30_000, 30_000))
    key = lambda: rng.choice([None, 7, 7, 7, 7, rng.randrange(60)])
    records = [(i, key(), rng.choice([None, hours()]) if i % 50 == 0 else hours(), rng.choice([None, "a", "b"])) for i in range(3000)]
    records += [(3000 + i, 7, START, str(i)) for i in range(5)]
    rows = [(i, key(), hours()) for i in range(1500)] + [(1500, 7, START), (1501, 7, None), (1501, 7, None)]
    found = latest_before(spark.createDataFrame(rows, "row_id long, k long, ts timestamp"),
                          spark.createDataFrame(records, "n long, k long, ts timestamp, value string").repartition(5),
                          "k", "ts", ["n"]).collect()
    assert sorted(r["row_id"] for r in found) == sorted(r[0] for r in rows)
    for r in found:
        earlier = [x for x in records if None not in (r["k"], r["ts"], x[2]) and x[1] == r["k"] and x[2] <= r["ts"]]
        best = max(earlier, key=lambda x: (x[2], x[0]), default=None)
        assert (r["record"] and tuple(r["record"])) == best


def test_empty_inputs(spark):
    none = spark.createDataFrame([], "n long, k long, ts timestamp")
    one = spark.createDataFrame([(1, 2, START)], "n long, k long, ts timestamp")
    assert latest_before(none, one, "k", "ts", ["n"]).collect() == []
    assert [r["record"] for r in latest_before(one, none, "k", "ts", ["n"]).collect()] == [None]
