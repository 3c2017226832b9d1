import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from langpulse.operators.forecast import forecast_year, month_number, month_text
from langpulse.plans.trend_jobs import dated_questions, tag_demand_forecast


def squared_errors(rows, before):
    """Of the forecasts, and of repeating each month of the year before."""
    known = [r for r in rows if r.actual is not None]
    return (sum((r.forecast - r.actual) ** 2 for r in known), sum((before[r[0], r.month] - r.actual) ** 2 for r in known))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_of_the_dump_beat_the_year_before(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    asked = defaultdict(int)
    for r in dated_questions(spark, tables_dir).select("q.CreationDate", "q.Tags").collect():
        month = r.CreationDate[:7]
        if len(month) == 7 and month[4] == "-" and month[:4].isdigit() and "01" <= month[5:] <= "12":
            for tag in set((r.Tags or "").split("|")) - {""}:
                asked[tag, month] += 1
    last = max(m for _, m in asked)
    number = 12 * int(last[:4]) + int(last[5:]) - 1
    months = [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(number - 23, number + 13)]
    rows = tag_demand_forecast(spark, tables_dir).collect()
    want = {(tag, m): asked.get((tag, m), 0) if m <= last else None for tag in {t for t, _ in asked} for m in months[12:]}
    assert {(r.Tag, r.month): r.actual for r in rows} == want and len(rows) == len(want)
    assert all(0 <= r.forecast < float("inf") for r in rows)
    before = {(tag, m): asked.get((tag, months[i]), 0) for tag in {t for t, _ in asked} for i, m in enumerate(months[12:24])}
    ours, naive = squared_errors(rows, before)
    assert ours <= naive


def test_seasons_growth_and_held_out_months(spark):
    rng = random.Random(5)
    series = {"season": lambda m: 100 + 80 * (m % 12 == 3), "growing": lambda m: 2 * m, "steady": lambda m: 50 + rng.randint(-9, 9)}
    rows = [(name, 24000 + m, int(n(m))) for name, n in series.items() for m in range(120)] + [("gone", 24000, 5)]
    counts = spark.createDataFrame(rows, "name string, month int, n long")
    found = {(r.name, r.month): r for r in forecast_year(counts, "name").collect()}
    assert len(found) == 4 * 24
    before = {(name, f"{m // 12 + 1:04d}-{m % 12 + 1:02d}"): n for name, m, n in rows} | {k: 0 for k in found if k[0] == "gone"}
    ours, naive = squared_errors([*found.values()], before)
    assert ours < naive / 2
    changed = counts.withColumn("n", F.when(F.col("month") >= 24108, F.col("n") * 7).otherwise(F.col("n")))
    for r in forecast_year(changed, "name").filter("actual is not null").collect():
        assert r.forecast == found[r.name, r.month].forecast
    assert forecast_year(counts.limit(0), "name").count() == 0


def test_months_are_numbered_in_order(spark):
    texts = ["1999-12", "2000-01", "2000-13", "2000-00", "200-001", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "m string").coalesce(1).select(month_number(F.col("m")).alias("n"))
    assert [r.n for r in found.collect()] == [23999, 24000] + [None] * 5
    assert [r[0] for r in found.limit(2).select(month_text(F.col("n"))).collect()] == texts[:2]
