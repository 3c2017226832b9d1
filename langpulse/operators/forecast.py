"""Monthly forecasts for many series at once, learned from their own earlier years.

A year's forecast is a weighted sum of five averages of the past: the same
month one year before and over three years, and the level of the last
three months, the last year and the year before it. The weights are those that would have
forecast earlier years best, by least squares over all series. Sums for that
are gathered by Spark; only the small systems of equations are solved outside.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse.session import materialize

#: Earlier years that the weights are learned from, and the past that each of them needs, in months.
LEARNED_YEARS, PAST = 6, 36
SPAN = 12 * LEARNED_YEARS + PAST
#: The averages are kept as whole numbers of 36ths, so that sums over all series are exact.
UNIT = 36
#: Weights that are right for a steady series, and how much they count beside the data.
FIRST_WEIGHTS, FIRST_SHARE = (0.0, 0.4, 0.2, 0.4, 0.0), 0.01


def month_number(month: Column) -> Column:
    """A number for each calendar month (YYYY-MM), one more for the next; NULL for other text."""
    valid = month.rlike(r"^[0-9]{4}-(?:0[1-9]|1[0-2])\z")
    return F.when(valid, 12 * F.substring(month, 1, 4).try_cast("int") + F.substring(month, 6, 2).try_cast("int") - 1)


def month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def _examples(series: DataFrame, key: str, years: list[int]) -> DataFrame:
    """key, ago, ahead, actual and the five averages: a row for each series and month of the years that begin
    ``ago`` years before the end of the series' last month. Year 0 is still to come."""
    def total(start: Column, size: int) -> Column:
        return F.aggregate(F.slice("counts", start, size), F.lit(0).cast("bigint"), lambda a, b: a + b)

    # Positions count from 1: a year begins at ``begin``, and its months are ``begin + ahead``.
    begin = SPAN + 1 - 12 * F.col("ago")
    rows = series.select(key, "counts", F.explode(F.array(*map(F.lit, years))).alias("ago"))
    rows = rows.select("*", (total(begin - 3, 3) * (UNIT // 3)).alias("x2"), (total(begin - 12, 12) * (UNIT // 12)).alias("x3"),
                       (total(begin - 24, 12) * (UNIT // 12)).alias("x4"), F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead"))
    before = lambda n: F.get("counts", begin + F.col("ahead") - 12 * n - 1)
    return rows.select(key, "ago", "ahead", F.get("counts", begin + F.col("ahead") - 1).alias("actual"),
                       (before(1) * UNIT).alias("x0"), ((before(1) + before(2) + before(3)) * (UNIT // 3)).alias("x1"), "x2", "x3", "x4")


def _weights(sums: list, after: int) -> list[float]:
    """The least-squares weights over the years that ended before year ``after`` began."""
    n = len(FIRST_WEIGHTS)
    square, right = np.zeros((n, n)), np.zeros(n)
    for row in (r for r in sums if r["ago"] > after):
        for i in range(n):
            right[i] += float(row[f"y{i}"]) / UNIT
            for j in range(n):
                square[i, j] += float(row[f"x{min(i, j)}{max(i, j)}"]) / UNIT**2
    share = FIRST_SHARE * np.trace(square) / n + 1e-9
    return np.linalg.solve(square + share * np.eye(n), right + share * np.array(FIRST_WEIGHTS)).tolist()


def forecast_year(counts: DataFrame, key: str) -> DataFrame:
    """key, month, actual, forecast: the last twelve months and the next twelve of every series.

    ``counts`` holds (key, month, n): a whole number for a ``month_number``,
    each once; missing months count 0. The latest month of all series is the last one.
    Forecasts of the last twelve months use nothing from these months, so
    their errors show what the next year's forecasts are worth. An empty table gives no rows.
    """
    counts = materialize(counts, "monthly-counts")
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    first, last = first or 0, last or 0
    recent = F.when(F.col("month") > last - SPAN, F.struct((F.col("month") - (last - SPAN)).alias("place"), F.col("n").cast("bigint")))
    by_place = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(recent)).alias("by_place"))
    series = by_place.select(key, F.transform(
        F.sequence(F.lit(1), F.lit(SPAN)), lambda i: F.coalesce(F.try_element_at("by_place", i), F.lit(0).cast("bigint"))).alias("counts"))

    # Years without the whole past would teach that series start from nothing.
    years = [ago for ago in range(1, LEARNED_YEARS + 1) if last + 1 - 12 * ago - PAST >= first]
    sums = []
    if years:
        exact = lambda a, b: F.sum(F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)"))
        places = range(len(FIRST_WEIGHTS))
        sums = _examples(series, key, years).groupBy("ago").agg(
            *[exact(f"x{i}", f"x{j}").alias(f"x{i}{j}") for i in places for j in places if i <= j],
            *[exact(f"x{i}", "actual").alias(f"y{i}") for i in places]).collect()
    forecast = F.lit(None).cast("double")
    for ago in (0, 1):
        weighted = sum((F.col(f"x{i}") * F.lit(w / UNIT) for i, w in enumerate(_weights(sums, ago))), F.lit(0.0))
        forecast = F.when(F.col("ago") == ago, F.greatest(weighted, F.lit(0.0))).otherwise(forecast)
    month = F.lit(last + 1) - 12 * F.col("ago") + F.col("ahead")
    return _examples(series, key, [1, 0]).select(key, month_text(month).alias("month"), "actual", forecast.alias("forecast"))
