"""Periodic runs against a search over every period; all texts are made up for the test."""

import random

from langpulse.llm.periodic_runs import periodic_runs, run_report

SCHEMA = "doc_id long, text string, runs string"


def brute_runs(words):
    """Every maximal stretch whose smallest period fits four times, by trying all periods."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            start, length = i, j - i + q
            smaller = any(all(words[k] == words[k + r] for k in range(start, start + length - r)) for r in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                runs.append((start, length, q))
            i = max(j, i + 1)
    return sorted(runs)


def texts():
    rng = random.Random(3)
    out = [None, "", " \n\t", "one", "no no no no no", "no no no no no no", "a b c " * 4 + "a", "ab ab ab " * 6]
    for i in range(600):
        out.append(" ".join(rng.choice("ab" if i % 3 else "abc") for _ in range(rng.randrange(80))))
    for period in (1, 2, 37, 64, 100, 129):
        block = [str(rng.randrange(50)) for _ in range(period)]
        out.append(" ".join(["start"] + (block * 5)[:4 * period + 3] + ["end", "no", "more"]))
    return out


def test_runs_and_collapsed_texts_match_a_search_over_all_periods(spark):
    rows = [(i, t, "?") for i, t in enumerate(texts())]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for doc_id, runs, text in found:
        words = (rows[doc_id][1] or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        expected = brute_runs(words)
        assert [tuple(r) for r in runs] == expected, words
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_picks_the_run_with_most_periods(spark):
    rows = [(1, "x x x x x x x y z y z y z y z", ""), (1, "plain words", ""), (None, "a b " * 50_000, "")]
    found = {r["start"]: r for r in run_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 2
    assert found[None]["n_runs"] == 0 and found[None]["exponent_milli"] is None
    ends = run_report(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert (ends["n_runs"], ends["start"], ends["length"], ends["period"], ends["exponent_milli"]) == (2, 0, 7, 1, 7000)
    assert found[0]["n_runs"] in (1, 2)


def test_an_empty_table_gives_an_empty_report(spark):
    assert run_report(spark.createDataFrame([], SCHEMA)).collect() == []
