"""The physical plans: no Python in the hot path, pruned scans, bounded broadcasts."""

import pytest

from langpulse.operators.ordinals import take_last
from langpulse.plans import activity_jobs as A
from langpulse.plans import dump_jobs as D
from langpulse.plans import map_jobs as M
from langpulse.plans import profile_jobs as P


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [A.tag_location_counts, A.country_summary, D.xml_posts_scan, D.tag_cooccurrence,
                                 P.flatten_users, P.language_commit_trend, M.heat_grid, A.approx_top_tags])
def test_no_python_udfs(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_geocode_broadcasts_the_small_lookup(spark, data_root):
    assert "BroadcastHashJoin" in plan(A.country_geocode(spark, f"{data_root}/sf0.01"))


def test_scan_reads_only_needed_columns(spark, data_root):
    df = A.typed_users(spark, f"{data_root}/sf0.01").select("Id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "key:binary" not in text


def test_join_is_keyed_by_user_and_week(spark, data_root):
    text = plan(A.activity_join(spark, f"{data_root}/sf0.01"))
    assert "u_bucket" in text and "q_bucket" in text


def test_last_lines_are_filtered_in_the_scan(spark, tmp_path):
    spark.range(1000).selectExpr("id AS line_id", "cast(id AS string) AS line").write.parquet(str(tmp_path / "lines"))
    last = take_last(spark.read.parquet(str(tmp_path / "lines")), 10)
    assert "GreaterThanOrEqual(line_id,990)" in last._jdf.queryExecution().toString()
    assert {r["line_id"]: r["rank"] for r in last.collect()} == {999 - i: i + 1 for i in range(10)}
    assert take_last(spark.read.parquet(str(tmp_path / "lines")), 0).count() == 0
