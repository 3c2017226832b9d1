"""Properties that hold whatever the data: nothing lost, nothing depends on partitioning."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of_df
from langpulse.operators import activity as A
from langpulse.operators import profiles as OP
from langpulse.plans import activity_jobs as J
from langpulse.plans import profile_jobs as P
from langpulse.sources.profiles import profile_json_scan


def test_flattened_rows_equal_summed_list_sizes(spark, tables_dir):
    profiles = P.profile_scan(spark, tables_dir)
    sizes = profiles.select(
        F.sum(F.coalesce(F.size("repo_list"), F.lit(0))).alias("repos"),
        F.sum(F.coalesce(F.size("commit_list"), F.lit(0))).alias("commits"),
    ).first()
    assert OP.flatten_repos(profiles).count() == sizes.repos
    assert OP.flatten_commits(profiles).count() == sizes.commits
    assert OP.flatten_users(profiles).count() == profiles.count()


@pytest.mark.parametrize("parts", [1, 7])
def test_counts_do_not_depend_on_partitioning(spark, tables_dir, parts):
    act = J.activity_join(spark, tables_dir)
    reshuffled = act.repartition(parts)
    assert rows_of_df(A.tag_location_counts(reshuffled)) == rows_of_df(A.tag_location_counts(act))
    assert rows_of_df(A.location_counts(reshuffled)) == rows_of_df(A.location_counts(act))
    assert rows_of_df(A.country_summary(reshuffled)) == rows_of_df(A.country_summary(act))


@pytest.mark.parametrize("parts", [1, 5])
def test_latest_profiles_do_not_depend_on_partitioning(spark, tables_dir, parts):
    lines = spark.read.parquet(f"{tables_dir}/profile_dump.parquet")
    a = OP.latest_per_id(OP.flatten_users(profile_json_scan(lines)))
    b = OP.latest_per_id(OP.flatten_users(profile_json_scan(lines.repartition(parts))))
    assert rows_of_df(a) == rows_of_df(b)


def test_tag_pieces_sum_to_all_non_empty_pieces(spark, tables_dir):
    act = J.activity_join(spark, tables_dir)
    total = act.select(F.sum(F.size(F.filter(F.split("QUESTIONTAGS", r"\|", -1), lambda t: t != "")))).first()[0]
    counted = A.tag_location_counts(act).agg(F.sum("TagCountByLocation")).first()[0]
    assert counted == (total or 0)
