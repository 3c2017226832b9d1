"""Profile, map, line, import, log and trend jobs against their reference SQL."""

import pytest

from compare import assert_same, duck
from langpulse.plans import activity_jobs as A
from langpulse.plans import activity_sql as AS
from langpulse.plans import dump_jobs as D
from langpulse.plans import map_jobs as M
from langpulse.plans import map_sql as MS
from langpulse.plans import misc_sql as X
from langpulse.plans import profile_jobs as P
from langpulse.plans import profile_sql as PS
from langpulse.plans import stream_jobs as S
from langpulse.plans import warehouse_jobs as W

CHECKS = [
    (P.profile_rejects, PS.PROFILE_REJECTS_SQL),
    (P.flatten_users, PS.FLATTEN_USERS_SQL),
    (P.profile_csv_export, PS.FLATTEN_USERS_SQL),
    (P.flatten_repos, PS.FLATTEN_REPOS_SQL),
    (P.flatten_commits, PS.FLATTEN_COMMITS_SQL),
    (P.profile_id_lists, PS.PROFILE_ID_LISTS_SQL),
    (P.location_override, PS.LOCATION_OVERRIDE_SQL),
    (P.profile_latest, PS.PROFILE_LATEST_SQL),
    (P.profile_history, PS.PROFILE_HISTORY_SQL),
    (P.language_by_location, PS.LANGUAGE_BY_LOCATION_SQL),
    (P.language_commit_trend, PS.LANGUAGE_COMMIT_TREND_SQL),
    (P.top_repos_by_stars, PS.TOP_REPOS_BY_STARS_SQL),
    (W.sql_records, PS.SQL_RECORDS_SQL),
    (M.viewport_intensity, MS.VIEWPORT_INTENSITY_SQL),
    (M.heat_grid, MS.HEAT_GRID_SQL),
    (M.heat_grid_all_zooms, MS.HEAT_GRID_ALL_ZOOMS_SQL),
    (M.marker_clusters, MS.MARKER_CLUSTERS_SQL),
    (D.take_last_lines, X.TAKE_LAST_LINES_SQL),
    (W.employee_import, X.EMPLOYEE_IMPORT_SQL),
    (S.log_relay_ingest, X.LOG_RELAY_INGEST_SQL),
    (S.log_archive_files, X.LOG_ARCHIVE_FILES_SQL),
    (S.weekly_tag_trend, X.WEEKLY_TAG_TREND_SQL),
    (P.repo_language_share_by_year, PS.REPO_LANGUAGE_SHARE_BY_YEAR_SQL),
    (A.weekly_location_tag_trend, AS.WEEKLY_LOCATION_TAG_TREND_SQL),
    (A.tag_location_counts_by_reputation, AS.TAG_LOCATION_COUNTS_BY_REPUTATION_SQL),
    (A.first_seen_tags_by_location, AS.FIRST_SEEN_TAGS_BY_LOCATION_SQL),
    (A.question_author_snapshot, AS.QUESTION_AUTHOR_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CHECKS])
def test_job_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
