"""The catalogue of jobs by name, and a command line to run one.

    python -m langpulse.jobs tag_location_counts /data/tables /data/out/tag_counts

reads the tables from the first folder, runs the job and writes its result
as Parquet to the second folder (replacing it). ``--list`` prints the names.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from langpulse.plans import activity_jobs, dump_jobs, map_jobs, profile_jobs, stream_jobs, trend_jobs, warehouse_jobs

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # activity over the Users and Question topics
    "activity_join": activity_jobs.activity_join,
    "location_counts": activity_jobs.location_counts,
    "tag_location_counts": activity_jobs.tag_location_counts,
    "top_tags_per_location": activity_jobs.top_tags_per_location,
    "country_summary": activity_jobs.country_summary,
    "country_geocode": activity_jobs.country_geocode,
    "country_map_feed": activity_jobs.country_map_feed,
    "weekly_location_tag_trend": activity_jobs.weekly_location_tag_trend,
    "tag_location_counts_by_reputation": activity_jobs.tag_location_counts_by_reputation,
    "first_seen_tags_by_location": activity_jobs.first_seen_tags_by_location,
    "question_author_snapshot": activity_jobs.question_author_snapshot,
    "approx_active_users_per_location": activity_jobs.approx_active_users_per_location,
    "approx_top_tags": activity_jobs.approx_top_tags,
    "approx_view_quantiles_by_tag": activity_jobs.approx_view_quantiles_by_tag,
    # Q&A dumps
    "xml_posts_scan": dump_jobs.xml_posts_scan,
    "xml_users_scan": dump_jobs.xml_users_scan,
    "xml_rejects": dump_jobs.xml_rejects,
    "dump_to_topics": dump_jobs.dump_to_topics,
    "dump_to_topics_legacy": dump_jobs.dump_to_topics_legacy,
    "dump_tag_location_counts": dump_jobs.dump_tag_location_counts,
    "tag_trend_by_year": dump_jobs.tag_trend_by_year,
    "tag_cooccurrence": dump_jobs.tag_cooccurrence,
    "answer_latency_by_tag": dump_jobs.answer_latency_by_tag,
    "tag_answer_rate_by_year": dump_jobs.tag_answer_rate_by_year,
    # developer profiles
    "flatten_users": profile_jobs.flatten_users,
    "flatten_repos": profile_jobs.flatten_repos,
    "flatten_commits": profile_jobs.flatten_commits,
    "profile_rejects": profile_jobs.profile_rejects,
    "profile_latest": profile_jobs.profile_latest,
    "profile_history": profile_jobs.profile_history,
    "profile_csv_export": profile_jobs.profile_csv_export,
    "language_commit_trend": profile_jobs.language_commit_trend,
    "language_by_location": profile_jobs.language_by_location,
    "top_repos_by_stars": profile_jobs.top_repos_by_stars,
    "repo_language_share_by_year": profile_jobs.repo_language_share_by_year,
    "follower_components": profile_jobs.follower_components,
    "follower_rank": profile_jobs.follower_rank,
    "suspicious_profile_model": profile_jobs.suspicious_profile_model,
    # both sources
    "title_language_mentions_by_year": trend_jobs.title_language_mentions_by_year,
    # map feeds
    "viewport_intensity": map_jobs.viewport_intensity,
    "heat_grid_all_zooms": map_jobs.heat_grid_all_zooms,
    "marker_clusters": map_jobs.marker_clusters,
    # imports and logs
    "employee_import": warehouse_jobs.employee_import,
    "log_relay_ingest": stream_jobs.log_relay_ingest,
    "log_archive_files": stream_jobs.log_archive_files,
    # streams run to the end of their input
    "activity_stream": stream_jobs.activity_stream,
    "activity_replay": stream_jobs.activity_replay,
    "running_location_counts": stream_jobs.running_location_counts,
    "running_tag_location_counts": stream_jobs.running_tag_location_counts,
    "dump_incremental_ingest": stream_jobs.dump_incremental_ingest,
    "dump_to_running_counts": stream_jobs.dump_to_running_counts,
    "weekly_tag_trend": stream_jobs.weekly_tag_trend,
}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Run one langpulse job and store its result as Parquet")
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    p.add_argument("out", nargs="?", help="folder to write the result to")
    p.add_argument("--list", action="store_true", help="print the job names and exit")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return
    if a.job not in JOBS or not a.tables_dir or not a.out:
        p.error("give a known job, the tables folder and an output folder")
    spark = SparkSession.builder.appName(f"langpulse-{a.job}").config(
        "spark.sql.session.timeZone", "UTC").getOrCreate()
    JOBS[a.job](spark, a.tables_dir).write.mode("overwrite").parquet(a.out)


if __name__ == "__main__":
    main()
