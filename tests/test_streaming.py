"""Streams fed in several landings, with a stop and restart in between,
must end with the same result as the batch jobs over the whole tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from compare import rows_of_df
from langpulse.plans import activity_jobs as A
from langpulse.plans import dump_jobs as D
from langpulse.plans.stream_jobs import read_activity_topic
from langpulse.streaming import dump_ingest, weekly_trend
from langpulse.streaming.activity_stream import start_activity_stream
from langpulse.streaming.common import run_to_end
from langpulse.streaming.running_counts import current_location_counts, current_tag_counts, start_running_counts


def _land(spark, src, dest, parts, order, which):
    """Write chunks ``which`` of ``src`` (split into ``parts`` by ``order``) as separate files."""
    df = spark.read.parquet(src)
    n = df.count()
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(order)) - 1)
    for k in which:
        lo, hi = k * n // parts, (k + 1) * n // parts
        ranked.filter((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r").coalesce(1).write.mode("append").parquet(dest)


def test_activity_stream_survives_restart_and_late_records(spark, tables_dir, tmp_path):
    users, questions = str(tmp_path / "users"), str(tmp_path / "questions")
    topic, ck = str(tmp_path / "activity"), str(tmp_path / "ck")
    counts, cck = str(tmp_path / "counts"), str(tmp_path / "cck")
    src_u, src_q = f"{tables_dir}/user_records.parquet", f"{tables_dir}/question_records.parquet"
    _land(spark, src_u, users, 4, "offset", [0, 1])
    _land(spark, src_q, questions, 4, "offset", [0, 1])
    run_to_end(start_activity_stream(spark, users, questions, topic, ck, max_files_per_trigger=1))
    run_to_end(*start_running_counts(spark, topic, counts, cck, max_files_per_trigger=1))
    _land(spark, src_u, users, 4, "offset", [2, 3])
    _land(spark, src_q, questions, 4, "offset", [2, 3])
    run_to_end(start_activity_stream(spark, users, questions, topic, ck, max_files_per_trigger=1))
    run_to_end(*start_running_counts(spark, topic, counts, cck, max_files_per_trigger=1))
    assert rows_of_df(read_activity_topic(spark, topic)) == rows_of_df(A.activity_join(spark, tables_dir))
    assert rows_of_df(current_location_counts(spark, f"{counts}/locations")) == rows_of_df(A.location_counts(spark, tables_dir))
    assert rows_of_df(current_tag_counts(spark, f"{counts}/tags")) == rows_of_df(A.tag_location_counts(spark, tables_dir))


def test_late_question_inside_the_bound_still_joins(spark, tmp_path):
    from langpulse.schemas import TOPIC_SCHEMA

    def rec(i, ts, v):
        return (i, 0, dt.datetime.fromisoformat(ts), None, v.encode())

    users, questions = str(tmp_path / "u"), str(tmp_path / "q")
    topic, ck = str(tmp_path / "a"), str(tmp_path / "ck")
    spark.createDataFrame([rec(0, "2024-01-10", '{"Id":5,"Location":"x"}')], TOPIC_SCHEMA).write.parquet(users)
    spark.createDataFrame([rec(0, "2024-01-03", '{"Id":1,"OwnerUserId":5}'),
                           rec(1, "2024-01-20", '{"Id":9,"OwnerUserId":7}')], TOPIC_SCHEMA).write.parquet(questions)
    run_to_end(start_activity_stream(spark, users, questions, topic, ck))
    # made-up records that arrive late: nine days behind the newest one seen
    spark.createDataFrame([rec(2, "2024-01-16 12:00:00", '{"Id":2,"OwnerUserId":5}'),
                           rec(3, "2024-01-11", '{"Id":3,"OwnerUserId":5}')], TOPIC_SCHEMA).write.mode("append").parquet(questions)
    run_to_end(start_activity_stream(spark, users, questions, topic, ck))
    assert sorted(r.QUESTIONID for r in read_activity_topic(spark, topic).collect()) == [1, 2, 3]


def test_dump_ingest_publishes_each_line_once_across_restarts(spark, tables_dir, tmp_path):
    posts, users = str(tmp_path / "posts"), str(tmp_path / "users")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src_p, src_u = f"{tables_dir}/post_xml.parquet", f"{tables_dir}/user_xml.parquet"
    schema = "line_id long, line string"

    def run():
        p = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(posts)
        u = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(users)
        run_to_end(dump_ingest.start_dump_ingest(spark, p, u, out, ck))

    _land(spark, src_p, posts, 3, "line_id", [0])
    _land(spark, src_u, users, 3, "line_id", [0, 1])
    run()
    _land(spark, src_p, posts, 3, "line_id", [1, 2])
    _land(spark, src_u, users, 3, "line_id", [2])
    run()
    got = Counter((r.topic, r.line_id, r.value) for r in dump_ingest.published_messages(spark, out).collect())
    want = Counter((r.topic, r.line_id, r.value) for r in D.dump_to_topics(spark, tables_dir).collect())
    assert got == want
    rej = rows_of_df(dump_ingest.quarantined_lines(spark, out))
    assert rej == rows_of_df(D.xml_rejects(spark, tables_dir))


def test_weekly_trend_counts_every_record(spark, tables_dir, tmp_path):
    want = Counter()
    epoch = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for r in A.questions_stream(spark, tables_dir).collect():
        ts = r.record_ts.replace(tzinfo=dt.timezone.utc)
        week = epoch + dt.timedelta(days=7 * ((ts - epoch).days // 7))
        for t in brute.tags_of(r.Tags):
            want[(week.replace(tzinfo=None).isoformat(), t)] += 1
    q = str(tmp_path / "q")
    _land(spark, f"{tables_dir}/question_records.parquet", q, 3, "offset", [0, 1, 2])
    stream = spark.readStream.schema(spark.read.parquet(q).schema).option("maxFilesPerTrigger", 1).parquet(q)
    run_to_end(weekly_trend.start_weekly_trend(spark, stream, str(tmp_path / "w"), str(tmp_path / "ck")))
    got = {(r.week_start.isoformat(), r.Tag): r.mentions
           for r in weekly_trend.current_weekly_trend(spark, str(tmp_path / "w")).collect()}
    assert got == dict(want)


def test_changelog_keys(spark, tables_dir):
    from langpulse.plans import stream_jobs as S

    legacy = S.tag_counts_tag_keyed_legacy(spark, tables_dir)
    assert legacy.groupBy("Tag").count().filter("count > 1").count() == 0
    full = {(r.USERLOCATION, r.Tag): r.TagCountByLocation for r in A.tag_location_counts(spark, tables_dir).collect()}
    for r in legacy.collect():
        assert full[(r.USERLOCATION, r.Tag)] == r.TagCountByLocation


def test_replay_starts_a_new_generation(spark, tables_dir):
    from langpulse.plans import stream_jobs as S

    a = S.activity_replay(spark, tables_dir)
    b = S.activity_replay(spark, tables_dir)
    assert rows_of_df(a) == rows_of_df(b) == rows_of_df(A.activity_join(spark, tables_dir))


def test_topic_read_as_a_stream_equals_the_batch_read(spark, tables_dir, tmp_path):
    from langpulse.sources.tables import table_path
    from langpulse.sources.topics import decode_records, read_topic

    path = table_path(tables_dir, "question_records")
    q = (decode_records(read_topic(spark, path, stream=True)).writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(tmp_path / "out")))
    run_to_end(q)
    assert rows_of_df(spark.read.parquet(str(tmp_path / "out"))) == rows_of_df(decode_records(read_topic(spark, path)))


def test_state_partitions_are_chosen_at_first_start(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = start_activity_stream(spark, f"{d}/user_records.parquet", f"{d}/question_records.parquet",
                              str(tmp_path / "a"), str(tmp_path / "ck"), state_partitions=3)
    run_to_end(q)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    ops = q.lastProgress["stateOperators"]
    assert ops and all(op["numShufflePartitions"] == 3 for op in ops)
