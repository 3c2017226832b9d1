"""Stored data survives repeated runs, odd input and refused statements."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from langpulse.plans import activity_jobs, dump_jobs, profile_jobs, stream_jobs, warehouse_jobs
from langpulse.session import run_dir
from langpulse.sinks.bucketed_table import read_bucketed
from langpulse.sources import profiles, topics, xml_dump


@pytest.fixture
def shuffled_topics(spark):
    """The topics landed as three files that each span the whole time range."""
    source, out = data_dir("sf0.01"), run_dir(spark, "shuffled-topics")
    for name in ("user_records", "question_records"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        for k in range(3):
            rows.filter(F.col("offset") % 3 == k).coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
    return out


def test_streams_count_every_record_in_any_order(spark, shuffled_topics, monkeypatch):
    monkeypatch.setattr(stream_jobs, "FILES_PER_TRIGGER", 1)
    start = stream_jobs.start_activity_stream
    monkeypatch.setattr(stream_jobs, "start_activity_stream",
                        lambda *a, **k: start(*a, **k, max_files_per_trigger=1))
    want = activity_jobs.activity_join(spark, data_dir("sf0.01")).count()
    assert stream_jobs.activity_stream(spark, shuffled_topics).count() == want
    mentions = activity_jobs.question_tags(spark, data_dir("sf0.01")).count()
    assert stream_jobs.weekly_tag_trend(spark, shuffled_topics).agg(F.sum("mentions")).first()[0] == mentions


def test_hidden_insert_is_refused_and_replace_function_is_not(spark):
    spark.range(3).selectExpr("cast(id as string) a").createOrReplaceTempView("letters")
    hidden = "WITH x AS (SELECT '/*' AS a) INSERT INTO letters SELECT a || '*/' FROM x"
    for sql in (hidden, "DROP TABLE letters", "SELECT 1; SELECT 2"):
        with pytest.raises(warehouse_jobs.RefusedStatement):
            warehouse_jobs.run_sql(spark, sql)
    assert warehouse_jobs.run_sql(spark, "SELECT replace(a, '1', 'x') AS a FROM letters;").count() == 3


def test_update_with_another_schema_leaves_the_table_alone(spark):
    table = run_dir(spark, "users-test")
    rows = spark.createDataFrame([(1, 1, "2024-01-01")], "line_no long, id long, updated_at string")
    profile_jobs.upsert_latest(spark, rows, table)
    with pytest.raises(Exception, match="NUM_COLUMNS|MISMATCH|extra"):
        profile_jobs.upsert_latest(spark, rows.withColumn("extra", F.lit(1)), table)
    assert read_bucketed(spark, table).columns == rows.columns


def test_managed_table_is_never_dropped(spark):
    spark.range(2).write.mode("overwrite").saveAsTable("owned_users")
    with pytest.raises(ValueError, match="managed"):
        profile_jobs.define_users_table(spark, "/nowhere", "owned_users")
    assert spark.table("owned_users").count() == 2
    spark.sql("DROP TABLE owned_users")


def test_jobs_run_twice_on_one_location(spark):
    source, out = data_dir("sf0.001"), run_dir(spark, "twice")
    once = dump_jobs.dump_to_topics(spark, source, f"{out}/topics").count()
    assert dump_jobs.dump_to_topics(spark, source, f"{out}/topics").count() == 2 * once
    for job in (profile_jobs.profile_latest, warehouse_jobs.employee_import, profile_jobs.profile_csv_export):
        first = job(spark, source, f"{out}/{job.__name__}").count()
        assert job(spark, source, f"{out}/{job.__name__}").count() == first


def test_only_whole_values_are_read(spark):
    lines = ['<row Id="1"/><row Id="2"/>', '<row Id="7"/> junk/>', '<row Id="3"><Tags>x</Tags></row>', '<row Id="5&#xA;"/>',
             '<row Id="9" Tags="|a|" />']
    posts = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert [r.Id for r in xml_dump.xml_posts(posts).collect()] == [9]
    values = ['{"Id":1} junk', "{'Id':3}", '[{"Id":4}]', '{"Id":5},{"Id":6}', '{"Id":7}']
    records = spark.createDataFrame([(0, i, None, v.encode()) for i, v in enumerate(values)],
                                    "partition int, offset long, timestamp timestamp, value binary")
    assert [r.Id for r in topics.typed_user_stream(records).orderBy("offset").collect()] == [None] * 4 + [7]
    dump = spark.createDataFrame([(1, '{"id":1} junk'), (2, "{'id':3}"), (3, '{"id":4}')], "line_no long, line string")
    assert [r.line_no for r in profiles.profile_json_scan(dump).collect()] == [3]
