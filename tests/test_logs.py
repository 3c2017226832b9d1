import glob
import json
from collections import Counter

import brute
from compare import rows_of_df
from langpulse.operators.logs import batch_events, parse_batches
from langpulse.plans import stream_jobs as S
from langpulse.plans import warehouse_jobs as W


def _events(tables_dir):
    out = []
    for b in brute.table(tables_dir, "log_batches"):
        try:
            items = json.loads(b["payload"])
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for i, e in enumerate(items):
            h = e.get("headers") or {}
            out.append((b["batch_id"], i + 1, h.get("host"), h.get("timestamp"), e.get("body")))
    return out


def test_log_relay_matches_payloads(spark, tables_dir):
    assert rows_of_df(S.log_relay_ingest(spark, tables_dir)) == Counter(_events(tables_dir))


def test_log_archive_keeps_every_body(spark, tables_dir):
    want = Counter((e[4],) for e in _events(tables_dir) if e[4] is not None)
    assert rows_of_df(S.log_archive_files(spark, tables_dir)) == want


def test_archive_starts_a_new_file_every_n_lines(spark, tmp_path):
    from langpulse.streaming import log_relay

    payload = json.dumps([{"headers": {"host": "h"}, "body": f"line {i}"} for i in range(25)])
    src = tmp_path / "batches"
    spark.createDataFrame([(1, payload)], "batch_id long, payload string").coalesce(1).write.parquet(str(src))
    stream = spark.readStream.schema("batch_id long, payload string").parquet(str(src))
    q = log_relay.start_log_archive(spark, stream, str(tmp_path / "arch"), str(tmp_path / "ck"), rows_per_file=10)
    q.awaitTermination()
    files = [f for f in glob.glob(str(tmp_path / "arch" / "part-*")) if open(f).read()]
    sizes = sorted(len(open(f).read().splitlines()) for f in files)
    assert sizes == [5, 10, 10]


def test_unparsable_payload_is_rejected(spark):
    df = spark.createDataFrame([(1, "[{\"body\": \"a\"}"), (2, "[]"), (3, "[{\"body\": null}]")],
                               "batch_id long, payload string")
    parsed = parse_batches(df)
    assert [r.batch_id for r in parsed.filter("_events is null").collect()] == [1]
    assert [(r.batch_id, r.body) for r in batch_events(parsed).collect()] == [(3, None)]


def test_employee_import_round_trip(spark, tables_dir):
    got = W.employee_import(spark, tables_dir)
    src = spark.read.parquet(f"{tables_dir}/employees.parquet")
    assert rows_of_df(got) == rows_of_df(src)
