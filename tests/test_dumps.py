import json
from collections import Counter

from pyspark.sql import functions as F

import brute
from compare import rows_of_df
from langpulse.operators.ordinals import rank_from_end
from langpulse.plans import dump_jobs as J
from langpulse.schemas import POST_FIELDS, USER_FIELDS


def test_posts_scan_equals_plain_xml_parser(spark, tables_dir):
    rows, _ = brute.posts(tables_dir)
    want = Counter(tuple(r[c] for c in ["line_id"] + [n for n, _ in POST_FIELDS]) for r in rows)
    assert rows_of_df(J.xml_posts_scan(spark, tables_dir)) == want


def test_users_scan_equals_plain_xml_parser(spark, tables_dir):
    rows, _ = brute.users(tables_dir)
    want = Counter(tuple(r[c] for c in ["line_id"] + [n for n, _ in USER_FIELDS]) for r in rows)
    assert rows_of_df(J.xml_users_scan(spark, tables_dir)) == want


def test_rejects_wrappers_and_rows_cover_every_line(spark, tables_dir):
    _, prej = brute.posts(tables_dir)
    _, urej = brute.users(tables_dir)
    want = Counter([("posts", i, l) for i, l in prej] + [("users", i, l) for i, l in urej])
    assert rows_of_df(J.xml_rejects(spark, tables_dir)) == want
    scanned = J.posts_scan(spark, tables_dir)
    assert scanned.count() == len(brute.table(tables_dir, "post_xml"))
    assert scanned.groupBy("line_id").count().filter("count > 1").count() == 0


def test_scan_edge_lines(spark):
    # made-up dump lines for the test: good, wrapper and broken rows
    lines = ['<?xml version="1.0" encoding="utf-8"?>', "<posts>", '  <row Id="1" Body=" &lt;p&gt;x&#xA;" Title="t" />',
             '  <row Id="x" />', '  <row Id="" />', '  <row Id="12" Body="cut off', '  <row Body="bad &nope; here" />',
             '<row id="5" />', '<row Id="6" id="7" Score="99999999999999999999" />', '<row Id="8"/> junk',
             "<!-- note -->", "   ", "", "</posts>", "text"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    from langpulse.sources.xml_dump import scan_posts

    got = {r.line_id: (r.kind, r.Id, r.Body, r.Score) for r in scan_posts(df).collect()}
    assert got[2] == ("row", 1, " <p>x\n", None)
    assert got[8] == ("row", 6, None, None)
    assert [got[i][0] for i in (0, 1, 10, 11, 12, 13)] == ["wrapper"] * 6
    assert [got[i][0] for i in (3, 4, 5, 6, 7, 9, 14)] == ["reject"] * 7


def test_routing_loses_no_post(spark, tables_dir):
    rows, _ = brute.posts(tables_dir)
    new = {r.line_id: r.topic for r in J.route_posts(spark, tables_dir).collect()}
    old = {r.line_id: r.topic for r in J.route_posts_legacy(spark, tables_dir).collect()}
    assert len(new) == len(old) == len(rows)
    for r in rows:
        assert new[r["line_id"]] == ("Question" if r["PostTypeId"] == 1 else "Post")
        assert old[r["line_id"]] == ("Post" if (r["PostTypeId"] or 0) == 1 else "Question")


def test_zero_fill(spark, tables_dir):
    df = J.zero_fill_legacy(spark, tables_dir)
    assert df.count() == len(brute.posts(tables_dir)[0])
    nulls = df.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)


def _expected_user_message(r):
    m = {}
    for n, t in USER_FIELDS:
        v = r[n]
        m[n] = (0 if v is None else v) if t.typeName() == "long" else ("" if v is None else v)
    if m["AccountId"] == 0:
        del m["AccountId"]
    for n in ("WebsiteUrl", "Location"):
        if m[n] == "":
            del m[n]
    return m


def test_user_messages_leave_out_empty_fields(spark, tables_dir):
    rows, _ = brute.users(tables_dir)
    got = {r.line_id: json.loads(r.value) for r in J.user_messages(spark, tables_dir).collect()}
    assert got == {r["line_id"]: _expected_user_message(r) for r in rows}


def test_dump_to_topics_messages(spark, tables_dir):
    posts, _ = brute.posts(tables_dir)
    users, _ = brute.users(tables_dir)
    want = {}
    for r in posts:
        m = {n: ((0 if r[n] is None else r[n]) if t.typeName() == "long" else ("" if r[n] is None else r[n]))
             for n, t in POST_FIELDS}
        want[("Question" if r["PostTypeId"] == 1 else "Post", r["line_id"])] = m
    for r in users:
        want[("Users", r["line_id"])] = _expected_user_message(r)
    got = {(r.topic, r.line_id): json.loads(r.value) for r in J.dump_to_topics(spark, tables_dir).collect()}
    assert got == want


def test_take_last_lines(spark, tables_dir):
    lines = sorted(brute.table(tables_dir, "post_xml"), key=lambda r: -r["line_id"])
    got = [(r.rank, r.line_id) for r in J.take_last_lines(spark, tables_dir, n=100).orderBy("rank").collect()]
    assert got == [(i + 1, r["line_id"]) for i, r in enumerate(lines[:100])]
    assert J.take_last_lines(spark, tables_dir).count() == len(lines)


def test_rank_from_end_over_sparse_keys_and_many_blocks(spark):
    keys = [k * k for k in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.rank for r in rank_from_end(df, "k", max_blocks=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys, reverse=True))}


def test_side_location_attach(spark, tables_dir):
    users = sorted(brute.users(tables_dir)[0], key=lambda r: -r["line_id"])
    locs = [r["location"] for r in sorted(brute.table(tables_dir, "location_list"), key=lambda r: -r["line_no"])]
    want = Counter((u["line_id"], u["Id"], locs[i] if i < len(locs) else None) for i, u in enumerate(users))
    assert rows_of_df(J.side_location_attach(spark, tables_dir)) == want


def test_side_attach_small_case(spark):
    from langpulse.operators.ordinals import attach_from_end

    users = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3")], "line_id long, name string")
    locs = spark.createDataFrame([(1, "A"), (2, "B")], "line_no long, location string")
    got = {r.name: r.Location for r in attach_from_end(users, "line_id", locs, "line_no", "location", "Location").collect()}
    assert got == {"u3": "B", "u2": "A", "u1": None}


def test_dump_tag_location_counts(spark, tables_dir):
    posts, _ = brute.posts(tables_dir)
    users, _ = brute.users(tables_dir)
    by_id = {}
    for u in users:
        by_id.setdefault(u["Id"], []).append(u["Location"] or None)
    want = Counter()
    for p in posts:
        if p["PostTypeId"] != 1:
            continue
        for loc in by_id.get(p["OwnerUserId"] or 0, []):
            for t in brute.tags_of(p["Tags"]):
                want[(loc, t)] += 1
    got = {(r.USERLOCATION, r.Tag): r.TagCountByLocation for r in J.dump_tag_location_counts(spark, tables_dir).collect()}
    assert got == dict(want)


def _latest_questions(tables_dir):
    latest = {}
    for p in brute.posts(tables_dir)[0]:
        if p["PostTypeId"] == 1 and (p["Id"] not in latest or p["line_id"] > latest[p["Id"]]["line_id"]):
            latest[p["Id"]] = p
    return latest.values()


def test_tag_trend_by_year(spark, tables_dir):
    want = Counter()
    for p in _latest_questions(tables_dir):
        if p["CreationDate"] is not None:
            for t in set(brute.tags_of(p["Tags"])):
                want[(p["CreationDate"][:4], t)] += 1
    got = {(r.year, r.Tag): r.questions for r in J.tag_trend_by_year(spark, tables_dir).collect()}
    assert got == dict(want)


def test_tag_cooccurrence(spark, tables_dir):
    want = Counter()
    for p in _latest_questions(tables_dir):
        ts = sorted(set(brute.tags_of(p["Tags"])))
        for i in range(len(ts)):
            for j in range(i + 1, len(ts)):
                want[(ts[i], ts[j])] += 1
    got = {(r.tag_a, r.tag_b): r.questions for r in J.tag_cooccurrence(spark, tables_dir).collect()}
    assert got == dict(want)


def test_legacy_dump_messages(spark, tables_dir):
    got = {(r.topic, r.line_id): json.loads(r.value) for r in J.dump_to_topics_legacy(spark, tables_dir).collect()}
    posts, _ = brute.posts(tables_dir)
    for p in posts:
        topic = "Post" if (p["PostTypeId"] or 0) == 1 else "Question"
        assert "Tags" not in got[(topic, p["line_id"])]
    users = sorted(brute.users(tables_dir)[0], key=lambda r: -r["line_id"])
    locs = [r["location"] for r in sorted(brute.table(tables_dir, "location_list"), key=lambda r: -r["line_no"])]
    for i, u in enumerate(users):
        loc = locs[i] if i < len(locs) else None
        m = got[("Users", u["line_id"])]
        assert m.get("Location") == (loc or None)


def test_answer_latency_by_tag(spark, tables_dir):
    import datetime as dt
    import math

    latest = {}
    for p in brute.posts(tables_dir)[0]:
        if p["Id"] not in latest or p["line_id"] > latest[p["Id"]]["line_id"]:
            latest[p["Id"]] = p

    def ts(s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%f") if s and len(s) == 23 else None
        except ValueError:
            return None

    hours = {}
    for q in latest.values():
        a = latest.get(q["AcceptedAnswerId"]) if q["PostTypeId"] == 1 else None
        if a is None or ts(q["CreationDate"]) is None or ts(a["CreationDate"]) is None:
            continue
        h = (ts(a["CreationDate"]) - ts(q["CreationDate"])).total_seconds() / 3600
        for t in set(brute.tags_of(q["Tags"])):
            hours.setdefault((q["CreationDate"][:4], t), []).append(h)
    got = {(r.year, r.Tag): r for r in J.answer_latency_by_tag(spark, tables_dir).collect()}
    assert set(got) == set(hours)
    for k, hs in hours.items():
        hs.sort()
        r = got[k]
        assert r.answered == len(hs) and abs(r.mean_hours - sum(hs) / len(hs)) < 1e-6
        rank = min(abs(i + 1 - math.ceil(0.5 * len(hs))) for i, v in enumerate(hs) if abs(v - r.median_hours) < 1e-9)
        assert rank <= max(1, 0.01 * len(hs))


def test_tag_answer_rate_by_year(spark, tables_dir):
    latest = {}
    for p in brute.posts(tables_dir)[0]:
        if p["Id"] not in latest or p["line_id"] > latest[p["Id"]]["line_id"]:
            latest[p["Id"]] = p
    qs, answered = Counter(), Counter()
    for p in latest.values():
        if p["PostTypeId"] != 1 or p["CreationDate"] is None:
            continue
        for t in set(brute.tags_of(p["Tags"])):
            k = (p["CreationDate"][:4], t)
            qs[k] += 1
            answered[k] += p["AcceptedAnswerId"] is not None
    got = {(r.year, r.Tag): (r.questions, r.answered, r.answer_rate) for r in J.tag_answer_rate_by_year(spark, tables_dir).collect()}
    assert got == {k: (n, answered[k], answered[k] / n) for k, n in qs.items()}


def test_case_variant_attributes_take_the_exact_value(spark):
    from langpulse.sources.xml_dump import scan_users

    # made-up user rows where a lower-case attribute sits next to the exact one
    lines = ['<row Id="1" id="2" Location="A &amp; B" location="x" />',
             "<row Id='3' iD='4' Location='say \"hi\"' />",
             '<row id="5" Location="only variant id" />']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: (r.kind, r.Id, r.Location) for r in scan_users(df).collect()}
    assert got == {0: ("row", 1, "A & B"), 1: ("row", 3, 'say "hi"'), 2: ("reject", None, "only variant id")}
