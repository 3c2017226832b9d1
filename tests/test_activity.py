import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from langpulse.operators import activity as A
from langpulse.plans import activity_jobs as J
from langpulse.plans import activity_sql as S
from langpulse.schemas import TOPIC_SCHEMA
from langpulse.sources.topics import typed_question_stream, typed_user_stream

CHECKS = [
    ("typed_users", S.TYPED_USER_SQL),
    ("typed_questions", S.TYPED_QUESTION_SQL),
    ("activity_join", S.ACTIVITY_JOIN_SQL),
    ("location_counts", S.LOCATION_COUNTS_SQL),
    ("tag_location_counts", S.TAG_LOCATION_COUNTS_SQL),
    ("top_tags_per_location", S.TOP_TAGS_PER_LOCATION_SQL),
    ("country_summary", S.COUNTRY_SUMMARY_SQL),
    ("country_geocode", S.COUNTRY_GEOCODE_SQL),
    ("country_map_feed", S.COUNTRY_MAP_FEED_SQL),
    ("question_tags", S.QUESTION_TAGS_SQL),
    ("activity_parse", S.ACTIVITY_PARSE_SQL),
    ("topic_read_earliest", S.TOPIC_READ_EARLIEST_SQL),
    ("topic_preview", S.TOPIC_PREVIEW_SQL),
]


@pytest.mark.parametrize("name,sql", CHECKS, ids=[c[0] for c in CHECKS])
def test_matches_reference_sql(spark, tables_dir, name, sql):
    assert_same(getattr(J, name)(spark, tables_dir), duck(tables_dir), sql)


def _records(spark, rows):
    return spark.createDataFrame(
        [(i, 0, ts, None, None if v is None else v.encode()) for i, (ts, v) in enumerate(rows)], TOPIC_SCHEMA
    )


def T(s):
    return dt.datetime.fromisoformat(s)


def test_typed_stream_key_rules(spark):
    rows = [
        (T("2024-01-01"), '{"Id":1,"id":2,"Reputation":"7"}'),
        (T("2024-01-01"), '{"iD":3,"Reputation":3000000000}'),
        (T("2024-01-01"), "not json"),
        (T("2024-01-01"), None),
        (T("2024-01-01"), '{"Id":"x","Location":""}'),
    ]
    got = typed_user_stream(_records(spark, rows)).orderBy("offset").collect()
    assert [(r.Id, r.Reputation, r.Location) for r in got] == [
        (1, 7, None), (3, None, None), (None, None, None), (None, None, None), (None, None, ""),
    ]


def test_join_bounds_are_inclusive_and_nulls_never_match(spark):
    users = _records(spark, [(T("2024-01-10"), '{"Id":5,"Location":"a"}'),
                             (T("2024-01-10"), '{"Location":"nobody"}')])
    qs = _records(spark, [
        (T("2024-01-03 00:00:00"), '{"Id":1,"OwnerUserId":5,"Tags":"|x|"}'),
        (T("2024-01-17 00:00:00"), '{"Id":2,"OwnerUserId":5}'),
        (T("2024-01-02 23:59:59"), '{"Id":3,"OwnerUserId":5}'),
        (T("2024-01-17 00:00:01"), '{"Id":4,"OwnerUserId":5}'),
        (T("2024-01-10 00:00:00"), '{"Id":6}'),
    ])
    act = A.activity(typed_user_stream(users), typed_question_stream(qs))
    assert sorted(r.QUESTIONID for r in act.collect()) == [1, 2]


def test_repeated_user_record_doubles_rows(spark):
    users = _records(spark, [(T("2024-01-10"), '{"Id":5}'), (T("2024-01-11"), '{"Id":5}')])
    qs = _records(spark, [(T("2024-01-12"), '{"Id":1,"OwnerUserId":5}')])
    assert A.activity(typed_user_stream(users), typed_question_stream(qs)).count() == 2


def test_location_counts_null_group_counts_zero(spark):
    act = spark.createDataFrame([(None,), (None,), ("a",), ("",), ("A",)], "USERLOCATION string")
    got = {r.USERLOCATION: r.LocationCount for r in A.location_counts(act).collect()}
    assert got == {None: 0, "a": 1, "": 1, "A": 1}


def test_tag_pieces_keep_case_spaces_and_repeats(spark):
    act = spark.createDataFrame(
        [("x", 1, "|a|b|a|"), ("x", 1, ""), ("x", 1, None), ("x", 1, "<a><b>"), ("x", 1, "| |Go|go|"), (None, 2, "|a|")],
        "USERLOCATION string, USERID long, QUESTIONTAGS string",
    )
    got = {(r.USERLOCATION, r.Tag): r.TagCountByLocation for r in A.tag_location_counts(act).collect()}
    assert got == {("x", "a"): 2, ("x", "b"): 1, ("x", "<a><b>"): 1, ("x", " "): 1, ("x", "Go"): 1,
                   ("x", "go"): 1, (None, "a"): 1}


def test_top_tags_break_ties_by_code_point(spark):
    counts = spark.createDataFrame(
        [("L", t, c) for t, c in [("b", 3), ("a", 3), ("Z", 3), ("c", 1), ("d", 1), ("e", 1), ("f", 1)]]
        + [(None, "q", 9)],
        "USERLOCATION string, Tag string, TagCountByLocation long",
    )
    got = [(r.rank, r.Tag) for r in A.top_tags_per_location(counts, 5).orderBy("rank").collect()]
    assert got == [(1, "Z"), (2, "a"), (3, "b"), (4, "c"), (5, "d")]


def test_country_without_tags_gets_empty_array(spark):
    act = spark.createDataFrame([(1, "X", None), (2, "X", ""), (1, "Y", "|go|")],
                                "USERID long, USERLOCATION string, QUESTIONTAGS string")
    got = {r.country: (r.developers, r.languages) for r in A.country_summary(act).collect()}
    assert got == {"X": (2, []), "Y": (1, ["go"])}


def test_encode_then_parse_round_trips(spark, tables_dir):
    act = J.activity_join(spark, tables_dir)
    back = J.parse_activity(J.activity_messages(act))
    assert_same_frames(act, back)


def assert_same_frames(a, b):
    from compare import rows_of_df

    assert rows_of_df(a) == rows_of_df(b.select(*a.columns))


def test_parse_keeps_malformed_messages_as_null_rows(spark):
    msgs = spark.createDataFrame([("not json",), (None,), ('{"userid":1}',), ('{"USERID":"x","QUESTIONID":2}',)],
                                 "value string")
    got = [(r.USERID, r.QUESTIONID) for r in J.parse_activity(msgs).collect()]
    assert sorted(got, key=str) == sorted([(None, None), (None, None), (None, None), (None, 2)], key=str)


def test_approximations_hold_their_bounds(spark, tables_dir):
    act = J.activity_join(spark, tables_dir)
    exact = {r.USERLOCATION: r.n for r in act.groupBy("USERLOCATION").agg(F.countDistinct("USERID").alias("n")).collect()}
    approx = {r.USERLOCATION: r.users for r in J.approx_active_users_per_location(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n

    occ = A.tag_occurrences(act)
    total = occ.count()
    true = {r.Tag: r["count"] for r in occ.groupBy("Tag").count().collect()}
    hh = {r.Tag: r.mentions for r in J.approx_top_tags(spark, tables_dir).collect()}
    for tag, c in true.items():
        if c >= 0.01 * total:
            assert tag in hh and abs(hh[tag] - c) <= 0.01 * c
        if c < 0.005 * total:
            assert tag not in hh


def test_view_quantiles_are_values_near_the_rank(spark, tables_dir):
    import math

    occ = J.question_tags(spark, tables_dir).join(
        J.questions_stream(spark, tables_dir).select("partition", "offset", "ViewCount"), ["partition", "offset"]
    ).filter("ViewCount is not null")
    values = {}
    for r in occ.collect():
        values.setdefault(r.Tag, []).append(r.ViewCount)
    got = {r.Tag: r for r in J.approx_view_quantiles_by_tag(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for tag, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[tag].questions == n
        for p, q in ((0.5, got[tag].p50), (0.9, got[tag].p90)):
            assert q in vs
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
