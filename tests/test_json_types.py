"""Messages with values of unexpected JSON types. All messages are made up for the test."""

import json

from langpulse.operators.logs import batch_events, parse_batches
from langpulse.plans.activity_jobs import parse_activity
from langpulse.sources.topics import typed_question_stream

RECORD = "partition int, offset long, timestamp timestamp, key binary, value binary"


def read_questions(spark, messages):
    rows = [(0, i, None, None, m.encode()) for i, m in enumerate(messages)]
    found = typed_question_stream(spark.createDataFrame(rows, RECORD)).orderBy("offset").collect()
    return [(r.Id, r.ViewCount, r.Tags, r.CreationDate) for r in found]


def test_numbers_keep_their_text_and_other_values_are_null(spark):
    text = 'say \\"1.50\\": true, {2.0}'
    messages = [
        '{"Id": 7, "Tags": 1.50, "CreationDate": -2E+05, "ViewCount": 1.0}',
        '{"Id": "7", "Tags": true, "CreationDate": {"a": 1}, "ViewCount": [3]}',
        '{"id": 7, "Tags": "%s", "CreationDate": 0.10, "ViewCount": "3"}' % text,
        '{"Id": 7, "Tags": 1.5.2}', '{"Id": 7, "Tags": 01.5}', '{"Id": 7, "Tags": 1.5} x', '[{"Id": 7.0}]', "{'Id': 1.5}",
        '{"Id": 7, "Tags": 12, "CreationDate": null, "ViewCount": 99999999999}',
    ]
    assert read_questions(spark, messages) == [
        (7, None, "1.50", "-2E+05"), (7, None, None, None), (7, 3, json.loads(f'"{text}"'), "0.10"),
        *[(None,) * 4] * 5, (7, None, "12", None)]


def test_activity_fields_of_the_wrong_type_are_null_on_their_own(spark):
    messages = ['{"USERID":1,"USERLOCATION":5,"QUESTIONTAGS":"|a|"}', '{"USERID":"x","USERLOCATION":{"a":1}}', '{"USERID":1} x',
                '[{"USERID":1}]', None, '{"userid":1}', '{"USERID":2,"POSTTYPEID":99999999999,"USERLOCATION":"5"}']
    found = parse_activity(spark.createDataFrame([(m,) for m in messages], "value string").coalesce(1)).collect()
    assert [(r.USERID, r.POSTTYPEID, r.USERLOCATION, r.QUESTIONTAGS) for r in found] == [
        (1, None, None, "|a|"), *[(None,) * 4] * 5, (2, None, "5", None)]


def test_only_json_arrays_are_relayed(spark):
    payloads = ['{"body": "a"}', '[{"body": "a"}] junk', "[{'body': 'a'}]", '[1, {"body": 2, "headers": {"host": "h", "timestamp": 3}}]',
                '[{"body": "a", "headers": 1}]', None, "[]"]
    parsed = parse_batches(spark.createDataFrame(list(enumerate(payloads)), "batch_id long, payload string")).cache()
    assert [r.batch_id for r in parsed.filter("_events is null").orderBy("batch_id").collect()] == [0, 1, 2, 5]
    assert sorted(map(tuple, batch_events(parsed).collect()), key=str) == [
        (3, 1, None, None, None), (3, 2, "h", None, None), (4, 1, None, None, "a")]
