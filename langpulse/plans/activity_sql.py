"""Reference SQL (DuckDB dialect) for the activity jobs, over the raw tables.

Each constant states the result of one job in plain SQL, independently of
the DataFrame code, and is used by the tests to check it.
"""

from __future__ import annotations


def _field(name: str, kind: str) -> str:
    key = (
        f"CASE WHEN list_contains(ks, '{name}') THEN '{name}' "
        f"ELSE list_filter(ks, lambda k: lower(k) = '{name.lower()}')[1] END"
    )
    raw = f"json_extract_string(v, '$.\"' || ({key}) || '\"')"
    if kind == "text":
        return f"{raw} AS {name}"
    return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS {kind}) END AS {name}"


def _typed(table: str, fields: list[tuple[str, str]]) -> str:
    cols = ",\n       ".join(_field(n, k) for n, k in fields)
    return f"""SELECT "partition", "offset", record_ts,
       {cols}
FROM (SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS record_ts, v,
             CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN json_keys(v) END END AS ks
      FROM (SELECT *, decode(value) AS v FROM {table}))"""


TYPED_USER_STREAM_SQL = _typed(
    "user_records", [("Id", "BIGINT"), ("Reputation", "INTEGER"), ("LastAccessDate", "text"), ("Location", "text")]
)

TYPED_QUESTION_STREAM_SQL = _typed(
    "question_records",
    [("Id", "BIGINT"), ("PostTypeId", "INTEGER"), ("CreationDate", "text"), ("ViewCount", "INTEGER"),
     ("OwnerUserId", "BIGINT"), ("Tags", "text")],
)

_ACTIVITY_CTE = f"""WITH u AS ({TYPED_USER_STREAM_SQL}),
q AS ({TYPED_QUESTION_STREAM_SQL}),
activity AS (
  SELECT u.Id AS USERID, q.Id AS QUESTIONID, q.PostTypeId AS POSTTYPEID,
         q.CreationDate AS QUESTIONCREATIONDATE, q.ViewCount AS QUESTIONVIEWCOUNT,
         q.Tags AS QUESTIONTAGS, u.Reputation AS USERREPUTATION,
         u.LastAccessDate AS USERLASTACCESSDATE, u.Location AS USERLOCATION
  FROM u JOIN q ON u.Id = q.OwnerUserId
   AND q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY
),
pieces AS (
  SELECT USERLOCATION, USERID, QUESTIONVIEWCOUNT, unnest(string_split(QUESTIONTAGS, '|')) AS Tag
  FROM activity WHERE QUESTIONTAGS IS NOT NULL
),
tags AS (SELECT * FROM pieces WHERE Tag <> ''),
tag_counts AS (
  SELECT USERLOCATION, Tag, count(Tag) AS TagCountByLocation FROM tags GROUP BY USERLOCATION, Tag
)"""

ACTIVITY_JOIN_SQL = f"{_ACTIVITY_CTE}\nSELECT * FROM activity"

LOCATION_COUNTS_SQL = (
    f"{_ACTIVITY_CTE}\nSELECT USERLOCATION, count(USERLOCATION) AS LocationCount FROM activity GROUP BY USERLOCATION"
)

TAG_LOCATION_COUNTS_SQL = f"{_ACTIVITY_CTE}\nSELECT * FROM tag_counts"

TOP_TAGS_PER_LOCATION_SQL = f"""{_ACTIVITY_CTE}
SELECT USERLOCATION, CAST(rank AS INTEGER) AS rank, Tag, TagCountByLocation FROM (
  SELECT *, row_number() OVER (PARTITION BY USERLOCATION ORDER BY TagCountByLocation DESC, Tag ASC) AS rank
  FROM tag_counts WHERE USERLOCATION IS NOT NULL) WHERE rank <= 5"""

_SUMMARY = f"""{_ACTIVITY_CTE},
dev AS (SELECT USERLOCATION AS country, count(DISTINCT USERID) AS developers
        FROM activity WHERE USERLOCATION IS NOT NULL GROUP BY 1),
ranked AS (SELECT USERLOCATION AS country, Tag,
                  row_number() OVER (PARTITION BY USERLOCATION ORDER BY TagCountByLocation DESC, Tag ASC) AS rn
           FROM tag_counts WHERE USERLOCATION IS NOT NULL),
langs AS (SELECT country, list(Tag ORDER BY rn) AS languages FROM ranked WHERE rn <= 3 GROUP BY country),
summary AS (SELECT dev.country, dev.developers, coalesce(langs.languages, []::VARCHAR[]) AS languages
            FROM dev LEFT JOIN langs USING (country))"""

COUNTRY_SUMMARY_SQL = f"{_SUMMARY}\nSELECT * FROM summary"

COUNTRY_GEOCODE_SQL = f"""{_SUMMARY}
SELECT s.country, c.lat, c.lng, s.developers AS value FROM summary s LEFT JOIN country_coords c ON s.country = c.country"""

COUNTRY_MAP_FEED_SQL = f"""{_SUMMARY},
placed AS (SELECT s.country, c.lat, c.lng, s.developers AS value
           FROM summary s LEFT JOIN country_coords c ON s.country = c.country)
SELECT country, lat, lng, value,
       CASE WHEN lat IS NOT NULL THEN value / (SELECT max(value) FROM placed WHERE lat IS NOT NULL) END AS intensity
FROM placed"""

QUESTION_TAGS_SQL = f"""WITH q AS ({TYPED_QUESTION_STREAM_SQL}),
p AS (SELECT "partition", "offset", unnest(generate_series(1, len(string_split(Tags, '|')))) AS position,
             string_split(Tags, '|') AS parts FROM q WHERE Tags IS NOT NULL)
SELECT "partition", "offset", CAST(position AS INTEGER) AS position, parts[position] AS Tag FROM p WHERE parts[position] <> ''"""

ACTIVITY_PARSE_SQL = ACTIVITY_JOIN_SQL

TOPIC_READ_EARLIEST_SQL = """SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       decode(key) AS key, decode(value) AS value
FROM question_records"""

TOPIC_PREVIEW_SQL = """SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       decode(key) AS key, decode(value) AS value
FROM question_records ORDER BY "offset", "partition" LIMIT 10"""

TYPED_QUESTION_SQL = TYPED_QUESTION_STREAM_SQL
TYPED_USER_SQL = TYPED_USER_STREAM_SQL

WEEKLY_LOCATION_TAG_TREND_SQL = f"""WITH u AS ({TYPED_USER_STREAM_SQL}),
q AS ({TYPED_QUESTION_STREAM_SQL}),
pairs AS (
  SELECT u.Location AS USERLOCATION, q.Tags, CAST(q.record_ts AS TIMESTAMP) AS ts
  FROM u JOIN q ON u.Id = q.OwnerUserId
   AND q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY),
t AS (SELECT USERLOCATION, ts, unnest(string_split(Tags, '|')) AS Tag FROM pairs WHERE Tags IS NOT NULL)
SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '2024-01-01') AS week_start, USERLOCATION, Tag, count(*) AS mentions
FROM t WHERE Tag <> '' GROUP BY 1, 2, 3"""

TAG_LOCATION_COUNTS_BY_REPUTATION_SQL = f"""{_ACTIVITY_CTE},
banded AS (
  SELECT USERLOCATION, QUESTIONTAGS,
         CASE WHEN USERREPUTATION IS NULL THEN NULL
              WHEN USERREPUTATION < 100 THEN 'under 100'
              WHEN USERREPUTATION < 1000 THEN '100 to 999'
              WHEN USERREPUTATION < 10000 THEN '1,000 to 9,999'
              ELSE '10,000 and up' END AS band
  FROM activity WHERE QUESTIONTAGS IS NOT NULL),
p AS (SELECT USERLOCATION, band, unnest(string_split(QUESTIONTAGS, '|')) AS Tag FROM banded)
SELECT USERLOCATION, band, Tag, count(*) AS TagCount FROM p WHERE Tag <> '' GROUP BY 1, 2, 3"""

FIRST_SEEN_TAGS_BY_LOCATION_SQL = f"""WITH weekly AS ({WEEKLY_LOCATION_TAG_TREND_SQL})
SELECT USERLOCATION, Tag, min(week_start) AS first_week, sum(mentions) AS mentions FROM weekly GROUP BY 1, 2"""

QUESTION_AUTHOR_SNAPSHOT_SQL = f"""WITH u AS ({TYPED_USER_STREAM_SQL}),
q AS (SELECT * FROM ({TYPED_QUESTION_STREAM_SQL}) WHERE Id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY Id ORDER BY record_ts, "partition", "offset") = 1)
SELECT q.Id AS question_id, q.record_ts AS question_ts, q.OwnerUserId AS user_id, q.Tags,
       u.record_ts AS author_ts, u.Reputation, u.Location
FROM q LEFT JOIN u ON u.Id = q.OwnerUserId AND u.record_ts <= q.record_ts
QUALIFY row_number() OVER (PARTITION BY q.Id ORDER BY u.record_ts DESC NULLS LAST, u."partition" DESC, u."offset" DESC) = 1"""
