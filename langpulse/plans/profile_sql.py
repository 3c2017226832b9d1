"""Reference SQL (DuckDB dialect) for the profile jobs, over the raw profile dump.

A field declared as an integer or boolean takes only a JSON value of that
type; a text field takes any non-null scalar's text. Lists of ids take each
element's text.
"""

from __future__ import annotations

from langpulse.schemas import COMMIT_SCHEMA, PROFILE_SCHEMA, REPO_SCHEMA


def _typed(doc: str, path: str, type_name: str) -> str:
    t = f"json_type({doc}, '{path}')"
    if type_name == "long":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END"
    if type_name == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract({doc}, '{path}') AS BOOLEAN) END"
    return f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string({doc}, '{path}') END"


def _scalar_cols(doc: str, fields, skip=()) -> str:
    return ",\n       ".join(
        f"{_typed(doc, '$.' + f.name, f.dataType.typeName())} AS {f.name}" for f in fields if f.name not in skip
    )


LISTS = ("follower_list", "commit_list", "following_list", "repo_list")

PROFILE_SCAN_SQL = f"""SELECT line_no, line,
       {_scalar_cols('line', PROFILE_SCHEMA.fields, LISTS)},
       CASE WHEN json_type(line, '$.follower_list') = 'ARRAY' THEN json_extract_string(line, '$.follower_list[*]') END AS follower_list,
       CASE WHEN json_type(line, '$.following_list') = 'ARRAY' THEN json_extract_string(line, '$.following_list[*]') END AS following_list,
       CASE WHEN json_type(line, '$.commit_list') = 'ARRAY' THEN json_extract(line, '$.commit_list[*]') END AS commit_list,
       CASE WHEN json_type(line, '$.repo_list') = 'ARRAY' THEN json_extract(line, '$.repo_list[*]') END AS repo_list
FROM (SELECT * FROM profile_dump WHERE json_valid(line))
WHERE json_type(line) = 'OBJECT'"""

PROFILE_REJECTS_SQL = """SELECT line_no, line FROM profile_dump
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)"""


def _ids(list_col: str, field: str) -> str:
    return (f"CASE WHEN {list_col} IS NOT NULL THEN array_to_string(list_filter(list_transform({list_col}, "
            f"lambda c: {_typed('c', '$.' + field, 'long')}), lambda x: x IS NOT NULL), ';') END")


def _plain_ids(list_col: str) -> str:
    return (f"CASE WHEN {list_col} IS NOT NULL THEN "
            f"array_to_string(list_filter({list_col}, lambda x: x IS NOT NULL), ';') END")


_USER_COLS = ", ".join(
    {"follower_list": f"{_plain_ids('follower_list')} AS follower_list",
     "following_list": f"{_plain_ids('following_list')} AS following_list",
     "commit_list": f"{_ids('commit_list', 'committer_id')} AS commit_list",
     "repo_list": f"{_ids('repo_list', 'id')} AS repo_list"}.get(f.name, f.name)
    for f in PROFILE_SCHEMA.fields
)

FLATTEN_USERS_SQL = f"""WITH p AS ({PROFILE_SCAN_SQL})
SELECT line_no, {_USER_COLS} FROM p"""


def _children(list_col: str, schema) -> str:
    cols = ",\n       ".join(f"{_typed('c', '$.' + f.name, f.dataType.typeName())} AS {f.name}" for f in schema.fields)
    return f"""WITH p AS ({PROFILE_SCAN_SQL}),
e AS (SELECT line_no, id AS user_id, unnest(generate_series(1, len({list_col}))) AS position, {list_col} AS arr
      FROM p WHERE {list_col} IS NOT NULL AND len({list_col}) > 0)
SELECT line_no, CAST(position AS INTEGER) AS position, user_id,
       {cols}
FROM (SELECT *, arr[position] AS c FROM e)"""


FLATTEN_REPOS_SQL = _children("repo_list", REPO_SCHEMA)
FLATTEN_COMMITS_SQL = _children("commit_list", COMMIT_SCHEMA)

PROFILE_ID_LISTS_SQL = f"""WITH p AS ({PROFILE_SCAN_SQL})
SELECT line_no, id, {_plain_ids('follower_list')} AS follower_ids, {_plain_ids('following_list')} AS following_ids,
       {_ids('commit_list', 'committer_id')} AS commit_ids, {_ids('repo_list', 'id')} AS repo_ids,
       CASE WHEN commit_list IS NOT NULL THEN array_to_string(list_transform(list_filter(list_transform(commit_list,
            lambda c: {_typed('c', '$.committer_id', 'long')}), lambda x: x IS NOT NULL), lambda x: ';' || x), '') END AS commit_ids_legacy,
       CASE WHEN repo_list IS NOT NULL THEN array_to_string(list_transform(list_filter(list_transform(repo_list,
            lambda c: {_typed('c', '$.owner_id', 'long')}), lambda x: x IS NOT NULL), lambda x: ';' || x), '') END AS repo_ids_legacy
FROM p"""

LOCATION_OVERRIDE_SQL = f"WITH p AS ({PROFILE_SCAN_SQL}) SELECT line_no, id, 'Nowhere' AS location FROM p"

_LATEST = f"""latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(updated_at AS TIMESTAMP) DESC NULLS LAST, line_no DESC) AS rn
    FROM ({FLATTEN_USERS_SQL}) WHERE id IS NOT NULL) WHERE rn = 1)"""

PROFILE_LATEST_SQL = f"WITH {_LATEST} SELECT * EXCLUDE (rn) FROM latest"

PROFILE_HISTORY_SQL = f"""WITH v AS (
  SELECT *, TRY_CAST(updated_at AS TIMESTAMPTZ) AS valid_from FROM ({FLATTEN_USERS_SQL}) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, TRY_CAST(updated_at AS TIMESTAMPTZ) ORDER BY line_no DESC) = 1)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(id) OVER w IS NULL AS current
FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)"""

_LATEST_REPOS = f"""{_LATEST},
repos AS (SELECT r.* FROM ({FLATTEN_REPOS_SQL}) r JOIN latest USING (line_no)),
commits AS (SELECT c.* FROM ({FLATTEN_COMMITS_SQL}) c JOIN latest USING (line_no)),
unique_repos AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS k FROM repos
                                WHERE id IS NOT NULL) WHERE k = 1)"""

LANGUAGE_BY_LOCATION_SQL = f"""WITH {_LATEST_REPOS}
SELECT l.location, r.language, count(*) AS repos, count(DISTINCT r.user_id) AS developers
FROM repos r JOIN latest l USING (line_no) WHERE r.language IS NOT NULL GROUP BY 1, 2"""

LANGUAGE_COMMIT_TREND_SQL = f"""WITH {_LATEST_REPOS}
SELECT u.language, substr(c.commit_at, 1, 7) AS month, count(*) AS commits, count(DISTINCT c.committer_id) AS committers
FROM commits c JOIN unique_repos u ON c.repo_id = u.id
WHERE u.language IS NOT NULL AND c.commit_at IS NOT NULL GROUP BY 1, 2"""

TOP_REPOS_BY_STARS_SQL = f"""WITH {_LATEST_REPOS},
starred AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS k2 FROM repos
                           WHERE id IS NOT NULL AND language IS NOT NULL AND stargazers_count IS NOT NULL) WHERE k2 = 1)
SELECT language, CAST(rank AS INTEGER) AS rank, id, full_name, stargazers_count FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY stargazers_count DESC, id ASC) AS rank FROM starred)
WHERE rank <= 3"""

SQL_RECORDS_SQL = f"""SELECT to_json(struct_pack(language := language, n := n)) AS record FROM (
  SELECT language, count(*) AS n FROM ({FLATTEN_REPOS_SQL}) GROUP BY language)"""

REPO_LANGUAGE_SHARE_BY_YEAR_SQL = f"""WITH {_LATEST_REPOS},
y AS (SELECT substr(created_at, 1, 4) AS year, language, count(*) AS repos FROM unique_repos
      WHERE language IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT year, language, repos, repos / sum(repos) OVER (PARTITION BY year) AS share FROM y"""
