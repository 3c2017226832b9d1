import datetime as dt
import glob
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from compare import rows_of_df
from langpulse.operators import profiles as OP
from langpulse.plans import profile_jobs as J
from langpulse.plans import warehouse_jobs as W
from langpulse.schemas import COMMIT_SCHEMA, PROFILE_COLUMNS, REPO_SCHEMA


def _user_row(line_no, p):
    out = [line_no]
    for c in PROFILE_COLUMNS:
        v = p.get(c)
        if c in ("follower_list", "following_list"):
            v = brute.join_list(v)
        elif c == "commit_list":
            v = None if v is None else brute.join_list([x.get("committer_id") for x in v])
        elif c == "repo_list":
            v = None if v is None else brute.join_list([x.get("id") for x in v])
        out.append(v)
    return tuple(out)


def test_flatten_users_and_rejects(spark, tables_dir):
    good, bad = brute.profiles(tables_dir)
    assert rows_of_df(J.flatten_users(spark, tables_dir)) == Counter(_user_row(n, p) for n, p in good)
    assert rows_of_df(J.profile_rejects(spark, tables_dir)) == Counter(bad)


@pytest.mark.parametrize("kind", ["repo", "commit"])
def test_flatten_children(spark, tables_dir, kind):
    fields = [f.name for f in (REPO_SCHEMA if kind == "repo" else COMMIT_SCHEMA).fields]
    want = Counter()
    for n, p in brute.profiles(tables_dir)[0]:
        for i, c in enumerate(p.get(f"{kind}_list") or []):
            want[(n, i + 1, p.get("id"), *[c.get(f) for f in fields])] += 1
    job = J.flatten_repos if kind == "repo" else J.flatten_commits
    assert rows_of_df(job(spark, tables_dir)) == want


def test_id_lists_keep_exact_digits(spark):
    rows = [(1, 7, ["1234567", "bob", "1234567"], [], None, [{"id": 10, "owner_id": 7}, {"id": 11, "owner_id": 7}])]
    df = spark.createDataFrame(rows, "line_no long, id long, follower_list array<string>, following_list array<string>, "
                                     "commit_list array<struct<committer_id:long>>, repo_list array<struct<id:long,owner_id:long>>")
    r = OP.profile_id_lists(df).first()
    assert (r.follower_ids, r.following_ids, r.commit_ids, r.repo_ids, r.repo_ids_legacy) == (
        "1234567;bob;1234567", "", None, "10;11", ";7;7")


def _latest(tables_dir):
    best = {}
    for n, p in brute.profiles(tables_dir)[0]:
        if p.get("id") is None:
            continue
        t = p.get("updated_at")
        try:
            key = (1, dt.datetime.fromisoformat(t.replace("Z", "+00:00")), n) if t else (0, None, n)
        except ValueError:
            key = (0, None, n)
        cur = best.get(p["id"])
        if cur is None or (key[0], key[1] or dt.datetime.min.replace(tzinfo=dt.timezone.utc), key[2]) > (
                cur[0][0], cur[0][1] or dt.datetime.min.replace(tzinfo=dt.timezone.utc), cur[0][2]):
            best[p["id"]] = (key, n, p)
    return {i: (n, p) for i, (_, n, p) in best.items()}


def test_profile_latest_picks_newest_and_is_idempotent(spark, tables_dir, tmp_path):
    latest = _latest(tables_dir)
    got = J.profile_latest(spark, tables_dir)
    assert rows_of_df(got) == Counter(_user_row(n, p) for n, p in latest.values())
    table = str(tmp_path / "users")
    rows = J.flatten_users(spark, tables_dir)
    first = rows.filter(F.col("line_no") % 2 == 1)
    second = rows.filter(F.col("line_no") % 2 == 0)
    J.upsert_latest(spark, second, table)
    J.upsert_latest(spark, first, table)
    again = J.upsert_latest(spark, rows, table)
    assert rows_of_df(again) == rows_of_df(got)


def _latest_repos(tables_dir):
    repos = []
    for n, p in _latest(tables_dir).values():
        for r in p.get("repo_list") or []:
            repos.append((n, p, r))
    return repos


def test_language_by_location(spark, tables_dir):
    repos, devs = Counter(), {}
    for n, p, r in _latest_repos(tables_dir):
        if r.get("language") is None:
            continue
        k = (p.get("location"), r["language"])
        repos[k] += 1
        devs.setdefault(k, set()).add(p["id"])
    got = {(r.location, r.language): (r.repos, r.developers) for r in J.language_by_location(spark, tables_dir).collect()}
    assert got == {k: (v, len(devs[k])) for k, v in repos.items()}


def test_language_commit_trend(spark, tables_dir):
    repo_lang = {}
    for n, p, r in sorted(_latest_repos(tables_dir), key=lambda x: x[0]):
        if r.get("id") is not None:
            repo_lang[r["id"]] = r.get("language")
    commits, people = Counter(), {}
    for n, p in _latest(tables_dir).values():
        for c in p.get("commit_list") or []:
            lang = repo_lang.get(c.get("repo_id"))
            if lang is None or c.get("commit_at") is None or c.get("repo_id") not in repo_lang:
                continue
            k = (lang, c["commit_at"][:7])
            commits[k] += 1
            if c.get("committer_id") is not None:
                people.setdefault(k, set()).add(c["committer_id"])
    got = {(r.language, r.month): (r.commits, r.committers) for r in J.language_commit_trend(spark, tables_dir).collect()}
    assert got == {k: (v, len(people.get(k, ()))) for k, v in commits.items()}


def test_top_repos_by_stars(spark, tables_dir):
    by_id = {}
    for n, p, r in sorted(_latest_repos(tables_dir), key=lambda x: x[0]):
        if r.get("id") is not None and r.get("language") is not None and r.get("stargazers_count") is not None:
            by_id[r["id"]] = r
    want = []
    for lang in {r["language"] for r in by_id.values()}:
        rs = sorted((r for r in by_id.values() if r["language"] == lang), key=lambda r: (-r["stargazers_count"], r["id"]))
        want += [(lang, i + 1, r["id"], r.get("full_name"), r["stargazers_count"]) for i, r in enumerate(rs[:3])]
    assert rows_of_df(J.top_repos_by_stars(spark, tables_dir)) == Counter(want)


def _graph(tables_dir):
    latest = _latest(tables_dir)
    ids = set(latest)
    edges = set()
    for i, (n, p) in latest.items():
        for f in p.get("follower_list") or []:
            f = brute._int(str(f).strip())
            if f in ids and f != i:
                edges.add((f, i))
        for g in p.get("following_list") or []:
            g = brute._int(str(g).strip())
            if g in ids and g != i:
                edges.add((i, g))
    return sorted(ids), edges


def test_follower_components_equal_union_find(spark, tables_dir):
    ids, edges = _graph(tables_dir)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in ids}
    size = Counter(comp.values())
    got = {r.id: (r.component, r.size) for r in J.follower_components(spark, tables_dir).collect()}
    assert got == {i: (comp[i], size[comp[i]]) for i in ids}


def test_components_on_a_chain_and_isolated_vertex(spark):
    from langpulse.operators.graph import connected_components

    v = spark.createDataFrame([(i,) for i in range(1, 12)], "id long")
    links = spark.createDataFrame([(i, i + 1) for i in range(2, 10)], "src long, dst long")
    got = {r.id: (r.component, r.size) for r in connected_components(v, links).collect()}
    assert got[1] == (1, 1) and got[11] == (11, 1) and all(got[i] == (2, 9) for i in range(2, 11))


def test_pagerank_equals_power_iteration(spark, tables_dir):
    ids, edges = _graph(tables_dir)
    idx = {v: k for k, v in enumerate(ids)}
    n = len(ids)
    out = Counter(a for a, _ in edges)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        nxt = np.full(n, 0.15 / n)
        sink = sum(r[idx[v]] for v in ids if out[v] == 0)
        nxt += 0.85 * sink / n
        for a, b in edges:
            nxt[idx[b]] += 0.85 * r[idx[a]] / out[a]
        if np.max(np.abs(nxt - r)) <= 1e-13:
            r = nxt
            break
        r = nxt
    got = {row.id: row.rank for row in J.follower_rank(spark, tables_dir).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in ids:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_suspicious_model_scores_out_of_fold(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    d = os.path.join(data_root, "sf0.1")
    scores = J.suspicious_profile_model(spark, d).cache()
    latest = J._latest_scan(spark, d)
    assert scores.count() == latest.filter("id is not null").count()
    labels = latest.select("id", F.col("is_suspicious").cast("double").alias("y"))
    joined = scores.join(labels, "id")
    assert joined.filter(F.col("labelled") != F.col("y").isNotNull()).count() == 0
    assert joined.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(joined.filter("labelled"))
    assert auc >= 0.85


def test_csv_export_round_trip_and_headers(spark, tables_dir, tmp_path):
    from langpulse.sources.profiles import profile_json_scan
    from langpulse.sources.tables import read_table

    J.export_tables(profile_json_scan(read_table(spark, tables_dir, "profile_dump")), str(tmp_path))
    header = open(sorted(glob.glob(str(tmp_path / "repos" / "*.csv")))[0]).readline().strip().split(",")
    assert header[:3] == ["Fork", "License", "HasWiki"] and "FullName" in header and header[-3:] == ["OwnerID", "ID", "Size"]
    uheader = open(sorted(glob.glob(str(tmp_path / "users" / "*.csv")))[0]).readline().strip().split(",")
    assert uheader[0] == "Hireable" and "PublicRepos" in uheader
    back = J.read_users_export(spark, str(tmp_path / "users"))
    users = J.flatten_users(spark, tables_dir).drop("line_no")
    assert rows_of_df(back) == rows_of_df(users)


def test_csv_quoting(spark, tmp_path):
    from langpulse.sinks.csv_export import write_csv

    df = spark.createDataFrame([(None, "", 'q"r', "x,y", "a\nb")], "a string, b string, c string, d string, e string")
    write_csv(df, str(tmp_path / "o"), header=False)
    text = "".join(open(p).read() for p in glob.glob(str(tmp_path / "o" / "*.csv")))
    assert text == 'null,"","q""r","x,y","a\nb"\n'


def test_sql_table_rows_come_from_users(spark, tables_dir):
    got = J.profile_sql_table(spark, tables_dir)
    users = rows_of_df(J.flatten_users(spark, tables_dir).drop("line_no"))
    rows = rows_of_df(got)
    assert sum(rows.values()) == min(10, sum(users.values()))
    assert not (rows - users)


def test_sql_records(spark, tables_dir):
    import json

    recs = [json.loads(r.record) for r in W.sql_records(spark, tables_dir).collect()]
    repos = Counter(r.language for r in J.flatten_repos(spark, tables_dir).collect())
    assert {r["language"]: r["n"] for r in recs} == dict(repos)
    assert all(set(r) == {"language", "n"} for r in recs)


@pytest.mark.parametrize("sql", ["DROP TABLE users", "WITH x AS (SELECT 1) INSERT INTO users SELECT * FROM x",
                                 "CREATE TABLE t AS SELECT 1", "SELECT 1; DROP TABLE users",
                                 "SELECT 1 AS a, 2 AS a", "UPDATE users SET id = 1"])
def test_sql_refuses_changes_before_running(spark, tables_dir, sql):
    W.sql_records(spark, tables_dir)
    before = spark.sql("SELECT count(*) FROM users").first()[0]
    with pytest.raises(W.RefusedStatement):
        W.run_sql(spark, sql)
    assert spark.sql("SELECT count(*) FROM users").first()[0] == before
    records, error = W.answer(spark, sql)
    assert records is None and error


def test_sql_null_written_as_null(spark, tables_dir):
    import json

    W.sql_records(spark, tables_dir)
    r = json.loads(W.run_sql(spark, "SELECT CAST(NULL AS STRING) AS x, 'a''b' AS y").first().record)
    assert r == {"x": None, "y": "a'b"}


def test_location_override(spark, tables_dir):
    got = J.location_override(spark, tables_dir)
    assert got.count() == len(brute.profiles(tables_dir)[0])
    assert {r.location for r in got.collect()} == {"Nowhere"}


def test_delimited_users_reads_by_position(spark, tables_dir):
    df = J.legacy_delimited_users(spark, tables_dir)
    assert len(df.columns) == 22 and "followings" in df.columns
    assert df.filter(F.col("updated_at") == "UpdatedAt").count() >= 1


@pytest.mark.parametrize("sql", [
    "SELECT u.login, count(*) AS n FROM users u JOIN repos r ON r.owner_id = u.id GROUP BY u.login",
    "SELECT id, row_number() OVER (PARTITION BY location ORDER BY id) AS k FROM users",
    "SELECT language, fork, count(*) AS n FROM repos GROUP BY ROLLUP (language, fork)",
    "SELECT id FROM users UNION SELECT owner_id AS id FROM repos",
])
def test_sql_records_run_any_query(spark, data_root, sql):
    import json

    W.sql_records(spark, os.path.join(data_root, "sf0.01"))
    records = [json.loads(r.record) for r in W.run_sql(spark, sql).collect()]
    assert len(records) == spark.sql(sql).count() and records


def test_delimited_reader_edge_values(spark, tmp_path):
    folder = tmp_path / "users"
    folder.mkdir()
    # made-up delimited rows: text null and \N, id lists and decimals in integer columns, a short row
    rows = ["true,5,1,null,\\N,b,3,loc,;5;6,User,1.5",
            "x,y"]
    (folder / "part-0.csv").write_text("\n".join(rows) + "\n")
    got = J.read_delimited_users(spark, str(folder)).collect()
    a, b = got
    assert (a.hirable, a.public_repos, a.is_suspicious, a.updated_at, a.id) == (True, 5, None, "null", None)
    assert (a.follower_list, a.commit_list) == (None, 1)
    assert (b.hirable, b.public_repos, b.blog) == (None, None, None)
