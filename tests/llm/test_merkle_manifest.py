"""The stored tree and its proofs against a tree built whole in plain Python; all rows are made up for the test."""

import hashlib

from langpulse.llm.merkle_manifest import build_manifest, check_rows, proof_hash

SCHEMA = "doc_id long, text string, lang string, hash string, total string"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row[0], row[2], row[1])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    out = []
    for level in levels[:-1]:
        run = i - i % 8
        out += level[run:i] + level[i + 1:run + 8]
        i //= 8
    return out


def rows():
    """One group of over two stored subtrees, one of a single row, one without a name, and rows without an id."""
    big = [(i, f"Text {i} Ü" if i % 7 else None, "en") for i in range(1100)]
    out = big + [(5000, "", "é"), (5001, "Allein", ""), (5002, "x" * 300_000, None), (5003, "B", None)]
    out += [(None, "No id", "fr"), (None, "No id", "fr"), (None, "Neither", "fr")]
    return [(*r, "?", "?") for r in out]


def expected(table):
    names = sorted({r[2] for r in table}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: sorted((r for r in table if r[2] == x), key=lambda r: (r[0] is not None, r[0], leaf(r))) for x in names}
    trees = {x: tree([leaf(r) for r in groups[x]]) for x in names}
    top = tree([trees[x][-1][0] for x in names])
    out = []
    for k, x in enumerate(names):
        for i, r in enumerate(groups[x]):
            proof = siblings(trees[x], i) + siblings(top, k)
            out.append((r[0] or -1, leaf(r), trees[x][-1][0], top[-1][0], digest(*proof)))
    return sorted(out)


def test_leaves_roots_and_proofs_match_a_tree_in_plain_python(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(6)
    manifest = build_manifest(docs, COLUMNS)
    found = check_rows(manifest, docs).withColumn("proof", proof_hash("proof")).collect()
    assert sorted((r["doc_id"] or -1, r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == expected(rows())
    assert manifest.root() == found[0]["root"]
    # Two different rows without an id can't both be told apart by it.
    assert all(r["verified"] for r in found if r["doc_id"] is not None)
    assert sum(r["verified"] for r in found if r["doc_id"] is None) in (1, 2)


def test_changed_and_missing_rows_are_not_verified(spark):
    docs = [r for r in rows() if r[0] is not None]
    shown = [(*r[:1], r[1] + "!" if r[0] == 8 else r[1], *r[2:]) for r in docs if r[0] != 9]
    manifest = build_manifest(spark.createDataFrame(docs, SCHEMA), COLUMNS)
    found = check_rows(manifest, spark.createDataFrame(shown, SCHEMA)).filter("not verified").collect()
    assert {r["doc_id"]: r["folded_root"] is None for r in found} == {8: False, 9: True}


def test_an_empty_table_has_no_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(none, COLUMNS)
    assert manifest.root() is None
    assert check_rows(manifest, none).collect() == []
