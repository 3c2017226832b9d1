"""Code without secrets, prose that mentions boilerplate, and texts without labels.

All texts, credentials and numbers are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from langpulse.llm import language_id, pii, quality_rules, secret_scan


@pytest.mark.parametrize("code", [
    "password = getPassword()", "secret = user.secret_name", "auth_token: Optional", "def f(api_token=default_token1): pass",
    "credentials = load(path9, mode)", "x = 1; auth = request2headers"])
def test_names_in_code_are_no_secrets(code):
    assert secret_scan.secret_literals(code) == []


@pytest.mark.parametrize("line", ["db.pwd=Zx9/kkQ2pL", "  credential: Zx9/kkQ2pL  # main", "export AUTH=Zx9/kkQ2pL\r", "- pwd: Zx9/kkQ2pL"])
def test_unquoted_settings_are_secrets(line):
    text = f"# settings\n{line}\nport = 80"
    assert [text[a:b] for a, b in secret_scan.secret_literals(text)] == ["Zx9/kkQ2pL"]


def test_prose_may_mention_boilerplate(spark):
    prose = ("The new catalog includes every analog input that the old one had and lists them by their size and price.\n"
             "Our design includes a small lamp, which visitors of the museum may switch on while they read the long labels.\n"
             "She learned JavaScript at school.\nEvery guest has to sign in at the front desk before going up to the third floor.\n"
             "Nobody could say who held the copyright of the song after the band had broken up in the spring.")
    bad = "© 2024 Example Ltd. All rights reserved.\nPlease enable JavaScript to view this page.\nSign up or log in."
    docs = spark.createDataFrame([(1, prose), (2, f"{prose}\n{bad}")], "doc_id long, text string")
    for row in quality_rules.clean_lines(docs).collect():
        assert row.kept and row.text == prose


def test_social_security_pseudonyms_are_valid_and_distinct(spark):
    numbers = spark.range(3000).select(F.format_string(
        "%03d-%02d-%04d", 1 + F.col("id") % 665, 1 + F.col("id") % 99, 1 + F.col("id")).alias("text"), F.col("id").alias("doc_id"))
    edges = spark.createDataFrame([("899-99-9999", -1), ("667-01-0001", -3), ("665-01-0001", -4)], numbers.schema)
    found = pii.pseudonymize(numbers.union(edges), "k").select("text", pii.kind_of(F.col("text")).alias("kind"))
    assert found.filter("kind = 'social'").distinct().count() == 3003


def test_texts_without_any_label(spark, tmp_path):
    rows = [(1, "some text", None), (2, None, None)]
    for name, table in (("some", rows), ("none", [])):
        spark.createDataFrame(table, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = language_id.language_report(spark, f"{tmp_path}/{name}").collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * len(table)
