"""Every name that marks a secret is enough to have its text read. All credentials are made up for the test."""

import pytest

from langpulse.llm import secret_scan

VALUE = "Zx9/kkQ2pLmN8vRt4"


@pytest.fixture(scope="module")
def texts():
    names = [n for n, score in secret_scan.NAME_SCORES.items() if score > 1]
    split = [n[:k] + sep + n[k:] for n in names for k in range(1, len(n)) for sep in ("_", "-", ".", "__")]
    usual = ["api-key", "api.key", "private-key", "access-key", "signing.key", "encryption-key", "pass_phrase", "apiKey"]
    return [form.format(name, VALUE) for name in names + split + usual
            for form in ('{}: "{}"', "my.{} = '{}'", '"{}" => "{}"')]


def test_a_text_with_one_secret_is_read_whatever_its_name(spark, texts):
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert all(spans.values())
    assert spans == {i: secret_scan.find_secrets(t) for i, t in enumerate(texts)}
