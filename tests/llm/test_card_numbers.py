"""Card numbers next to other digits. All numbers are made up for the test or published for testing."""

from langpulse.llm import pii

CARD = "4111 1111 1111 1111"


def test_cards_are_hidden_next_to_other_digits(spark):
    forms = ["{}", "{} 12/27", "{} 123", "{} 12/27 123", "{} 123 12/27", "27 {}", "3 {} 12/27", "{} 487-555-7209",
             "378282246310005 {}", "{} 5500-0000-0000-0004", "487-555-7209 {} 1"]
    docs = spark.createDataFrame([(i, f.format(CARD)) for i, f in enumerate(forms)], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.pseudonymize(docs, "k").collect()}
    hidden = found[0].text
    assert hidden != CARD and [m.kind for m in found[0].found] == ["card"]
    for i, form in enumerate(forms[:7]):
        assert found[i].text == form.format(hidden)
    assert [[m.kind for m in found[i].found] for i in (7, 8, 9, 10)] == [
        ["card", "phone"], ["card", "card"], ["card", "card"], ["phone", "card"]]
    assert all(hidden in found[i].text for i in (7, 8, 9, 10))
