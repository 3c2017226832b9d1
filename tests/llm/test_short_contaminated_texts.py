"""Texts that are nothing but a benchmark item with words left out. All texts are made up for the test."""

import random

from langpulse.llm import decontaminate


def test_items_with_words_left_out_are_found_without_other_text(spark):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(500)}x" for _ in range(rng.randint(10, 50)))) for i in range(40)]
    texts = []
    for k in range(200):
        words = items[k % 40][1].split()
        for _ in range(1 + k % decontaminate.allowed(len(words))):
            del words[rng.randrange(len(words))]
        texts.append((k, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) >= 0.98 * len(texts) and all(r.item_id == r.doc_id % 40 for r in found)
    sizes = {k: len(t.split()) for k, t in texts}
    assert all((r.first_word, r.n_words) == (0, sizes[r.doc_id]) for r in found)
