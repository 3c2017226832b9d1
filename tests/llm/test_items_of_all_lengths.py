"""Benchmark items from one word to several hundred, with words changed or left out. All texts are made up for the test."""

import random

import pytest

from langpulse.llm import decontaminate

NAMES = [f"w{i}x" for i in range(3000)]


@pytest.fixture(scope="module")
def planted():
    """Items, and texts that hold each item once whole, once with words left out, once with words changed."""
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices(NAMES, k=n))) for i, n in
             enumerate(n for n in (2, 5, 7, 8, 12, 41, 60, 100, 160, 240, 400) for _ in range(8))]
    texts = []
    for _, item in items:
        for change in ("none", "omit", "swap"):
            words = item.split()
            for _ in range(decontaminate.allowed(len(words)) if len(words) >= 8 and change != "none" else 0):
                at = rng.randrange(len(words))
                words[at:at + 1] = [] if change == "omit" else ["other"]
            around = [" ".join(rng.choices(NAMES, k=60)) for _ in range(2)]
            texts.append(f"{around[0]}\n {' '.join(words).upper()}!\n{around[1]}")
    return items, texts


def test_items_of_every_length_are_found(spark, planted):
    items, texts = planted
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in
             decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    right = [(k, k // 3) for k in range(len(texts))]
    assert set(found) <= set(right) and len(found) >= 0.98 * len(right)
    whole = [found[k, k // 3] for k in range(0, len(texts), 3)]
    assert all((r.first_word, r.n_words, r.edits) == (60, len(items[r.item_id][1].split()), 0) for r in whole)


def test_short_items_count_only_as_a_whole_line_or_text(spark):
    items = [(1, "What is the capital of France?"), (2, "yes"), (3, "one two\nthree"), (4, "?!"), (5, "")]
    texts = ["what is the capital of france", "He asked: what is the capital of France? Nobody knew.", "No.\nYES!\nno", "one, two\n\nthree",
             "one two three four", None, "", "?!", "a yes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(0, 1, 0, 6, 0), (2, 2, 1, 1, 0), (3, 3, 0, 3, 0)}
