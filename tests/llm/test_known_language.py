"""Only texts in a labelled language go on. All texts are made up for the test, the encoded and garbled ones too."""

import base64
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from langpulse.llm import language_id

SOUNDS = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ei", "der"], "cc": ["\u00e9", "eau", "qu", "les"]}


def text_of(rng, sounds, n):
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 3))) for _ in range(n))


def test_noise_goes_and_clean_and_short_texts_stay(spark):
    rng = random.Random(3)
    clean = [(i, text_of(rng, SOUNDS[x], rng.choice([5, 20, 150])), x) for i, x in enumerate(rng.choices(sorted(SOUNDS), k=600))]
    noise = [base64.b64encode(rng.randbytes(600)).decode() for _ in range(20)]
    noise += [rng.randbytes(400).hex() for _ in range(20)]
    noise += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=700)) for _ in range(20)]
    rows = clean + [(1000 + i, t, None) for i, t in enumerate([*noise, "12 !?", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert sum(i < 1000 for i in kept) >= 0.99 * len(clean)
    assert not {i for i in kept if i >= 1000}


def test_least_scores_count_every_text(spark):
    """The texts are their own scores here."""
    scores = [i / 5000 for i in range(5000)]
    docs = spark.createDataFrame([(f"{x:.4f}", "aa") for x in scores], "text string, lang string").repartition(4)
    own = lambda text: F.struct(F.lit("aa").alias("lang_pred"), text.cast("double").alias("score"))
    expected = corpus_pipeline.MARGIN * corpus_pipeline.LOW_SHARE * scores[-1]
    found = corpus_pipeline.least_scores(own, docs)
    assert found == {n: pytest.approx(expected) for n in corpus_pipeline.EXCERPTS}


def test_the_network_learns_from_texts_to_their_end(spark):
    """Both languages change their sounds after the part that the first weights come from."""
    rng = random.Random(4)
    late = {"aa": ["zu", "ri", "po"], "bb": ["wen", "hx", "gy"]}
    rows = [(i, text_of(rng, SOUNDS[x], 400)[:language_id.SAMPLE_CHARS] + " " + text_of(rng, late[x], 2500), x)
            for i, x in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    first = language_id.train(*language_id.training_sample(docs))
    new = spark.createDataFrame([(text_of(rng, late[x], 20), x) for x in ["aa", "bb"] * 50], "text string, lang string")

    def right(net):
        found = new.select("lang", language_id.language_of(net)(F.col("text")).alias("found"))
        return found.filter("lang = found.lang_pred").count()

    before, after = right(first), right(language_id.learn_from_all(first, docs))
    assert after >= before + 15, (before, after)
