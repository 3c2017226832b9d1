"""Turn raw documents into a stored token corpus.

Texts in no known language go, then all but one of each group of near
duplicates, then documents that hold benchmark items. The rest is mixed to the
target weights of its sources and stored as token ids. Each stage reads what
the one before it wrote.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.llm.decontaminate import find_benchmark
from langpulse.llm.jaccard_join import similar_documents
from langpulse.llm.language_id import (
    SAMPLE_CHARS,
    UNKNOWN,
    held_out,
    language_of,
    learn_from_all,
    train,
    training_sample,
)
from langpulse.llm.source_mix import label_weights, mix_sources, word_count
from langpulse.llm.token_store import store_and_index
from langpulse.session import materialize, run_dir
from langpulse.sources.tables import read_table

#: Noise that the language network learns, in texts.
NOISE_TEXTS = 300
#: Lengths in characters from which a text needs a higher score, as short texts are harder to tell.
EXCERPTS = (20, 100, 400)
#: A text needs this part of the score that all but this share of labelled texts reach.
MARGIN, LOW_SHARE = 0.8, 0.01


def letter_noise(count: int, seed: int = 11) -> list[str]:
    """Texts of random letters and encoded bytes, which are in no language."""
    rng = random.Random(seed)
    alphabets = [string.ascii_lowercase + " " * 4, string.ascii_letters + string.digits + "+/", "0123456789abcdef"]
    return ["".join(rng.choices(alphabets[k % len(alphabets)], k=SAMPLE_CHARS)) for k in range(count)]


def least_scores(language, docs: DataFrame) -> dict[int, float]:
    """For texts from each of ``EXCERPTS`` characters on, the score that they need.

    It lies below that of nearly all excerpts of this length from the labelled texts of ``docs``, none of which
    the network should have learned. Scores are counted to four digits, so that no task holds them all.
    """
    excerpts = F.array(*[F.struct(F.lit(n).alias("size"), F.substring("text", 1, n).alias("text")) for n in EXCERPTS])
    scored = docs.filter("lang is not null").select(F.explode(excerpts).alias("part")).select(
        "part.size", language(F.col("part.text")).alias("found")).filter(F.col("found.lang_pred") != UNKNOWN)
    counts = scored.groupBy("size", F.round("found.score", 4).alias("score")).count()
    low = counts.groupBy("size").agg(F.percentile("score", F.lit(LOW_SHARE), F.col("count")).alias("low"))
    return {r["size"]: MARGIN * r["low"] for r in low.collect()}


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages.

    The network learns all labelled texts but a third, and letter noise; texts that it takes for noise go. So do
    those whose score is lower than texts of their length have in that third. Without labels, only texts without a
    letter go.
    """
    learned = docs.filter(~held_out())
    texts, languages = training_sample(learned)
    if not texts:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    noise = letter_noise(NOISE_TEXTS)
    first = train(texts + noise, languages + [UNKNOWN] * len(noise))
    language = language_of(learn_from_all(first, learned, noise))
    least = F.lit(0.0)
    for size, score in sorted(least_scores(language, docs.filter(held_out())).items()):
        least = F.when(F.char_length("text") >= size, F.lit(score)).otherwise(least)
    found = docs.withColumn("found_language", language(F.col("text")))
    return found.filter((F.col("found_language.lang_pred") != UNKNOWN) & (F.col("found_language.score") >= least)).select(
        *docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group that shares four fifths of its five-word runs."""
    copies = similar_documents(docs).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.hint("merge").join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table.

    A row is known by its id and a hash of its text, so rows without an id, or
    with one that another text has too, are judged by their own text.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = find_benchmark(docs.select(row.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    found = materialize(found.select("doc_id.*").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; where a source's budget ends in a document, to the nearer side.

    Rows that share a doc_id, or have none, are all taken as often as the one taken most.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    mix = mix_sources(sizes, label_weights(read_table(spark, tables_dir, "labels"))).filter("taken > 0")
    copies = mix.groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("mix_copies"))
    copies = copies.filter("mix_copies > 0")
    repeated = docs.join(copies.withColumnRenamed("doc_id", "mixed_id"), docs["doc_id"].eqNullSafe(F.col("mixed_id"))).withColumn(
        "mix_copies", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
    return repeated.select(*docs.columns)


def stored_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The index of the token table that holds the documents."""
    return store_and_index(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("tokens", stored_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the index of the stored tokens."""
    docs = read_table(spark, tables_dir, "documents")
    root = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
