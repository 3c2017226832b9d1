"""Drop lines that many documents repeat, keeping each in one document.

Only DataFrame functions run here. Lines are exploded and reduced to a 128-bit
hash of their normalised text; a frequent hash is joined back to the documents
that hold it, and only those documents are cut into lines again. Hash rows are
first made distinct per document, which spreads a line found everywhere over
all tasks, and the count by hash is combined before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER)), F.lit(BLANKS))


def key_hash(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """doc_id, text, n_lines, n_dropped: each document without its repeated lines.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` different documents stays only in the largest doc_id
    that holds it. A null or empty text is one empty line and comes back as
    an empty text. Rows that share a doc_id count as one document and lose the
    same lines; rows without a doc_id keep all theirs and count for nobody.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = docs.select("doc_id", F.explode(F.split("text", "\n", -1)).alias("line"))
    long_enough = lines.filter((F.char_length("line") >= min_chars) & F.col("doc_id").isNotNull()).select(
        "doc_id", line_key(F.col("line")).alias("key"))
    held = long_enough.filter(F.char_length("key") >= min_chars).select(
        "doc_id", key_hash(F.col("key")).alias("h")).distinct()
    frequent = held.groupBy("h").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).filter(
        F.col("n") >= min_docs)
    drops = held.join(frequent, "h").filter(F.col("doc_id") != F.col("keeper")).groupBy("doc_id").agg(
        F.collect_list("h").alias("drops"))
    kept = F.filter(F.split("text", "\n", -1), lambda x: ~F.array_contains("drops", key_hash(line_key(x))))
    out = docs.join(drops, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("drops").isNotNull(), kept).alias("kept"))
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return out.select(
        "doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"), n_lines.cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_dropped"))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_lines, n_dropped, kept_sha256 for every document."""
    out = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
