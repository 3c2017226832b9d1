"""Group documents whose sets of word n-grams overlap, by an exact similarity join.

Candidates come from the pigeonhole principle. All possible n-grams are dealt
by hash into segments. Two sets that differ in at most d elements can't differ
in more than d segments, so with more segments than that they agree in one,
and one key per segment finds them. How many segments a range of set sizes
gets follows from its d and from the cost of a key: as few as possible, with
so few elements missing a segment that agreement on nothing stays rare. Of its
segments a set indexes the d + 1 with most elements, since a segment with one
or two agrees wherever a phrase is shared. Both sets rank a segment they agree
in alike, so the set that stops earlier in the ranking still finds one. Small
sets that may differ in one element only are indexed whole, with each of their
one-deletion neighbours.

A phrase that unlike texts share may give them a common key, too. In a large
corpus chains of such keys would lead from nearly every document to every
other, so the sets of a key are first compared by sketches: one parity bit for
all elements of the same hash. Each element in which two sets differ flips one
bit, so sketches never differ in more bits than the sets in elements, and only
pairs that can't be similar are left out.

Documents that the other pairs connect, directly or in a chain, form a block. The
distinct sets of a block are compared exactly, in one task or, for a large block,
in one task per pair of its parts, and each task returns only enough links to
hold its groups together. So no pair is lost, and none is written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langpulse.llm.text_arrays import mix, shingles, slices, words
from langpulse.operators.graph import component_labels
from langpulse.session import materialize
from langpulse.sources.tables import read_table

#: Upper and lower size of a band differ by this factor.
BAND = 1.5
#: Share of sets that may leave so many segments empty that they need keys for empty ones, too.
RARE = 1e-6
#: Most segments for each element that may differ.
MOST_SEGMENTS = 40
#: Elements and documents in a part of a block.
PART_ELEMENTS, PART_DOCS = 400_000, 1500
#: Sets with common keys of which more than this stay in one block, without a look at their sketches.
MOST_SKETCHES = 30_000


@dataclass(frozen=True)
class Band:
    """Pairs whose larger set has at most ``high`` elements, and the larger one more than the last band's ``high``."""

    number: int
    low: int  # smallest size of a partner
    high: int
    differing: int  # most elements in which a set of the given size may differ from a partner
    segments: int  # 0: one-deletion neighbourhoods of the whole set


def most_differing(size: int, high: int, percent: int) -> int:
    """Most elements in which a set of that size differs from a similar one of at most ``high`` elements."""
    return (100 - percent) * (size + min(high, 100 * size // percent)) // (100 + percent)


@cache
def bands_of(size: int, percent: int) -> tuple[Band, ...]:
    """The bands in which a set of that size may have a partner of the given similarity."""
    found, number, over = [], 0, 0
    while True:
        high = max(over + 1, int(over * BAND))
        low = -(-percent * (over + 1) // 100)
        if low > size:
            return tuple(found)
        if size <= high:
            sizes = {low, max(low, percent * high // 100), high}
            found.append(Band(number, low, high, most_differing(size, high, percent), max(
                segments_for(most_differing(high, high, percent), most_differing(s, high, percent), s) for s in sizes)))
        number, over = number + 1, high


def segments_for(most: int, differing: int, size: int) -> int:
    """The fewest segments, over ``most``, of which a set of that size rarely fills no more than ``differing``.

    Sets that may differ in most of their elements have no such number; they
    take MOST_SEGMENTS per differing element and keys for empty segments.
    """
    if most < 2:
        return 1 - most
    n = most + 1
    while differing and n < MOST_SEGMENTS * most and lgamma(n + 1) - lgamma(differing + 1) - lgamma(n - differing + 1) + size * log(differing / n) > log(RARE):
        n += 1
    return n


def set_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """The index keys of a non-empty set of hashes."""
    keys = []
    for band in bands_of(len(values), percent):
        salt = mix(np.uint64([band.number]))
        if band.segments == 0:
            whole = values.sum(dtype=np.uint64)
            keys.append(mix(np.append(whole - values, whole) + salt))
            continue
        segment = (values % np.uint64(band.segments)).astype(np.int64)
        sums = np.zeros(band.segments, np.uint64)
        np.add.at(sums, segment, mix(values))
        held = np.bincount(segment, minlength=band.segments)
        found = mix(sums + mix(np.arange(band.segments, dtype=np.uint64) + salt))
        if np.count_nonzero(held) > band.differing:
            found = found[np.lexsort((found, held))[-1 - band.differing:]]
        keys.append(found)
    return np.concatenate(keys)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, hashed, in ascending order; a shorter text is one n-gram."""
    found = words(texts)
    hashes = found.hashes()
    runs = shingles(hashes, size)
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        else:
            yield shingles(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0]


def find_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """key, doc_id: a row for each key of each document with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys = [set_keys(s, percent) if len(s) else s for s in shingle_sets(part.column("text"), size)]
            ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids, pa.int64())],
                                             ["key", "doc_id"])

    return docs.filter(F.col("doc_id").isNotNull()).mapInArrow(run, "key long, doc_id long")


def sketch(values: np.ndarray) -> bytes:
    """Parity bits of a set of hashes, at least one for each element; their number is a power of two."""
    bits = 1 << max(6, (len(values) - 1).bit_length())
    held = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest (a, b) and the sketch of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = list(shingle_sets(part.column("text"), size))
            a, b = (np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for f in (mix, lambda s: mix(s ^ np.uint64(0x5555555555555555))))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(a), pa.array(b),
                 pa.array([sketch(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "a", "b", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, a long, b long, sketch binary")


def connected_sketches(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set, the number of the first one that it reaches over pairs that may be similar."""
    width = min(map(len, sketches))
    # Longer sketches are folded to the shortest one's length, which keeps the parities right.
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in sketches])
    group, rest = np.full(len(sizes), -1), np.arange(len(sizes))
    while len(rest):
        first, ahead, rest = rest[0], [rest[:1]], rest[1:]
        group[first] = first
        while ahead and len(rest):
            near = ahead.pop()
            some = max(1, 1_000_000 // (len(rest) * bits.shape[1]))
            if len(near) > some:
                ahead.append(near[some:])
                near = near[:some]
            differing = np.bitwise_count(bits[near, None] ^ bits[rest]).sum(axis=2, dtype=np.int64)
            differing = np.maximum(differing, np.abs(sizes[near, None] - sizes[rest]))
            reached = ((100 + percent) * differing <= (100 - percent) * (sizes[near, None] + sizes[rest])).any(axis=0)
            if reached.any():
                group[rest[reached]] = first
                ahead.append(rest[reached])
                rest = rest[~reached]
    return group


def possible_links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """src, dst: digests ``a`` of different sets, linked so that all similar ones are connected."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                a, sizes, sketches = members.values.flatten()
                a = a.to_numpy()
                group = connected_sketches(sizes.to_numpy(), sketches.to_pylist(), percent) if len(a) <= MOST_SKETCHES else np.zeros(len(a), int)
                linked = group != np.arange(len(a))
                yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(a[group[linked]])], ["src", "dst"])

    # Similar sets have many keys in common. Keys whose documents agree in these four make one group.
    ends = [end(c).over(Window.partitionBy("key")) for c in (F.col("doc_id"), F.xxhash64("doc_id")) for end in (F.min, F.max)]
    groups = find_keys(docs, size, percent).select("doc_id", *[e.alias(f"end{i}") for i, e in enumerate(ends)]).filter(
        "end0 != end1").select(F.xxhash64("end0", "end1", "end2", "end3").alias("group"), "doc_id").distinct()
    members = materialize(groups.join(sets.filter("n_shingles > 0").select("doc_id", "a"), "doc_id").select("group", "a").distinct(),
                          "similar-candidates")
    several = members.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1").select("group")
    sketches = sets.filter("n_shingles > 0").groupBy("a").agg(F.first(F.struct("a", "n_shingles", "sketch")).alias("member"))
    return members.join(several, "group").join(sketches, "a").groupBy("group").agg(
        F.collect_list("member").alias("members")).select("members").mapInArrow(run, "src long, dst long").distinct()


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first one that it reaches over links."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    # Elements of one set only add nothing to an intersection.
    shared = count[element] > 1
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    width = max(1, 4_000_000 // n)
    for first in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        part = slice(*np.searchsorted(element, [first, first + width]))
        held = np.zeros((n, min(width, int(element[-1]) + 1 - first)), np.float32)
        held[owner[part], element[part] - first] = 1
        for i in range(0, n, 256):
            common[i:i + 256] += held[i:i + 256] @ held.T
    linked = np.empty((n, n), bool)
    for i in range(0, n, 256):  # the sizes of all unions at once would need much more memory than this result
        linked[i:i + 256] = 100 * common[i:i + 256] >= percent * (sizes[i:i + 256, None] + sizes - common[i:i + 256])
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            reached = np.array([i])
            while len(reached):
                group[reached] = i
                reached = np.flatnonzero(linked[reached].any(axis=0) & (group < 0))
    return group


def compare_blocks(reps: DataFrame, size: int, percent: int) -> DataFrame:
    """src, dst: links that connect the similar documents of each part of ``reps`` (part, doc_id, text)."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = [s for part in slices(table.select(["text"]).to_batches()) for s in shingle_sets(part.column("text"), size)]
        group = similar_groups([sets[i] for i in order], percent)
        ids = ids[order]
        linked = ids != ids[group]
        return pa.table({"src": pa.array(ids[linked], pa.int64()), "dst": pa.array(ids[group][linked], pa.int64())})

    return reps.groupBy("block", "i", "j").applyInArrow(run, "src long, dst long")


def endpoints(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of ``size`` words, A-Z
    lower-cased; a text with fewer words is one run, and a null or empty one
    has an empty set and no links. Two documents link if their intersection is
    at least ``percent`` % of their union. ``component_id`` is the smallest
    doc_id that a document reaches over links, itself included. Rows that share
    a doc_id count as one document with all their links; rows without one have
    no component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = materialize(describe_sets(docs, size), "similar-sets")
    chains = materialize(possible_links(docs, sets, size, percent), "similar-chains")
    blocks = component_labels(materialize(endpoints(chains), "similar-members"), chains)

    filled = sets.filter("n_shingles > 0 and doc_id is not null").select("doc_id", "n_shingles", "a", "b")
    copies = materialize(filled.groupBy("a", "b").agg(
        F.min("doc_id").alias("rep"), F.max("doc_id").alias("last"), F.max("n_shingles").alias("n")), "similar-distinct")
    members = materialize(copies.join(blocks.toDF("a", "component"), "a").select("component", "rep", "n"), "similar-blocks")
    parts = F.ceil(F.greatest(F.sum("n") / PART_ELEMENTS, F.count("*") / PART_DOCS)).cast("int")
    wide = members.groupBy("component").agg(parts.alias("parts"))
    own = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    placed = members.join(wide, "component").select(
        F.col("component").alias("block"), F.col("rep").alias("doc_id"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).distinct()
    placed = placed.select("block", "doc_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    # Texts are shuffled at every size; broadcasting the ids would only do for small corpora.
    links = compare_blocks(docs.hint("merge").join(placed, "doc_id"), size, percent)

    same = filled.join(copies.filter("last != rep"), ["a", "b"]).filter("doc_id != rep").select(
        F.col("doc_id").alias("src"), F.col("rep").alias("dst"))
    links = materialize(links.unionByName(same), "similar-links")
    groups = component_labels(materialize(endpoints(links), "similar-linked"), links)
    return sets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
