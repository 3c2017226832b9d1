"""Find benchmark items in documents, also with words changed, added or left out.

Edit distance counts words (runs of ASCII letters, digits and non-ASCII
characters) without regard to case. It is approximated by Hamming distance: a random
walk copies a window's words into a longer string and, depending on the word
and the step, moves on or repeats it, so that two windows fall into step again
soon after an edit (the CGK embedding). Samples of its positions are the keys
of a locality-sensitive hash table over the items; windows that meet an item
there are compared with it exactly.

Two walks drift apart with every edit, so the windows of a long item would
have less and less in common. Long items are therefore cut into pieces of 20
to 40 words. At least one piece has no more than its share of the edits, and
a window that meets it says where the whole item must be. Windows start at any
word. A window that holds a piece with its share of edits keeps a known number of
three-word runs, so windows with fewer runs that occur in any item are left
out beforehand. Texts that are shorter than an item's only piece are compared
whole with the items that share such runs.

Items of a few words occur in other sentences by chance. They are found where
they are a whole line or a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.llm.text_arrays import Pieces, mix, shingles, slices, words
from langpulse.sources.tables import read_table

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Items with fewer words count only as a whole line or a whole text.
MIN_WORDS = 8
#: Items with more words are searched by equal pieces of up to this many.
PIECE_WORDS = 40
#: Changed words allowed, as a share of the item's words.
MAX_CHANGED = 0.2
#: Independent walks, keys taken from each, and positions in a key. With a
#: third of the embedding differing, a window misses all keys once in 10^8.
WALKS, KEYS, POSITIONS = 4, 8, 2
#: Items sent to the tasks at once, as characters of text. More items take more passes.
BLOCK_CHARS = 50_000_000
#: Words of text that are compared with items at once.
COMPARED_WORDS = 2_000_000


def allowed_edits(lengths: np.ndarray) -> np.ndarray:
    """Edits allowed for items of these lengths; some three-word run always stays whole."""
    return np.maximum(0, np.minimum((MAX_CHANGED * lengths).astype(np.int64), lengths // 3 - 1))


def allowed(length: int) -> int:
    return int(allowed_edits(np.array(length)))


def embed(hashes: np.ndarray, starts: np.ndarray, length: int, walk: int) -> np.ndarray:
    """3 x length words for each window: the random walk over its words, zero after their end."""
    out = np.zeros((3 * length, len(starts)), np.uint64)
    at = np.zeros(len(starts), np.int64)
    for step in range(3 * length):
        word = np.where(at < length, hashes[np.minimum(starts + at, len(hashes) - 1)], np.uint64(0))
        out[step] = word
        at += (mix(word + np.uint64(1 + step + 100_003 * walk)) & np.uint64(1)).astype(np.int64)
    return out


def sampled_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The hash-table keys of each window, WALKS * KEYS rows."""
    rows = []
    for walk in range(WALKS):
        walked = embed(hashes, starts, length, walk)
        places = np.random.default_rng(1000 * length + walk).integers(0, 2 * length, (KEYS, POSITIONS))
        for k, chosen in enumerate(places):
            key = np.full(len(starts), 1 + k + KEYS * walk, np.uint64)
            for p in chosen:
                key = mix(key + walked[p])
            rows.append(key)
    return np.stack(rows)


def edit_distance(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest word edits between each row of ``items`` and any stretch of the same row of ``texts``, and its end."""
    steps = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(items), len(steps)), np.int64)
    for i in range(items.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (items[:, i:i + 1] != texts))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row.min(axis=1), row.argmin(axis=1)


def whole_keys(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each stretch of fewer than ``MIN_WORDS`` words."""
    keys = sizes.astype(np.uint64)
    for j in range(MIN_WORDS - 1):
        own = np.flatnonzero(sizes > j)
        keys[own] = mix(keys[own] + hashes[starts[own] + j])
    return keys


def equal_entries(keys: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a probe and an equal entry of the ascending ``keys``, as two arrays of their numbers."""
    low = np.searchsorted(keys, probes)
    counts = np.searchsorted(keys, probes, "right") - low
    entry = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
    return np.repeat(np.arange(len(probes)), counts), entry


def nearest(items: np.ndarray, item_starts: np.ndarray, length: int, hashes: np.ndarray, first: np.ndarray,
            places: np.ndarray) -> np.ndarray:
    """(text, item, edits, first word) for each place (text, item, word near the first) where an item is found.

    All items have ``length`` words. Places closer to each other than the allowed edits are compared at once.
    """
    slack = allowed(length)
    blocks = np.unique(np.stack([*places[:, :2].T, places[:, 2] // (slack + 1)], axis=1), axis=0)
    # An item with words added or left out reaches over the ends of its block.
    width = length + 3 * slack
    found = [np.zeros((0, 4), np.int64)]
    for part in np.array_split(blocks, -(-len(blocks) * width // COMPARED_WORDS) or 1):
        text, item, block = part.T
        begin = first[text] + block * (slack + 1) - slack
        place = begin[:, None] + np.arange(width)
        inside = (place >= first[text][:, None]) & (place < first[text + 1][:, None])
        edits, end = edit_distance(items[item_starts[item][:, None] + np.arange(length)],
                                   np.where(inside, hashes[np.clip(place, 0, len(hashes) - 1)], np.uint64(0)))
        start = np.maximum(np.minimum(begin + end, first[text + 1]) - length - first[text], 0)
        found.append(np.stack([text, item, edits, start], axis=1)[edits <= slack])
    return np.concatenate(found)


@dataclass
class SizeClass:
    """All pieces of one length: item and place in it, and their keys and three-word runs in ascending order."""

    length: int
    item: np.ndarray
    offset: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    runs: np.ndarray
    run_owners: np.ndarray


class BenchmarkIndex:
    """The items' words, and their pieces grouped by length."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        found = words(pa.array(texts, pa.string()), lower=False, word_bytes=WORD_BYTES)
        self.item_ids, self.hashes, self.first = np.array(item_ids), found.hashes(), found.first
        self.lengths = np.diff(found.first)
        short = np.flatnonzero((self.lengths > 0) & (self.lengths < MIN_WORDS))
        keys = whole_keys(self.hashes, self.first[short], self.lengths[short])
        order = np.argsort(keys)
        self.short_keys, self.short_items = keys[order], short[order]

        long = np.flatnonzero(self.lengths >= MIN_WORDS)
        count = -(-self.lengths[long] // PIECE_WORDS)
        item, size = np.repeat(long, count), np.repeat(self.lengths[long] // np.maximum(count, 1), count)
        offset = (np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)) * size
        runs, masks = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        self.classes: list[SizeClass] = []
        for number, length in enumerate(np.unique(size).tolist()):
            own = np.flatnonzero(size == length)
            pieces = self.hashes[(self.first[item[own]] + offset[own])[:, None] + np.arange(length)]
            keys = sampled_keys(pieces.ravel(), np.arange(len(own)) * length, length)
            order = np.argsort(keys, axis=None)
            held = np.concatenate([shingles(piece, 3) for piece in pieces])
            by_run = np.argsort(held, kind="stable")
            self.classes.append(SizeClass(length, item[own], offset[own], keys.ravel()[order],
                                          np.tile(np.arange(len(own)), len(keys))[order], held[by_run],
                                          np.repeat(np.arange(len(own)), length - 2)[by_run]))
            runs.append(np.unique(held))
            masks.append(np.full(len(runs[-1]), 1 << number, np.int64))
        self.runs, group = np.unique(np.concatenate(runs), return_inverse=True)
        self.masks = np.zeros(len(self.runs), np.int64)
        np.bitwise_or.at(self.masks, group, np.concatenate(masks))
        self.hint = np.zeros(1 << 22, bool)
        self.hint[self.runs & np.uint64((1 << 22) - 1)] = True

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(text number, item id, first word, words, edits): the closest stretch to each item in each text."""
        found = words(texts, lower=False, word_bytes=WORD_BYTES)
        hashes, first = found.hashes(), found.first
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, edits, start, length in (*self._whole_lines(found, hashes), *self._near(hashes, first)):
            value = edits, start - int(first[text]), length
            best[text, item] = min(best.get((text, item), value), value)
        return [(text, int(self.item_ids[item]), start, length, edits)
                for (text, item), (edits, start, length) in sorted(best.items())]

    def _whole_lines(self, found: Pieces, hashes: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Short items that are all the words of a line or of a text."""
        if not len(self.short_keys) or not len(hashes):
            return
        line = np.searchsorted(np.flatnonzero(found.data == 10), found.starts)
        begins = np.union1d(np.flatnonzero(np.diff(line)) + 1, found.first[:-1][np.diff(found.first) > 0])
        texts = found.first[:-1]
        starts = np.concatenate([begins, texts])
        sizes = np.concatenate([np.diff(np.append(begins, len(hashes))), np.diff(found.first)])
        few = (sizes > 0) & (sizes < MIN_WORDS)
        starts, sizes = starts[few], sizes[few]
        place, entry = equal_entries(self.short_keys, whole_keys(hashes, starts, sizes))
        text = np.searchsorted(found.first, starts[place], "right") - 1
        yield from zip(text.tolist(), self.short_items[entry].tolist(), [0] * len(place), starts[place].tolist(),
                       sizes[place].tolist(), strict=True)

    def _near(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Longer items, by all windows and short texts that may hold one of their pieces."""
        runs = shingles(hashes, 3)
        hits = np.flatnonzero(self.hint[runs & np.uint64((1 << 22) - 1)])
        at = np.minimum(np.searchsorted(self.runs, runs[hits]), max(len(self.runs) - 1, 0))
        hits, at = (x[self.runs[at] == runs[hits]] for x in (hits, at)) if len(self.runs) else (hits[:0], at[:0])
        mask = self.masks[at]
        places = [np.zeros((0, 3), np.int64)]
        for number, size in enumerate(self.classes):
            own = hits[mask >> number & 1 == 1]
            if not len(own):
                continue
            starts = self._windows(own, size.length, first)
            for part in np.array_split(starts, -(-len(starts) // 50_000) or 1):
                places.append(self._meetings(size, hashes, part, first))
            places.append(self._short_texts(size, runs, own, first))
        yield from self._compared(np.concatenate(places), hashes, first)

    @staticmethod
    def _windows(hits: np.ndarray, length: int, first: np.ndarray) -> np.ndarray:
        """Starts of windows inside one text with as many known runs as the allowed edits must leave."""
        starts = np.unique((hits[:, None] - np.arange(length - 2)).ravel())
        starts = starts[starts >= 0]
        text = np.searchsorted(first, starts, "right") - 1
        starts = starts[starts + length <= first[text + 1]]
        known = np.searchsorted(hits, starts + length - 2) - np.searchsorted(hits, starts)
        return starts[known >= max(1, length - 2 - 4 * allowed(length))]

    def _meetings(self, size: SizeClass, hashes: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """(text, item, first word) where a window shares a key with a piece and holds it with its share of edits."""
        if not len(starts):
            return np.zeros((0, 3), np.int64)
        window, entry = equal_entries(size.keys, sampled_keys(hashes, starts, size.length).ravel())
        start, piece = starts[window % len(starts)], size.owners[entry]
        text = np.searchsorted(first, start, "right") - 1
        words_at = self.first[size.item] + size.offset
        found = nearest(self.hashes, words_at, size.length, hashes, first, np.stack([text, piece, start - first[text]], axis=1))
        text, piece, _, start = found.T
        return np.stack([text, size.item[piece], start - size.offset[piece]], axis=1)

    def _short_texts(self, size: SizeClass, runs: np.ndarray, hits: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Texts shorter than an item's only piece by no more than the allowed edits, with enough common runs."""
        text = np.searchsorted(first, hits, "right") - 1
        n_words = first[text + 1] - first[text]
        # A run that reaches into the next text is none of this one.
        short = (n_words < size.length) & (n_words >= size.length - allowed(size.length)) & (hits + 3 <= first[text + 1])
        hits, text = hits[short], text[short]
        hit, entry = equal_entries(size.runs, runs[hits])
        item = size.item[size.run_owners[entry]]
        pairs, shared = np.unique(np.stack([text[hit], item], axis=1), axis=0, return_counts=True)
        text, item = pairs[(shared >= max(1, size.length - 2 - 4 * allowed(size.length)))
                           & (self.lengths[pairs[:, 1]] == size.length)].T
        return np.stack([text, item, np.zeros(len(text), np.int64)], axis=1)

    def _compared(self, places: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Text, item, edits, first word and words for each place where the item is found."""
        lengths = self.lengths[places[:, 1]]
        for length in np.unique(lengths).tolist():
            found = nearest(self.hashes, self.first, length, hashes, first, places[lengths == length])
            for text, item, edits, start in found.tolist():
                yield text, item, edits, int(first[text]) + start, min(length, int(first[text + 1] - first[text]))


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, n_words, edits: one row for each item found in a row of ``docs`` (doc_id, text).

    ``benchmark`` has item_id and text. An item is found if at most a fifth
    of its words are changed, added or left out; one of fewer than 8 words only
    if all words of a line or of the text are equal to it. The item-sized
    window that ends with the nearest stretch is reported, the first of equals, or
    the whole text if that is shorter. Null and empty texts, and texts without
    a word, hold nothing and are found nowhere; an empty table on either side
    gives no rows. Repeated documents give repeated rows. Items go to the tasks
    in blocks of bounded size.
    """
    benchmark = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        "item_id", F.lower("text").alias("text"))
    chars = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "item_id", "first_word", "n_words", "edits"]
    out = None
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        rows.sort()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, limit=4_000_000):
                found = index.value.search(part.column("text"))
                text, *rest = zip(*found, strict=True) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text, pa.int64())), *(pa.array(c, pa.int64()) for c in rest)],
                    names)

        hits = docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(
            search, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))
        out = hits if out is None else out.unionByName(hits)
    return out


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
