"""Token ids of a corpus in directly addressable blocks.

Each block is one row of a Parquet table: the documents it holds, and their
ids as directly addressable codes. An id is cut into 8-bit chunks; level 0
holds the lowest chunk of every id, level 1 the next chunk of those ids that
need one, and so on. A bitmap per level marks the ids that go on, and a rank
directory counts the marks before every 512th, so any id is found by a few
look-ups without decoding what stands before it.

Documents are stored in ascending doc_id order. Spark's committer makes the
table appear only when complete, and a lost task is simply written again.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from langpulse.llm.text_arrays import give_back_memory, slices, text_buffers
from langpulse.session import run_dir
from langpulse.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Ids in a block, beyond which a new one starts; a longer document has a block of its own.
BLOCK_IDS = 1 << 16
RANK_STEP = 512
#: Words whose ids a worker remembers at a time.
CACHE_WORDS = 200_000


def pack(ids: np.ndarray) -> bytes:
    """Encode ids (unsigned 32-bit): count, then chunks, bitmap and rank directory of each level."""
    out = [struct.pack("<Q", len(ids))]
    rest = ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(more)[RANK_STEP - 1::RANK_STEP]]).astype("<u4")
        out += [rest.astype(np.uint8).tobytes(), marks.tobytes(), ranks.tobytes()]
        rest = rest[more] >> np.uint32(8)
    return b"".join(out)


class Codes:
    """Read access to one packed block."""

    def __init__(self, packed: bytes):
        (n,), at = struct.unpack_from("<Q", packed), 8
        self.size, self.levels = n, []
        while n:
            chunks = np.frombuffer(packed, np.uint8, n, at)
            marks = np.frombuffer(packed, np.uint8, -(-n // 8), at + n)
            ranks = np.frombuffer(packed, "<u4", n // RANK_STEP + 1, at + n + len(marks))
            self.levels.append((chunks, marks, ranks))
            at += n + len(marks) + ranks.nbytes
            n = int(np.unpackbits(marks, bitorder="little").sum())

    def __getitem__(self, i: int) -> int:
        """The i-th id, without decoding any other."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = shift = 0
        for chunks, marks, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not marks[i >> 3] >> (i & 7) & 1:
                break
            first = i // RANK_STEP * RANK_STEP
            bits = np.unpackbits(marks[first >> 3:(i >> 3) + 1], bitorder="little")[:i - first]
            i = int(ranks[i // RANK_STEP]) + int(bits.sum())
            shift += 8
        return value

    def all(self) -> np.ndarray:
        """Every id, as unsigned 32-bit integers."""
        out = np.zeros(self.size, np.uint32)
        where = np.arange(self.size)
        for level, (chunks, marks, _) in enumerate(self.levels):
            out[where] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            where = where[np.unpackbits(marks, count=len(chunks), bitorder="little").astype(bool)]
        return out


class CorpusEncoder:
    """Encodes texts word by word, each distinct word once.

    A byte-level BPE tokenizer always starts a new piece at some places, such
    as a single space between two visible characters, so a text may be cut
    there and its parts encoded apart. Arrow finds the distinct parts of a batch; their ids are
    remembered for the next batches of the same worker.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def _forget_beyond(self, size: int) -> None:
        """Keep the words met first, among which are the frequent ones."""
        while len(self.known) > size:
            self.known.popitem()
        self.ends = self.ends[:len(self.known) + 1]
        self.ids = self.ids[:self.ends[-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        data, at = text_buffers(texts)
        begins_here = np.zeros(len(data) + 1, bool)
        begins_here[at] = True
        begins_here[part_starts(data)] = True
        starts = np.flatnonzero(begins_here[:-1])
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        parts = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False)
        number = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(number < 0)
        number[new] = len(self.known) + np.arange(len(new))
        self._learn(distinct[new].tolist())
        number = number[parts.indices.to_numpy()]
        begins = self.ends[number]
        lengths = self.ends[number + 1] - begins
        done = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(begins - done[:-1], lengths)]
        self._forget_beyond(CACHE_WORDS)
        return ids, np.diff(done[np.searchsorted(starts, at)])


def part_starts(data: np.ndarray) -> np.ndarray:
    """Positions at which the tokenizer starts a new piece, whatever surrounds them.

    Single spaces and newlines between visible characters (ASCII, or two-byte
    letters), what follows such a newline, and points and commas after a letter.
    """
    if len(data) < 3:
        return np.zeros(0, np.int64)
    visible = (data > 32) & (data < 127)
    lead = (data >= 0xC3) & (data <= 0xDF)
    ends = visible.copy()  # a visible character ends here
    ends[1:] |= lead[:-1]
    blank = np.flatnonzero(ends[:-2] & ((data[1:-1] == 32) | (data[1:-1] == 10)) & (visible[2:] | lead[2:])) + 1
    letter = (data | 32) - np.uint8(97) < 26
    stop = np.flatnonzero(letter[:-1] & ((data[1:] == 44) | (data[1:] == 46))) + 1
    return np.concatenate([blank, blank[data[blank] == 10] + 1, stop])


@cache
def worker_encoder(definition: str) -> CorpusEncoder:
    """This worker's encoder, kept with its known words for all its tasks."""
    return CorpusEncoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the blocks as a new table at ``path``.

    ``tokenizer`` is the path of a byte-level BPE definition for the tokenizers
    library, read here and sent to the tasks (a few MB). A null text counts as
    empty and has only the end id. Rows with the same doc_id follow each other
    in text order; rows without one come first.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        shard, block = TaskContext.get().partitionId(), 0
        held_docs, held_ids, held_sizes, held, before = [], [], [], 0, 0

        def row():
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int64()),
                "doc_ids": pa.array([held_docs], pa.list_(pa.int64())),
                "sizes": pa.array([held_sizes], pa.list_(pa.int64())), "n_ids": pa.array([held], pa.int64()),
                "before": pa.array([before], pa.int64()),
                "codes": pa.array([pack(np.concatenate(held_ids))], pa.binary())})

        for part in slices(batches):
            ids, sizes = encoder.encode(part.column("text"))
            ends = np.cumsum(sizes)
            for doc_id, begin, end in zip(part.column("doc_id").to_pylist(), ends - sizes, ends, strict=True):
                size = int(end - begin) + 1
                if held and held + size > BLOCK_IDS:
                    yield row()
                    block, before = block + 1, before + held
                    held_docs, held_ids, held_sizes, held = [], [], [], 0
                held_docs.append(doc_id)
                held_ids += [ids[begin:end], np.array([end_id], np.uint32)]
                held_sizes.append(size)
                held += size
        if held:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    ordered.mapInArrow(encode, "shard int, block long, doc_ids array<long>, sizes array<long>, n_ids long, before long, codes binary"
                       ).write.option("compression", "zstd").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``start``: the number of ids in all blocks before.

    A block knows the ids before it in its shard. Only the shards' totals are
    summed up and sent to all tasks: one row for each task that wrote the table.
    """
    blocks = spark.read.parquet(path)
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("before"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every stored document, from its decoded ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, sizes = batch.column("start")[i].as_py(), batch.column("sizes")[i].as_py()
                ids = Codes(batch.column("codes")[i].as_py()).all().astype("<u4")
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(start + ends - sizes, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])
        give_back_memory()

    return read_blocks(spark, path).select("doc_ids", "sizes", "start", "codes").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_and_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' ids to a new table in the shared folder and return its index.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_index(docs.sparkSession, path)


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the stored blocks."""
    return store_and_index(read_table(spark, tables_dir, "documents"))
