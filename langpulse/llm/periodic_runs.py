"""Find stretches of text that repeat themselves, and keep one copy of what they repeat.

Generated or badly extracted pages often go round in circles: a word, phrase
or paragraph said over and over. Such a run of words has a smallest period q
and at least four periods. Runs are found with a dictionary of basic factors:
every stretch of L = 1, 2, 4, ... words gets a name, made of the names of its
halves. Where a name comes back at equal distances between L and 2 L, the
distance is proposed as a period, and the proposal is extended as far as words
a period apart agree. This finds every run: of the L-word stretches in a period
of less than 2 L words, at least one occurs once per period. A stretch that its text
holds fewer than three times is in no run and takes no part in longer names, so
the work follows the repetitions and not the text.

Words are compared by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.llm.text_arrays import Pieces, slices, words

MIN_WORDS, MIN_PERIODS = 6, 4


def proposals(names: np.ndarray, text_of: np.ndarray, text_end: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each factor length: the length, and positions and distances at which a factor comes back twice in step."""
    at, length = np.arange(len(names)), 1
    while len(at):
        names = np.unique(names, return_inverse=True)[1]
        order = np.argsort(names, kind="stable")
        place = at[order]
        gap = np.diff(place)
        again = (np.diff(names[order]) == 0) & (np.diff(text_of[place]) == 0)
        thrice = np.flatnonzero(again[:-1] & again[1:])
        stepped = thrice[(gap[thrice] == gap[thrice + 1]) & (gap[thrice] >= length) & (gap[thrice] < 2 * length)]
        yield length, place[stepped], gap[stepped]

        going_on = np.zeros(len(at), bool)
        for i in range(3):
            going_on[order[thrice + i]] = True
        at, names = at[going_on], names[going_on]
        half = np.minimum(np.searchsorted(at, at + length), len(at) - 1)
        whole = (at[half] == at + length) & (at + 2 * length <= text_end[at])
        names = (names * (names.max(initial=0) + 1) + names[half])[whole]
        at, length = at[whole], 2 * length


def matching(values: np.ndarray, other: np.ndarray) -> int:
    """How many values agree from the start on."""
    done, step = 0, 64
    while done < len(values):
        differ = values[done:done + step] != other[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(values)


def find_runs(found: Pieces) -> np.ndarray:
    """Rows (text, start, length, period) of every run, in this order; starts count all words of the slice."""
    hashes, text_of = found.hashes(), found.owners()
    text_end = found.first[1:][text_of] if len(text_of) else text_of
    runs = []
    for length, starts, periods in proposals(hashes, text_of, text_end):
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        i = 0
        while i < len(starts):
            start, q = int(starts[i]), int(periods[i])
            text = int(text_of[start])
            low, high = int(found.first[text]), int(found.first[text + 1])
            end = start + q + matching(hashes[start:high - q], hashes[start + q:high])
            start -= matching(hashes[low:start][::-1], hashes[low + q:start + q][::-1])
            if end - start >= max(MIN_WORDS, MIN_PERIODS * q):
                runs.append((text, start, end - start, q))
            # What comes back within these words is this run again.
            same = np.searchsorted(periods, q, "right")
            i += int(np.searchsorted(starts[i:same], end - q - length, "right"))
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def join_words(found: Pieces, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    owner = found.owners()[kept]
    starts, ends = found.starts[kept], found.ends[kept]
    more = np.append(owner[1:] == owner[:-1], np.zeros(min(1, len(owner)), bool))
    data, inside = np.append(found.data, np.uint8(0)), np.zeros(len(found.data) + 2, np.int8)
    data[ends[more]] = 32
    inside[starts] += 1
    np.subtract.at(inside, ends + more, 1)
    sizes = np.bincount(owner, ends - starts + more, minlength=len(found.first) - 1).astype(np.int64)
    text = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(text))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words) and the collapsed text of every row (doc_id, text).

    A run is a stretch of at least six words and four of its smallest periods
    that can't be extended. The collapsed text leaves out every word that some
    run contains after its first period, and joins the others by single spaces.
    Words are runs of characters other than ASCII white space, as written. A
    null or empty text has no runs and an empty collapsed text. Each row is
    judged alone, so repeated rows and ids give equal rows, and an empty table
    an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = words(part.column("text"), lower=False)
            text, start, length, period = find_runs(found).T
            change = np.zeros(len(found.starts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            collapsed = join_words(found, np.cumsum(change[:-1]) == 0)
            each = pa.StructArray.from_arrays(
                [pa.array(start - found.first[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            at = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(at), each), collapsed.cast(pa.string())],
                ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r["length"].alias("length"), r.alias("run"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    out = periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), best["run"].alias("run"),
                                     F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                                     F.sha2("text", 256).alias("collapsed_sha256"))
    return out.select("doc_id", "n_runs", "run.*", F.expr("1000 * run.length div run.period").alias("exponent_milli"),
                      "runs_sha256", "collapsed_sha256")
