"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Running text passes, with its headings and lists; menus, lines without a
sentence, shouting, symbol soup and boilerplate fail. A document is kept if enough of its text is left,
and if it isn't too short or mostly repeats itself. All counts are array
operations over the words and lines of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from langpulse.llm.text_arrays import Pieces, mix, shingles, slices, text_buffers, words
from langpulse.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SHOUTS = np.isin(np.arange(256), list(b"!?"))
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|licensed under|cookie policy|privacy policy|terms of (?:use|service)|click here"
    r"|sign (?:in|up)|log ?in|subscribe|read more|skip to content|back to top|share (?:this|on)|lorem ipsum"
    r"|(?:enable|requires?|activate) javascript(?: to \w+ this \w+)?|copyright(?: \(c\)| ©)?(?: [12][0-9]{3})?)\b"
)
#: Ends of lines: of a sentence or a part of one, and of the words before a list.
ENDED = r"[.!?…。！？।؟۔,;:{}][\"'»”’)\]*_]*\s*$"
OPENS_LIST = r"[:：]\s*$"
LIST_ITEM = r"^\s*(?:[-*+•–]|\d{1,3}[.)])\s"
#: A sentence that ends within a line.
SENTENCE = r"[.!?…。！？।؟۔][\"'»”’)\]]*\s+\S"
#: This many lines in a row of up to so many words and characters, none ended like a sentence, are a menu.
MENU_LINES, MENU_WORDS, MENU_CHARS = 3, 4, 40
#: A longer line without a sentence end is a heading if it has up to this many words and a sentence follows.
HEADING_WORDS = 15
#: With more characters a word, a line is in a script without spaces, which may have no full stops.
SPACED_CHARS = 15
#: A line fails with more symbols or shouting marks than these shares of its words.
MAX_SYMBOLS, MAX_SHOUTS = 0.25, 0.5
#: Boilerplate phrases make up at least this share of a bad line's words; other lines are prose that mentions them.
BOILERPLATE_SHARE = 1 / 3
#: A document that loses more than this share of its words is rejected.
MAX_LOST = 0.5
MIN_WORDS, MAX_REPEATED = 50, 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, kept boolean, n_lost_words bigint, text string"


def lines(column: pa.Array) -> Pieces:
    """The pieces between newlines; every text has at least one."""
    data, at = text_buffers(column)
    cuts = np.flatnonzero(data == 10)
    starts, ends = np.concatenate([at[:-1], cuts + 1]), np.concatenate([cuts, at[1:]])
    starts.sort()
    ends.sort()
    out = Pieces(data, starts, ends, at)
    # Empty texts share offsets with their neighbours, so owners come from counting newlines.
    out.first = np.searchsorted(cuts, at) + np.arange(len(at))
    return out


def repeats(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, how many earlier ones of the same owner equal it, and its group's size, as two rows."""
    key = mix(values + mix(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(key)))
    out = np.empty((2, len(key)), np.int64)
    out[:, order] = np.arange(len(key)) - np.repeat(begins, sizes), np.repeat(sizes, sizes)
    return out


def loose_lines(cells: pa.Array, owner: np.ndarray, n_words: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    """Lines of menus, and longer lines that are no part of a sentence; not headings, nor lists within prose."""
    out = np.zeros(len(cells), bool)
    at = np.flatnonzero(n_words)
    if not len(at):
        return out
    ended, opens, item, sentence = (pc.match_substring_regex(cells, p).to_numpy(zero_copy_only=False)[at]
                                    for p in (ENDED, OPENS_LIST, LIST_ITEM, SENTENCE))
    owner, n_words, n_chars, place = owner[at], n_words[at], n_chars[at], np.arange(len(at))
    same = owner[1:] == owner[:-1]
    prose = (ended | sentence) & (n_words > MENU_WORDS)
    before = np.cumsum(prose) - prose
    listed = item & (before > before[np.searchsorted(owner, owner)])

    short = ~ended & (n_words <= MENU_WORDS) & (n_chars <= MENU_CHARS)
    run = np.concatenate([[0], np.cumsum(~same | (short[1:] != short[:-1]))])
    first = np.searchsorted(run, run)
    introduced = (first > 0) & opens[first - 1] & (owner[first - 1] == owner)
    menu = short & (np.bincount(run)[run] >= MENU_LINES) & ~introduced

    # Sentences may go on in the next lines, up to an empty one.
    block = np.concatenate([[0], np.cumsum(~same | (np.diff(at) > 1))])
    last_end = np.full(block[-1] + 1, -1)
    np.maximum.at(last_end, block, np.where(ended, place, -1))
    heading = np.append(same & prose[1:], False) & (n_words <= HEADING_WORDS)
    cut = (last_end[block] < place) & (n_words > MENU_WORDS) & (n_chars <= SPACED_CHARS * n_words) & ~sentence & ~heading
    cut &= ~np.concatenate([[False], same & opens[:-1]])
    out[at] = (menu | cut) & ~listed
    return out


def boilerplate_lines(cells: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Lines that hold boilerplate phrases and little else."""
    out = pc.match_substring_regex(cells, BOILERPLATE).to_numpy(zero_copy_only=False).copy()
    at = np.flatnonzero(out)
    rest = pc.replace_substring_regex(cells.take(pa.array(at)), BOILERPLATE, " ")
    left = pc.count_substring_regex(rest, r"[^\x20\x09-\x0D]*\w[^\x20\x09-\x0D]*").to_numpy(zero_copy_only=False)
    out[at] = n_words[at] - left >= BOILERPLATE_SHARE * n_words[at]
    return out


def judge(column: pa.Array) -> dict[str, pa.Array]:
    """The result columns for one slice of texts."""
    n = len(column)
    w, ln = words(column, lower=False), lines(column)
    data = w.data
    totals = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    per_text = lambda owner, flags: np.bincount(owner, flags, minlength=n).astype(np.int64)
    owner = w.owners()
    chars, symbols, shouts = totals((data & 0xC0) != 0x80), totals(SYMBOLS[data]), totals(SHOUTS[data])
    n_words = np.diff(w.first)
    _, at = text_buffers(column)

    windows = shingles(w.hashes(), 3)
    inside = owner[:len(windows)] == owner[2:] if len(windows) else np.zeros(0, bool)
    where = np.flatnonzero(inside)
    again = where[repeats(owner[where], windows[where])[1] > 1]
    covered = np.zeros(len(owner), bool)
    for j in range(3):
        covered[again + j] = True

    line_owner = ln.owners()
    line_words = np.searchsorted(w.starts, ln.ends) - np.searchsorted(w.starts, ln.starts)
    filled = np.flatnonzero(line_words)
    duplicate = repeats(line_owner[filled], ln.hashes()[filled])[0] > 0

    cells = pa.LargeStringArray.from_buffers(
        len(ln.ends), pa.py_buffer(np.append(ln.starts, len(data))), pa.py_buffer(data))
    boilerplate = boilerplate_lines(cells, line_words)
    of_line = lambda counted: counted[ln.ends] - counted[ln.starts]
    failed = (of_line(symbols) > MAX_SYMBOLS * line_words) | (of_line(shouts) > MAX_SHOUTS * np.maximum(line_words, 2))
    failed |= boilerplate
    failed |= loose_lines(cells, line_owner, line_words, of_line(chars))
    failed &= line_words > 0
    lost = per_text(line_owner, line_words * failed)

    repeated = per_text(owner, covered)
    base = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)
    cleaned = []
    for i, text in enumerate(column.to_pylist()):
        bad = failed[ln.first[i]:ln.first[i + 1]]
        cleaned.append("\n".join(x for x, b in zip(text.split("\n"), bad, strict=True) if not b) if bad.any() else text)
    return {
        "n_words": pa.array(n_words), "word_chars": pa.array(per_text(owner, chars[w.ends] - chars[w.starts])),
        "n_symbols": pa.array(symbols[at[1:]] - symbols[at[:-1]]),
        "n_dup_lines": pa.array(per_text(line_owner[filled], duplicate)), "n_repeat_words": pa.array(repeated),
        "base_failed": pa.array(base), "kept": pa.array(~base & (lost <= MAX_LOST * n_words)),
        "n_lost_words": pa.array(lost), "text": pa.array(cleaned, pa.string()),
    }


def clean_lines(docs: DataFrame) -> DataFrame:
    """doc_id, counts, base_failed, kept, n_lost_words and the cleaned text of every row (doc_id, text).

    Words are runs without white space; ``n_repeat_words`` counts the words in
    3-word windows that occur twice or more in the text, ``n_dup_lines`` the
    lines with a word that equal an earlier line. A null or empty text has no
    words, fails and stays as it is. Repeated rows are judged alike; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = judge(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.values()], ["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCHEMA}")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and verdicts of every document."""
    return clean_lines(read_table(spark, tables_dir, "documents")).drop("text")
