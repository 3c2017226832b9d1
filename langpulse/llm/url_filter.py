"""Judge page addresses by path rules and by a sorted digest array of blocked sites.

Blocked sites are given as a list, or found among the hosts of all pages by
the words in their names. The list is stored as flat files: 64-bit xxhash keys in ascending
order, and the full strings in the same order. Tasks map the files into memory
and look up whole batches by binary search; a hit counts only if the stored
string is equal, so two sites with one digest are never confused.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.sources.tables import read_table

#: Path rules: host and path prefix, and what they say. The longest that fits wins.
PATH_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Words that name a site of gambling, adult content, drug sales, advertising or bait, if they are a part of
#: a host name on their own, between dots, hyphens, underscores or digits.
SITE_WORDS = (
    "ads", "adserver", "adservice", "advert", "adverts", "advertising", "banners?", "clickbait", "doubleclick",
    "popups?", "popunder", "trackers?", "spam", "spammers?", "malware", "phishing", "warez", "bets?", "betting",
    "bingo", "gambling", "jackpots?", "lottery", "lotto", "roulette", "slots?", "adults?(?![-_]?(?:education|learning|literacy|care))", "camgirls?", "erotica?",
    "escorts?", "hentai", "nude", "nudes", "sex", "sexy", "xxx", "pills?", "cialis", "levitra", "payday",
)
#: Words that say so anywhere in a name.
SITE_STEMS = ("casino", "poker", "sportsbook", "porn", "viagra")

#: A digest array is sent to every executor, so its list has a limit: about 1 GB of files.
MAX_ENTRIES = 20_000_000


class DigestArray:
    """A set of strings in memory-mapped files, probed many at a time."""

    def __init__(self, folder: str, name: str):
        def mapped(part: str, kind: type) -> np.ndarray:
            path = os.path.join(folder, f"{name}.{part}")
            return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)

        self.keys, self.ends = mapped("keys", np.uint64), mapped("ends", np.int64)
        self.strings = mapped("strings", np.uint8)

    @staticmethod
    def write(entries: Iterable[str], folder: str, name: str) -> list[str]:
        """Write the sorted files and return their paths; repeated entries count once."""
        keyed = sorted((xxhash.xxh64_intdigest(e.encode()), e.encode()) for e in set(entries))
        if len(keyed) > MAX_ENTRIES:
            raise ValueError(f"a digest array holds up to {MAX_ENTRIES} entries, not {len(keyed)}")
        parts = {
            "keys": np.array([k for k, _ in keyed], np.uint64),
            "ends": np.cumsum([len(e) for _, e in keyed], dtype=np.int64),
            "strings": np.frombuffer(b"".join(e for _, e in keyed) + b"\0", np.uint8),
        }
        paths = [os.path.join(folder, f"{name}.{part}") for part in parts]
        for path, values in zip(paths, parts.values(), strict=True):
            values.tofile(path)
        return paths

    def _stored(self, i: int) -> bytes:
        return bytes(self.strings[self.ends[i - 1] if i else 0:self.ends[i]])

    def contains(self, values: list[str]) -> np.ndarray:
        raw = [v.encode() for v in values]
        probe = np.array([xxhash.xxh64_intdigest(v) for v in raw], np.uint64)
        at = np.searchsorted(self.keys, probe)
        found = np.zeros(len(raw), bool)
        if not len(self.keys):
            return found
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == probe):
            j = int(at[i])
            while j < len(self.keys) and self.keys[j] == probe[i] and not found[i]:
                found[i] = self._stored(j) == raw[i]
                j += 1
        return found


def parent_sites(host: str) -> list[str]:
    """The host and every domain above it: a.b.c, b.c, c."""
    labels = host.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))]


def ship(spark: SparkSession, blocked: Iterable[str]) -> str:
    """Write the list's files on the driver and offer them to every executor; returns their name.

    Executors fetch the files when their first task starts, so they stay for the life of the session.
    """
    folder = tempfile.mkdtemp(prefix="digests-")
    name = os.path.basename(folder)
    for path in DigestArray.write(blocked, folder, name):
        spark.sparkContext.addFile(path)
    return name


def host_of_url() -> Column:
    """The host in ``url``, A-Z lower-cased; empty if there is none."""
    whole = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sites_to_block(pages: DataFrame) -> list[str]:
    """Sites among the hosts of ``pages`` (url) whose names hold one of ``SITE_WORDS`` or ``SITE_STEMS``.

    A site starts at the part of the host that holds the word, so that its other hosts are covered too:
    ``m.best-casino.com`` gives ``best-casino.com``. A top-level domain is never a site.
    """
    word = rf"(?:[^.]*[-_0-9])?(?:{'|'.join(SITE_WORDS)})(?:[-_0-9][^.]*)?"
    stem = rf"[^.]*(?:{'|'.join(SITE_STEMS)})[^.]*"
    site = F.regexp_extract(host_of_url(), rf"(?:^|\.)((?:{word}|{stem})\..+)$", 1)
    return [r["site"] for r in pages.select(site.alias("site")).filter("site != ''").distinct().toLocalIterator()]


def judge_urls(pages: DataFrame, blocked: Iterable[str],
               rules: tuple[tuple[str, str], ...] = PATH_RULES) -> DataFrame:
    """page_id, host, path, rule, verdict for every row of ``pages`` (page_id, url).

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, A-Z lower-cased; the path follows up to ``?``, ``#`` or the end.
    A null url, or one without ``://``, has both empty, fits no rule and is
    allowed. A rule fits its host and all hosts below it if the path starts
    with the rule's. Where no rule fits, a url is blocked if its host or a
    domain above it is in ``blocked``. Repeated rows are judged alike.
    """
    name = ship(pages.sparkSession, blocked)
    host = host_of_url()
    path = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    fitting = F.lit(None).cast("string")
    said = F.lit(None).cast("string")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, slash, rest = rule.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith(slash + rest)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
        said = F.when(fits, F.lit(verdict)).otherwise(said)
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": fitting, "said": said})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = DigestArray(os.path.dirname(SparkFiles.get(f"{name}.keys")), name)
        for batch in batches:
            hosts = pd.Series(batch.column("host").to_pylist())
            codes, distinct = pd.factorize(hosts)
            above = [parent_sites(h) for h in distinct]
            hits = listed.contains([site for sites in above for site in sites])
            ends = np.cumsum([0, *map(len, above)])
            bad = np.array([hits[a:b].any() for a, b in zip(ends[:-1], ends[1:], strict=True)], bool)
            own = np.where(bad[codes], "block", "allow") if len(codes) else []
            verdict = [s or o for s, o in zip(batch.column("said").to_pylist(), own, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(verdict, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(probe, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, sites_to_block(pages))
