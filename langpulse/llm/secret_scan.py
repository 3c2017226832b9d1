"""Find credentials in texts by fixed patterns and by reading assignments.

Fixed patterns find key material of known shape. Beyond them, a small lexer
reads source and configuration syntax (``name = "literal"``, ``name: literal``,
``"name" => 'literal'``) into name-literal pairs, follows names that are
assigned another name, and scores each literal by the names it reaches.
Unquoted values count in lines of configuration only, as in code they are names.

The JVM first picks out texts that hold a hint of either kind; only those are
sent to Python.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.sources.tables import read_table

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "literal")

#: One assignment: a name, an operator, then a quoted literal or a bare value.
ASSIGNMENT = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["'\]]*+[\x20\t]*+(?:=>|:=|[=:])[\x20\t]*+"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>[^\s"'#;,(){}\[\]]++))""",
    re.ASCII)

#: How much a part of a name says that its value is secret.
NAME_SCORES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 3, "apikey": 3, "credential": 3,
    "credentials": 3, "privatekey": 3, "accesskey": 3, "signingkey": 3, "encryptionkey": 3, "auth": 2, "bearer": 2,
    "key": 1, "salt": 1,
}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|<.*>|\$\{.*\}|%.*%|none|null|true|false|changeme|your.*|example.*|test)$")
#: Unquoted, these are names of variables, fields or types in code, not values.
PLAIN_NAME = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)*", re.ASCII)
#: What may stand around a setting in its line.
LINE_START = re.compile(r"[\x20\t]*(?:(?:export|set|-)[\x20\t]+)?[\"']?")
LINE_END = re.compile(r"[\x20\t\r]*(?:[\x20\t]#.*)?(?:\n|$)")
#: Names that are enough for a literal, with separators between any two letters, as ``name_score`` joins parts.
HINT_NAMES = "|".join("[_.-]*+".join(name) for name, score in NAME_SCORES.items() if score > 1)
HINT = rf"(?i:{HINT_NAMES})[\w.-]*+[\"'\]]*[ \t]*[:=]|AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}"


def name_score(name: str) -> int:
    """The strongest hint among the parts of a name, in snake, kebab, dotted or camel case."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    parts = re.split(r"[_.\-]+", parts)
    joined = [a + b for a, b in zip(parts, parts[1:], strict=False)]
    return max((NAME_SCORES.get(p, 0) for p in [*parts, *joined]), default=0)


def literal_score(value: str) -> float:
    """0 for placeholders and short or plain values, up to 3 for long random ones."""
    if len(value) < 8 or PLACEHOLDER.match(value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    classes = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(3.0, entropy / 2 + (classes - 1) / 2) if classes > 1 or entropy > 3.5 else 0.0


def is_setting(text: str, match: re.Match) -> bool:
    """Whether an unquoted value is a literal: its line is a setting and nothing else, and it is more than a name."""
    return bool(not PLAIN_NAME.fullmatch(match["bare"]) and LINE_END.match(text, match.end())
                and LINE_START.fullmatch(text, text.rfind("\n", 0, match.start()) + 1, match.start()))


def secret_literals(text: str, min_score: float = 4.5) -> list[tuple[int, int]]:
    """Spans of literals whose value, together with a name they reach, scores enough."""
    literals: dict[str, list[tuple[int, int]]] = {}
    found = set()
    for m in ASSIGNMENT.finditer(text):
        name = m["name"]
        kind = next(k for k in ("double", "single", "bare") if m[k] is not None)
        if kind == "bare" and m["bare"] in literals:
            reached = literals[m["bare"]]
        elif kind == "bare" and not is_setting(text, m):
            reached = []
        else:
            reached = [m.span(kind)]
        literals[name] = reached
        weight = name_score(name)
        if weight > 1:
            found.update(s for s in reached if (v := literal_score(text[slice(*s)])) and weight + v >= min_score)
    return sorted(found)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then in the order of ``KINDS``."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    fixed = [s[1:] for s in spans]
    spans += [("literal", a, b) for a, b in secret_literals(text) if not any(x < b and a < y for x, y in fixed)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, spans (array of kind, start, end) for every row of ``docs`` (doc_id, text).

    A null or empty text has no spans. Repeated rows are scanned alike; an empty table gives no rows.
    """
    hinted = docs.select("doc_id", F.when(F.col("text").rlike(HINT), F.col("text")).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t)] if t else []
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))],
                                             ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return hinted.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets of every document, with a digest of the fixed patterns' spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), of("literal"))
