"""Reading Q&A dumps: one XML row element per line, fields in attributes.

Lines are classified as wrapper lines (declaration, root tags, comments,
blank lines), readable rows, or rejects. A readable row is one well-formed
``row`` element with an integer ``Id``. Attributes are read as text with
entities decoded and nothing trimmed, then typed strictly: an integer
attribute that is not an integer in 64-bit range is NULL.

Parsing runs in the JVM through ``from_xml``. Spark matches XML names
without regard to case, while attribute names here must match exactly, so
the attribute names of each line are also listed; the rare line holding a
case variant of a field name takes its values from the exactly named
attribute alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langpulse.functions.values import to_integer
from langpulse.schemas import POST_FIELDS, USER_FIELDS

_XML_OPTIONS = {
    "attributePrefix": "",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}
_NAME = r"[A-Za-z_:][-\w.:]*"
_ATTR = _NAME + r"""\s*=\s*(?:"[^"]*"|'[^']*')"""


def wrapper_line(line: Column, root: str) -> Column:
    """Declaration, root open or close tag, comment, or blank line."""
    return (
        line.rlike(r"^\s*$")
        | line.rlike(r"^\s*<\?xml[^>]*\?>\s*$")
        | line.rlike(rf"^\s*</?{root}\s*>\s*$")
        | line.rlike(r"^\s*<!--.*-->\s*$")
    )


def _row_shape(line: Column) -> Column:
    """Exactly one row element that has attributes only."""
    attribute = rf"""\s++{_NAME}\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+')"""
    return line.rlike(rf"^\s*+<row(?:{attribute})*+\s*+(?:/>|>\s*+</row\s*+>)\s*+\z")


def _exact_value(line: Column, name: str) -> Column:
    """Decoded value of the attribute spelled exactly ``name``, when case variants exist.

    The value may be in double or single quotes; only one of the two groups
    matches, so their concatenation is the raw value.
    """
    pattern = rf"""\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    raw = F.concat(F.regexp_extract(line, pattern, 1), F.regexp_extract(line, pattern, 2))
    wrapped = F.concat(F.lit('<v a="'), F.regexp_replace(raw, '"', "&quot;"), F.lit('"/>'))
    return F.from_xml(wrapped, "a STRING", _XML_OPTIONS)["a"]


def scan_lines(lines: DataFrame, fields: list[tuple[str, T.DataType]], root: str,
               line_id: str = "line_id", line: str = "line") -> DataFrame:
    """Every line with its kind ('wrapper', 'row' or 'reject') and typed fields.

    Field columns are NULL except on rows.
    """
    names = [n for n, _ in fields]
    schema = ", ".join(f"`{n}` STRING" for n in names) + ", _corrupt STRING"
    text = F.col(line)
    lowered = F.array(*[F.lit(n.lower()) for n in names])
    exact_names = F.array(*[F.lit(n) for n in names])
    parsed = lines.select(
        F.col(line_id).alias("line_id"),
        text.alias("line"),
        wrapper_line(text, root).alias("_wrapper"),
        F.from_xml(text, schema, _XML_OPTIONS).alias("_x"),
        F.regexp_extract_all(text, F.lit(f"({_NAME})" + _ATTR[len(_NAME):]), 1).alias("_names"),
    ).withColumn(
        "_variant",
        F.exists("_names", lambda n: F.array_contains(lowered, F.lower(n)) & ~F.array_contains(exact_names, n)),
    )

    def exact(name: str) -> Column:
        # Without a case variant on the line, Spark's value is the exact attribute's.
        slow = F.when(F.array_contains(F.col("_names"), name), _exact_value(F.col("line"), name))
        return F.when(F.col("_variant"), slow).otherwise(F.col(f"_x.`{name}`"))

    readable = (
        ~F.col("_wrapper")
        & F.col("_x").isNotNull()
        & F.col("_x._corrupt").isNull()
        & _row_shape(F.col("line"))
    )
    # The fields leave through a one-row generator: filters on the kind of a
    # line then run after the single parse instead of being pushed below it.
    raw = parsed.select(F.inline(F.array(F.struct(
        "line_id", "line", "_wrapper", readable.alias("_readable"), *[exact(n).alias(n) for n in names]
    ))))
    typed = [to_integer(F.col(n), t).alias(n) if isinstance(t, T.LongType) else F.col(n) for n, t in fields]
    out = raw.select("line_id", "line", "_wrapper", "_readable", *typed)
    kind = (
        F.when(F.col("_wrapper"), "wrapper")
        .when(F.col("_readable") & F.col("Id").isNotNull(), "row")
        .otherwise("reject")
    )
    return out.withColumn("kind", kind).drop("_wrapper", "_readable")


def rows_of(scanned: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    return scanned.filter(F.col("kind") == "row").select("line_id", *[n for n, _ in fields])


def rejects_of(scanned: DataFrame, source: str) -> DataFrame:
    return scanned.filter(F.col("kind") == "reject").select(
        F.lit(source).alias("source"), "line_id", "line"
    )


def scan_posts(lines: DataFrame) -> DataFrame:
    return scan_lines(lines, POST_FIELDS, "posts")


def scan_users(lines: DataFrame) -> DataFrame:
    return scan_lines(lines, USER_FIELDS, "users")


def xml_posts(lines: DataFrame) -> DataFrame:
    """Typed post rows: 19 post fields plus Tags, keyed by the source line."""
    return rows_of(scan_posts(lines), POST_FIELDS)


def xml_users(lines: DataFrame) -> DataFrame:
    """Typed user rows: 12 fields, Location from the row's own attribute."""
    return rows_of(scan_users(lines), USER_FIELDS)
