"""Reading the developer profile dump: one nested JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langpulse.functions.json_fields import TEXT_MAP, one_json_value
from langpulse.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA

_SCHEMA_WITH_CORRUPT = T.StructType(PROFILE_SCHEMA.fields + [T.StructField("_corrupt", T.StringType())])


def parse_profiles(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Each line with its parsed profile and whether it is a readable JSON object.

    A line whose fields merely have unexpected types is still a profile (those
    fields are NULL); only text that is not a JSON object is unreadable. The
    test for one whole object is a second, shallow parse.
    """
    parsed = lines.select(
        F.col(line_no).alias("line_no"), F.col(line).alias("line"),
        F.from_json(F.col(line), _SCHEMA_WITH_CORRUPT, {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}).alias("p"),
    )
    # The parser stops after the first object, so a line must also end with one.
    whole = one_json_value(F.col("line"), TEXT_MAP).isNotNull()
    readable = F.when(F.col("p").isNull(), False).otherwise(whole)
    # One-row generator: filters on readable run after the single parse.
    return parsed.select(F.inline(F.array(F.struct("line_no", "line", "p", readable.alias("readable")))))


def profile_json_scan(lines: DataFrame) -> DataFrame:
    """One row per readable profile line: line_no and the 22 profile fields."""
    return parse_profiles(lines).filter("readable").select(
        "line_no", *[F.col(f"p.{c}").alias(c) for c in PROFILE_COLUMNS]
    )


def profile_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not a readable JSON object, text unchanged."""
    return parse_profiles(lines).filter(~F.col("readable")).select("line_no", "line")
