"""Question tags: the stored form is pieces between literal pipes, e.g. '|a|b|'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tags(tags: Column) -> Column:
    """Pieces of a tag string split at every '|', empty pieces kept.

    Nothing is trimmed or case-folded; an old-style '<a><b>' value stays one piece.
    """
    return F.split(tags, r"\|", -1)


def explode_tags(df: DataFrame, tags_col: str, tag_name: str = "Tag",
                 position_name: str | None = None) -> DataFrame:
    """One row per non-empty tag piece; a NULL tag string gives no row.

    Repeated tags give one row each. With ``position_name``, the 1-based
    position of the piece among all pieces, empty ones included, is kept.
    """
    if position_name:
        exploded = df.select(
            "*", F.posexplode(split_tags(F.col(tags_col))).alias("_tag_pos", tag_name)
        ).withColumn(position_name, (F.col("_tag_pos") + 1).cast("int")).drop("_tag_pos")
    else:
        exploded = df.withColumn(tag_name, F.explode(split_tags(F.col(tags_col))))
    return exploded.filter(F.col(tag_name) != "")


def distinct_tags(tags: Column) -> Column:
    """The set of distinct non-empty pieces of a tag string."""
    return F.array_distinct(F.filter(split_tags(tags), lambda t: t != ""))
