"""Turning embedded id lists into ';'-joined text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_ids(values: Column) -> Column:
    """Elements joined with ';': [] gives '' and a NULL list gives NULL."""
    return F.array_join(values, ";")


def child_ids(children: Column, field: str) -> Column:
    """One field of each child record joined with ';', skipping NULL ids."""
    return F.array_join(F.transform(children, lambda c: c[field].cast("string")), ";")


def child_ids_legacy(children: Column, field: str) -> Column:
    """The older export form: ';' written before every id, e.g. ';7;7'."""
    return F.array_join(
        F.transform(children, lambda c: F.concat(F.lit(";"), c[field].cast("string"))), ""
    )
