"""Strict conversion of untrusted text to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def to_integer(text: Column, data_type: T.DataType = T.LongType()) -> Column:
    """Integer value of text that is exactly an integer in range, else NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(data_type))
