"""Finding whole names in free text, such as C++ or Objective-C in a title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that go on a name: next to one of them, a name is part of a longer one.
_GOES_ON = r"[\p{L}\p{Nd}#+]"


def name_pieces(text: Column) -> Column:
    """The distinct runs of name characters in a text, and its other characters one by one."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(rf"{_GOES_ON}+|(?s:.)"), F.lit(0)))


def name_key(name: Column) -> Column:
    """A piece that every text with the whole name has: its first run of name characters, else its first character."""
    run = F.regexp_extract(name, f"{_GOES_ON}+", 0)
    return F.when(run != "", run).otherwise(F.substring(name, 1, 1))


def holds_name(text: Column, name: Column) -> Column:
    """Whether the name occurs with no letter, digit, # or + directly before or after it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(text, F.concat(F.lit(f"(?<!{_GOES_ON})"), quoted, F.lit(f"(?!{_GOES_ON})")))
