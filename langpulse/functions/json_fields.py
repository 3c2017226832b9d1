"""Reading named fields out of JSON messages.

A message is parsed once into a map from key to text. Strings give their
value and numbers their text as written; other values have no text.
Lookups ignore key case; an exactly spelled key wins over case variants,
and among variants the first one in the message wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langpulse.functions.values import to_integer


#: A value after a key that is neither a string nor a whole number nor null.
OTHER_VALUE = r'"\s*+:\s*+(?:-?[0-9]++[.eE]|[tf{\[])'
#: A JSON string, or else a JSON number.
STRING_OR_NUMBER = (r'("(?:[^"\\]++|\\.)*+")'
                    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![\w.+-])")
#: Marks numbers while they are parsed as strings. JSON text holds this character only in its escaped form.
MARK = "\x01"
TEXT_MAP = T.MapType(T.StringType(), T.StringType())


def json_object_map(json_text: Column) -> Column:
    """Key and text of each top-level field of a JSON object; NULL when the text is anything but one object.

    Most messages hold strings and whole numbers only and are read directly.
    """
    plain = one_json_value(json_text, TEXT_MAP)
    return F.when(json_text.rlike(OTHER_VALUE), _texts_as_written(json_text)).otherwise(plain)


def _texts_as_written(json_text: Column) -> Column:
    """The same map for messages with other values: numbers are quoted first, so that 1.50 stays 1.50."""
    marked = F.regexp_replace(json_text, STRING_OR_NUMBER, f"$1{MARK}$2{MARK}")
    quoted = F.regexp_replace(F.regexp_replace(marked, MARK * 2, ""), f"{MARK}([^{MARK}]*){MARK}", r'"\\u0001$1"')
    values = one_json_value(quoted, T.MapType(T.StringType(), T.VariantType()))
    return F.transform_values(values, lambda _, value: F.ltrim(string_value(value), F.lit(MARK)))


def string_value(value: Column) -> Column:
    """The text of a variant that is a JSON string; NULL for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def text_at(value: Column, path: str) -> Column:
    """The text at a path inside a variant, if a JSON string stands there."""
    return string_value(F.try_variant_get(value, path, "variant"))


def parse_object(json_text: Column, schema: T.StructType) -> Column:
    """A JSON object as a struct in which text fields are variants, for ``object_field`` to read."""
    loose = [T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in schema]
    return one_json_value(json_text, T.StructType(loose))


def object_field(parsed: Column, field: T.StructField) -> Column:
    """A field of ``parse_object``'s struct; NULL where the JSON type is not the field's."""
    value = parsed[field.name]
    return (string_value(value) if field.dataType == T.StringType() else value).alias(field.name)


def one_json_value(json_text: Column, data_type: T.DataType) -> Column:
    """The text parsed as one JSON value of that type, else NULL.

    Read as the only element of an array, text that goes on after the value
    does not pass.
    """
    wrapped = F.concat(F.lit("["), json_text, F.lit("]"))
    values = F.from_json(wrapped, T.ArrayType(data_type), {"allowSingleQuotes": "false"})
    return F.when(F.size(values) == 1, values[0])


def field_ci(fields: Column, name: str) -> Column:
    """Raw text of the field ``name`` in a parsed message, matching key case loosely."""
    lowered = name.lower()
    variants = F.map_values(F.map_filter(fields, lambda k, v: F.lower(k) == F.lit(lowered)))
    return F.when(F.map_contains_key(fields, F.lit(name)), fields.getItem(name)).otherwise(
        F.try_element_at(variants, F.lit(1))
    )


def typed_field(fields: Column, name: str, data_type: T.DataType) -> Column:
    raw = field_ci(fields, name)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return to_integer(raw, data_type).alias(name)
    return raw.cast(data_type).alias(name)


def encode_json(*cols: Column | str) -> Column:
    """One JSON object of the given columns; NULL fields are left out."""
    return F.to_json(F.struct(*cols))
