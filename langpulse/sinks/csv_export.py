"""CSV exports: header of export names, NULL as the text null, standard quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "nullValue": "null",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}


def write_csv(df: DataFrame, folder: str, header: bool = True, names: dict[str, str] | None = None) -> None:
    """Replace ``folder`` with the rows of ``df`` as comma-delimited text."""
    out = df
    if names:
        out = df.select(*[df[c].alias(names.get(c, c)) for c in df.columns])
    out.write.mode("overwrite").options(**WRITE_OPTIONS).option("header", str(header).lower()).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType, header: bool = True) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).option("header", str(header).lower()).csv(folder)
