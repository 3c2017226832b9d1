"""Copying relational tables: a whole table, read in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 1) -> DataFrame:
    """A whole table over JDBC; with a numeric partition column, read as ``partitions`` ranges.

    The bounds only split the key range between tasks; rows outside them are
    still read, by the first and last range.
    """
    props = dict(properties or {})
    if partition_column and partitions > 1:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
