"""A stored table that is updated by key and rewrites only the buckets an update touches.

Rows are dealt by a hash of their key into a fixed number of buckets. A merge
reads the buckets that hold keys of the update, and writes their new contents
into a folder of its own: ``run=<n>/bucket=<b>``. A reader takes each bucket
from the latest complete run that wrote it. So the files of other buckets stay
as they are, and a run that fails leaves the table as it was. Nothing is
deleted; earlier runs remain as a history until their owner removes them. One
writer at a time may merge into a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.session import materialize

BUCKETS = 64


def current_buckets(spark: SparkSession, table: str) -> tuple[int, dict[int, str]]:
    """The number of the next run, and the folder that holds each bucket now."""
    root = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return 0, {}

    def numbered(path, name: str) -> dict[int, object]:
        found = (x.getPath() for x in files.listStatus(path))
        return {int(p.getName().partition("=")[2]): p for p in found if p.getName().startswith(f"{name}=")}

    runs, held = numbered(root, "run"), {}
    for run in sorted(runs):
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(runs[run], "_SUCCESS")):
            held.update({bucket: path.toString() for bucket, path in numbered(runs[run], "bucket").items()})
    return max(runs, default=-1) + 1, held


def read_bucketed(spark: SparkSession, table: str) -> DataFrame:
    """All current rows of the table."""
    return spark.read.parquet(*current_buckets(spark, table)[1].values())


def merge_bucketed(updates: DataFrame, table: str, key: str, merge: Callable[[DataFrame], DataFrame],
                   buckets: int = BUCKETS) -> DataFrame:
    """Merge ``updates`` into the table and return all its rows.

    ``merge`` gets the stored and the new rows of the touched buckets together
    and returns what these hold from now on. It must decide by key, and give
    the same columns for stored and merged rows. ``buckets`` is fixed by a table's
    first run: every later one has to pass the same number.
    """
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    # Updates are usually parsed from a dump, and are read twice.
    updates = materialize(updates, "bucketed-updates")
    run, held = current_buckets(spark, table)
    touched = {r[0] for r in updates.select(bucket).distinct().collect()}  # at most one row per bucket
    stored = [path for number, path in held.items() if number in touched]
    if stored:
        updates = spark.read.parquet(*stored).unionByName(updates)
    if touched or not held:
        merged = merge(updates)
        if held and not stored:
            # Touches new buckets only: the columns must be those of the others all the same.
            merged = read_bucketed(spark, table).limit(0).unionByName(merged)
        merged = merged.withColumn("bucket", bucket)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{table}/run={run}")
        if not touched:
            return merged.drop("bucket")
    return read_bucketed(spark, table)
