"""Locating and reading the Parquet tables a job is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    A folder is read as it is: where a stream wrote it, its log then tells which
    files are complete. The source refuses a plain file, but takes a glob, so
    the last character becomes a one-letter class that matches only itself.
    """
    path = path.rstrip("/")
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return path if files.exists(where) and files.getFileStatus(where).isDirectory() else f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = 200) -> DataFrame:
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))
