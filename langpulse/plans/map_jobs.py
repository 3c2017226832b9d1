"""Map feeds over the developer markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from langpulse.operators import geo
from langpulse.session import run_dir
from langpulse.sources.tables import read_table


def viewport_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.viewport_intensity(read_table(spark, tables_dir, "dev_markers"), box=(30.0, 60.0, -15.0, 40.0))


def heat_grid(spark: SparkSession, tables_dir: str, zoom: int = 2) -> DataFrame:
    return geo.heat_grid(read_table(spark, tables_dir, "dev_markers"), zooms=zoom, max_zoom=18, cell_px=20, cap=1.0)


def write_heat_tiles(markers: DataFrame, folder: str) -> None:
    """One grid table for every map zoom, partitioned by zoom for tile serving."""
    grid = geo.heat_grid(markers, zooms=geo.MAP_ZOOMS, max_zoom=18, cell_px=20, cap=1.0)
    grid.repartitionByRange("zoom", "cell_x", "cell_y").write.mode("overwrite").partitionBy("zoom").parquet(folder)


def heat_grid_all_zooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "heat_grid_all_zooms") + "/grid"
    write_heat_tiles(read_table(spark, tables_dir, "dev_markers"), folder)
    grid = spark.read.parquet(folder)
    return grid.select(grid["zoom"].cast("int").alias("zoom"), "cell_x", "cell_y", "x", "y", "intensity")


def marker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.marker_clusters(read_table(spark, tables_dir, "dev_markers"), cell_px=80)
