"""Map feeds: country centroids, view-box intensity, heat grids and clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse.functions.mercator import pixel_x, pixel_y, usable_point

MAP_ZOOMS = list(range(0, 19))  # zoom levels 0..18 that the map offers


def geocode(summary: DataFrame, coords: DataFrame, on: str = "country") -> DataFrame:
    """Country rows with the centroid of the exactly same name; unknown names keep NULLs."""
    lookup = coords.select(F.col("country").alias(on), "lat", "lng")
    return summary.join(lookup, on, "left")


def country_geocode(summary: DataFrame, coords: DataFrame) -> DataFrame:
    return geocode(summary, coords).select(
        "country", "lat", "lng", F.col("developers").cast("bigint").alias("value")
    )


def in_box(lat: Column, lng: Column, box: tuple[float, float, float, float]) -> Column:
    lat_lo, lat_hi, lng_lo, lng_hi = box
    return lat.between(lat_lo, lat_hi) & lng.between(lng_lo, lng_hi)


def scale_to_view(points: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """intensity = value / the largest value among points inside the box.

    Points outside the box keep a NULL intensity. The largest value is one
    scalar subquery, computed once and inlined; no row leaves its partition.
    """
    inside = in_box(F.col("lat"), F.col("lng"), box)
    top = points.filter(inside).select(F.max("value")).scalar()
    return points.withColumn("intensity", F.when(inside, F.try_divide(F.col("value"), top)))


def usable_markers(markers: DataFrame) -> DataFrame:
    """Markers with exactly two coordinates; value is weight, 1 when NULL."""
    return markers.filter(usable_point(F.col("coordinates"))).select(
        "marker_id",
        F.col("coordinates").getItem(0).alias("lat"),
        F.col("coordinates").getItem(1).alias("lng"),
        F.coalesce(F.col("weight"), F.lit(1.0)).alias("value"),
    )


def viewport_intensity(markers: DataFrame, box=(30.0, 60.0, -15.0, 40.0)) -> DataFrame:
    pts = usable_markers(markers)
    return scale_to_view(pts.filter(in_box(F.col("lat"), F.col("lng"), box)), box).select(
        "marker_id", "lat", "lng", "value", "intensity"
    )


def _round_half_up(v: Column) -> Column:
    return F.floor(v + F.lit(0.5)).cast("bigint")


def heat_grid(markers: DataFrame, zooms: list[int] | int = 2, max_zoom: int = 18,
              cell_px: int = 20, cap: float = 1.0) -> DataFrame:
    """Weighted pixel centroid and capped summed weight per non-empty cell.

    Weights are scaled by 2^-clamp(max_zoom - zoom, 0, 12), so intensities
    grow with zoom until the cap. Several zooms are computed in one pass by
    exploding each marker over them before the single aggregation.
    """
    zs = [zooms] if isinstance(zooms, int) else list(zooms)
    pts = usable_markers(markers).withColumn(
        "zoom", F.explode(F.array(*[F.lit(z) for z in zs]))
    )
    scale = F.pow(F.lit(2.0), -F.least(F.greatest(F.lit(max_zoom) - F.col("zoom"), F.lit(0)), F.lit(12)))
    px = pts.select(
        F.col("zoom").cast("int").alias("zoom"),
        pixel_x(F.col("lng"), F.col("zoom")).alias("px"),
        pixel_y(F.col("lat"), F.col("zoom")).alias("py"),
        (F.col("value") * scale).alias("w"),
    )
    cells = px.groupBy(
        "zoom",
        F.floor(F.col("px") / cell_px).cast("bigint").alias("cell_x"),
        F.floor(F.col("py") / cell_px).cast("bigint").alias("cell_y"),
    ).agg(
        F.sum(F.col("w") * F.col("px")).alias("swx"),
        F.sum(F.col("w") * F.col("py")).alias("swy"),
        F.sum("w").alias("sw"),
    )
    return cells.select(
        "zoom", "cell_x", "cell_y",
        _round_half_up(F.col("swx") / F.col("sw")).alias("x"),
        _round_half_up(F.col("swy") / F.col("sw")).alias("y"),
        F.least(F.col("sw"), F.lit(float(cap))).alias("intensity"),
    )


def marker_clusters(markers: DataFrame, zooms: list[int] | None = None, cell_px: int = 80) -> DataFrame:
    """Markers grouped per zoom into grid cells, with a count and plain mean centre.

    A grid rule: every usable marker falls in exactly one cluster per zoom,
    and the result does not depend on the order of the markers.
    """
    zs = MAP_ZOOMS if zooms is None else zooms
    pts = usable_markers(markers).withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zs])))
    return pts.groupBy(
        F.col("zoom").cast("int").alias("zoom"),
        F.floor(pixel_x(F.col("lng"), F.col("zoom")) / cell_px).cast("bigint").alias("cell_x"),
        F.floor(pixel_y(F.col("lat"), F.col("zoom")) / cell_px).cast("bigint").alias("cell_y"),
    ).agg(F.count("*").alias("markers"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def country_map_feed(summary: DataFrame, coords: DataFrame,
                     box=(-90.0, 90.0, -180.0, 180.0)) -> DataFrame:
    """The heat layer: developers per country at its centroid, scaled to the view."""
    placed = country_geocode(summary, coords)
    return scale_to_view(placed, box).select("country", "lat", "lng", "value", "intensity")
