"""Reference SQL (DuckDB dialect) for the map feeds over dev_markers."""

from __future__ import annotations

_USABLE = """usable AS (
  SELECT marker_id, coordinates[1] AS lat, coordinates[2] AS lng, coalesce(weight, 1.0) AS value
  FROM dev_markers
  WHERE coordinates IS NOT NULL AND len(coordinates) = 2 AND coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL)"""

VIEWPORT_INTENSITY_SQL = f"""WITH {_USABLE},
box AS (SELECT * FROM usable WHERE lat BETWEEN 30 AND 60 AND lng BETWEEN -15 AND 40)
SELECT marker_id, lat, lng, value, value / (SELECT max(value) FROM box) AS intensity FROM box"""


def _pixels(zooms: str) -> str:
    return f"""{_USABLE},
z AS (SELECT unnest({zooms}) AS zoom),
px AS (
  SELECT zoom, lat, lng, value,
         256 * pow(2, zoom) * (lng + 180) / 360 AS x,
         256 * pow(2, zoom) * (1 - ln(tan(radians(greatest(-85.0511287798, least(85.0511287798, lat))))
                                      + 1 / cos(radians(greatest(-85.0511287798, least(85.0511287798, lat))))) / pi()) / 2 AS y
  FROM usable, z)"""


def _heat(zooms: str) -> str:
    return f"""WITH {_pixels(zooms)},
w AS (SELECT zoom, x, y, value * pow(2, -least(greatest(18 - zoom, 0), 12)) AS w FROM px)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(x / 20) AS BIGINT) AS cell_x, CAST(floor(y / 20) AS BIGINT) AS cell_y,
       CAST(floor(sum(w * x) / sum(w) + 0.5) AS BIGINT) AS x, CAST(floor(sum(w * y) / sum(w) + 0.5) AS BIGINT) AS y,
       least(sum(w), 1.0) AS intensity
FROM w GROUP BY 1, 2, 3"""


HEAT_GRID_SQL = _heat("[2]")
HEAT_GRID_ALL_ZOOMS_SQL = _heat("range(0, 19)")

MARKER_CLUSTERS_SQL = f"""WITH {_pixels("range(0, 19)")}
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(x / 80) AS BIGINT) AS cell_x, CAST(floor(y / 80) AS BIGINT) AS cell_y,
       count(*) AS markers, avg(lat) AS lat, avg(lng) AS lng
FROM px GROUP BY 1, 2, 3"""
