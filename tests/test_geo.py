import math
from collections import defaultdict

import brute
from langpulse.operators import geo
from langpulse.plans import map_jobs as M

MAX_LAT = 85.0511287798


def _usable(tables_dir):
    for m in brute.table(tables_dir, "dev_markers"):
        c = m["coordinates"]
        if c is not None and len(c) == 2 and c[0] is not None and c[1] is not None:
            yield m["marker_id"], c[0], c[1], 1.0 if m["weight"] is None else m["weight"]


def _px(lat, lng, z):
    size = 256 * 2 ** z
    la = math.radians(max(-MAX_LAT, min(MAX_LAT, lat)))
    return size * (lng + 180) / 360, size * (1 - math.log(math.tan(la) + 1 / math.cos(la)) / math.pi) / 2


def _grid(tables_dir, z):
    cells = defaultdict(lambda: [0.0, 0.0, 0.0])
    scale = 2.0 ** -min(max(18 - z, 0), 12)
    for _, lat, lng, w in _usable(tables_dir):
        x, y = _px(lat, lng, z)
        c = cells[(math.floor(x / 20), math.floor(y / 20))]
        c[0] += w * scale * x
        c[1] += w * scale * y
        c[2] += w * scale
    return {(z, cx, cy): (math.floor(sx / s + 0.5), math.floor(sy / s + 0.5), min(s, 1.0))
            for (cx, cy), (sx, sy, s) in cells.items()}


def test_heat_grid_matches_plain_computation(spark, tables_dir):
    got = {(r.zoom, r.cell_x, r.cell_y): (r.x, r.y, r.intensity) for r in M.heat_grid(spark, tables_dir).collect()}
    want = _grid(tables_dir, 2)
    assert got.keys() == want.keys()
    for k, (x, y, i) in want.items():
        assert got[k][:2] == (x, y) and abs(got[k][2] - i) < 1e-12


def test_heat_grid_all_zooms_is_the_union(spark, tables_dir):
    got = {(r.zoom, r.cell_x, r.cell_y): (r.x, r.y, r.intensity) for r in M.heat_grid_all_zooms(spark, tables_dir).collect()}
    want = {}
    for z in range(19):
        want.update(_grid(tables_dir, z))
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-12 for k in want)


def test_heat_cell_example(spark):
    # two made-up pixels at the maximum zoom: (1,1) weight 1 and (5,5) weight 3
    z = 18
    size = 256 * 2 ** z

    def latlng(px, py):
        lng = px / size * 360 - 180
        lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * py / size))))
        return [lat, lng]

    df = spark.createDataFrame([(1, "r", "l", latlng(1, 1), 1.0), (2, "r", "l", latlng(5, 5), 3.0)],
                               "marker_id long, region string, language string, coordinates array<double>, weight double")
    (r,) = geo.heat_grid(df, zooms=z).collect()
    assert (r.cell_x, r.cell_y, r.x, r.y, r.intensity) == (0, 0, 4, 4, 1.0)


def test_viewport_intensity(spark, tables_dir):
    inside = [(i, la, ln, w) for i, la, ln, w in _usable(tables_dir) if 30 <= la <= 60 and -15 <= ln <= 40]
    top = max(w for *_, w in inside)
    got = {r.marker_id: r.intensity for r in M.viewport_intensity(spark, tables_dir).collect()}
    assert got == {i: w / top for i, _, _, w in inside}


def test_marker_clusters(spark, tables_dir):
    cells = defaultdict(list)
    for _, lat, lng, _ in _usable(tables_dir):
        for z in range(19):
            x, y = _px(lat, lng, z)
            cells[(z, math.floor(x / 80), math.floor(y / 80))].append((lat, lng))
    got = {(r.zoom, r.cell_x, r.cell_y): (r.markers, r.lat, r.lng) for r in M.marker_clusters(spark, tables_dir).collect()}
    assert got.keys() == cells.keys()
    for k, pts in cells.items():
        assert got[k][0] == len(pts)
        assert abs(got[k][1] - sum(p[0] for p in pts) / len(pts)) < 1e-9
