"""Polygon kernels and spatial jobs on hand-worked shapes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealink.operators import geometry as G
from arealink.operators import voronoi
from arealink.operators.projection import osgb_to_wgs84
from arealink.operators import spatial
from arealink.operators.spatial import clip_to_mask, intersection_areas, mask_pieces, points_in_polygons, repaired_shapes
from arealink.operators.voronoi import voronoi_cells


def sq(x0, y0, x1, y1):
    return np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)], float)


def nested(geom):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in geom]


def test_holed_square_area_and_centroid():
    g = G.repair([[sq(0, 0, 4, 4), sq(1, 1, 2, 2)]])
    assert G.area(g) == pytest.approx(15)
    assert G.centroid(g) == pytest.approx((61 / 30, 61 / 30))


def test_repair_bow_tie_orientation_and_overlapping_parts():
    bow = [[np.array([(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)], float)]]
    r = G.repair(bow)
    assert len(r) == 2 and G.area(r) == pytest.approx(2)
    assert G.area(G.repair([[sq(0, 0, 4, 4)[::-1], sq(1, 1, 2, 2)]])) == pytest.approx(15)
    assert G.area(G.repair([[sq(0, 0, 2, 2)], [sq(1, 1, 3, 3)]])) == pytest.approx(7)


def test_repair_is_idempotent():
    r = G.repair([[np.array([(0, 0), (3, 0), (0, 3), (3, 3), (0, 0)], float)]])
    again = G.repair(r)
    assert G.area(again) == pytest.approx(G.area(r))
    assert len(again) == len(r)


def test_union_and_intersection_identity():
    a, b = G.repair([[sq(0, 0, 2, 2)]]), G.repair([[sq(1, 1, 3, 3)]])
    u = G.union([a, b])
    _, i = G.intersection(a, b)
    assert len(u) == 1 and G.area(u) == pytest.approx(7)
    assert G.area(u) + G.area(i) == pytest.approx(G.area(a) + G.area(b))


def test_union_removes_shared_edges():
    u = G.union([[[sq(0, 0, 1, 1)]], [[sq(1, 0, 2, 1)]], [[sq(0, 1, 2, 2)]]])
    assert len(u) == 1 and len(u[0]) == 1 and G.area(u) == pytest.approx(4)


def test_simplify_stays_within_tolerance_and_simple():
    th = np.linspace(0, 2 * np.pi, 800, endpoint=False)
    r = 100 + 5 * np.sin(th * 23)
    ring = np.vstack([np.c_[r * np.cos(th), r * np.sin(th)], [[r[0], 0.0]]])
    g = G.repair([[ring]])
    s = G.simplify(g, 2.0)
    kept = np.vstack([x for p in s for x in p])
    assert len(kept) < len(ring)
    segs = G.ring_segments(G.all_rings(s))
    pts = ring[::7]
    dx, dy = segs[:, 2] - segs[:, 0], segs[:, 3] - segs[:, 1]
    px, py = pts[:, None, 0] - segs[None, :, 0], pts[:, None, 1] - segs[None, :, 1]
    d = np.min(np.abs(dx[None, :] * py - dy[None, :] * px) / np.hypot(dx, dy)[None, :], axis=1)
    assert d.max() <= 2.0 + 1e-9
    assert not G._segments_cross(segs, None)


def test_reprojection_control_point():
    lon, lat = osgb_to_wgs84(np.array([651409.903]), np.array([313177.270]))
    assert lat[0] == pytest.approx(52.6579786, abs=1e-6)
    assert lon[0] == pytest.approx(1.7160519, abs=1e-6)


def test_points_in_polygons_excludes_holes_and_boundaries(spark):
    polys = spark.createDataFrame([("Z", nested([[sq(0, 0, 4, 4), sq(1, 1, 2, 2)]]))],
                                  "id string, geometry array<array<array<struct<x:double,y:double>>>>")
    pts = spark.createDataFrame([("in", 3.0, 3.0), ("hole", 1.5, 1.5), ("edge", 0.0, 2.0), ("out", 5.0, 5.0)],
                                "k string, x double, y double")
    got = {r["k"] for r in points_in_polygons(pts, "k", "x", "y", polys, "id", cell=1.0).collect()}
    assert got == {"in"}


def test_a_crowded_tile_is_dealt_over_tasks(spark, monkeypatch):
    """Nine tenths of the made-up points lie in one tile, many at one place; every hit is still found once."""
    monkeypatch.setattr(spatial, "CROWD", 7)
    rng = np.random.default_rng(3)
    at = np.vstack([rng.uniform(0, 1, (90, 2)), np.full((90, 2), 0.5), rng.uniform(-3, 6, (20, 2))])
    polygons = {"A": [[sq(0.2, 0.2, 0.8, 0.9)]], "B": [[sq(0, 0, 5, 5), sq(0.45, 0.45, 0.6, 0.6)]], "C": [[sq(-3, -3, 0.4, 0.4)]]}
    points = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(at)] + [(999, None, 1.0)], "k long, x double, y double").repartition(3)
    shapes = spark.createDataFrame([(name, nested(g)) for name, g in polygons.items()] + [("N", None)], "id string, geometry array<array<array<struct<x:double,y:double>>>>")
    got = sorted(map(tuple, points_in_polygons(points, "k", "x", "y", shapes, "id", cell=1.0).collect()))
    want = sorted((i, name) for name, g in polygons.items() for i in np.flatnonzero(G.contains_strictly(g, at)).tolist())
    assert got == want and len(want) > 100


def test_repaired_shapes_measure_area_and_centre(spark):
    polys = spark.createDataFrame([("Z", nested([[sq(0, 0, 4, 4), sq(1, 1, 2, 2)]])), ("N", None)],
                                  "id string, geometry array<array<array<struct<x:double,y:double>>>>")
    got = {r["id"]: (r["area"], r["cx"]) for r in repaired_shapes(polys).collect()}
    assert got["Z"][0] == pytest.approx(15) and got["Z"][1] == pytest.approx(61 / 30)
    assert got["N"] == (None, None)


def test_voronoi_two_sites_and_crosswalk_weights(spark):
    sites = spark.createDataFrame([(1.0, 1.0), (3.0, 1.0)], "x double, y double")
    cells = voronoi_cells(sites, (0.0, 0.0, 4.0, 2.0))
    areas = {(r["x"], r["y"]): G.area(G.from_nested(r["geometry"])) for r in cells.collect()}
    assert areas == {(1.0, 1.0): pytest.approx(4), (3.0, 1.0): pytest.approx(4)}
    zone = spark.createDataFrame([("Z", nested([[sq(1, 0, 4, 2)]]))],
                                 "geo_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    keyed = cells.select(F.concat_ws(",", "x", "y").alias("cell"), "geometry")
    pieces = {r["cell"]: r["area"] for r in intersection_areas(keyed, "cell", zone, "geo_id", equal_area=False).collect()}
    total = sum(pieces.values())
    assert {k: v / total for k, v in pieces.items()} == {"1.0,1.0": pytest.approx(1 / 3), "3.0,1.0": pytest.approx(2 / 3)}


def test_voronoi_cells_tile_envelope_and_hold_nearest_points(spark):
    rng = np.random.default_rng(7)
    pts = rng.uniform(0, 100, size=(60, 2))
    pts[:20] = rng.uniform(40, 45, size=(20, 2))
    sites = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double")
    cells = voronoi_cells(sites, (-10.0, -10.0, 110.0, 110.0)).collect()
    assert len(cells) == 60
    total = sum(G.area(G.from_nested(r["geometry"])) for r in cells)
    assert total == pytest.approx(120 * 120, rel=1e-9)
    probes = rng.uniform(-10, 110, size=(300, 2))
    for r in cells:
        g = G.from_nested(r["geometry"])
        inside = G.contains_strictly(g, probes)
        if inside.any():
            d_own = np.hypot(probes[inside, 0] - r["x"], probes[inside, 1] - r["y"])
            d_all = np.min(np.hypot(probes[inside, None, 0] - pts[None, :, 0], probes[inside, None, 1] - pts[None, :, 1]), axis=1)
            assert np.allclose(d_own, d_all)


def test_clipped_cells_cover_a_concave_mask_and_union_back(spark):
    rng = np.random.default_rng(11)
    th = np.linspace(0, 2 * np.pi, 300, endpoint=False)
    r = 40 + 12 * np.sin(th * 7)
    ring = np.c_[50 + r * np.cos(th), 50 + r * np.sin(th)]
    mask = G.repair([[np.vstack([ring, ring[:1]])]])
    pts = rng.uniform(5, 95, size=(80, 2))
    sites = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double")
    outline = spark.createDataFrame([(nested(mask),)], "geometry array<array<array<struct<x:double,y:double>>>>")
    pieces = mask_pieces(outline, most=40)
    assert pieces.count() > 8
    assert max(sum(len(r) for part in p["geometry"] for r in part) for p in pieces.collect()) <= 40
    cells = clip_to_mask(voronoi_cells(sites, (-5.0, -5.0, 105.0, 105.0)), ["x", "y"], pieces).collect()
    assert len({(c["x"], c["y"]) for c in cells}) == len(cells)
    geoms = [G.from_nested(c["geometry"]) for c in cells]
    total = sum(G.area(g) for g in geoms)
    assert total == pytest.approx(G.area(mask), rel=1e-9)
    assert G.area(G.union(geoms)) == pytest.approx(G.area(mask), rel=1e-9)


def test_voronoi_with_a_dense_cluster_stays_exact(spark):
    rng = np.random.default_rng(5)
    dense = 50 + rng.uniform(-0.01, 0.01, size=(400, 2))
    sparse = rng.uniform(0, 100, size=(40, 2))
    pts = np.vstack([dense, sparse])
    sites = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double")
    cells = voronoi_cells(sites, (-1.0, -1.0, 101.0, 101.0), max_per_tile=8).collect()
    assert len(cells) == len(pts)
    assert sum(G.area(G.from_nested(r["geometry"])) for r in cells) == pytest.approx(102 * 102, rel=1e-9)
    for r in cells[::13]:
        g = G.from_nested(r["geometry"])
        verts = np.vstack([ring for part in g for ring in part])
        d_own = np.hypot(verts[:, 0] - r["x"], verts[:, 1] - r["y"])
        d_all = np.min(np.hypot(verts[:, None, 0] - pts[None, :, 0], verts[:, None, 1] - pts[None, :, 1]), axis=1)
        assert np.allclose(d_own, d_all, rtol=1e-9, atol=1e-9)


def test_an_edge_site_is_cut_only_by_those_that_reach_its_cell(monkeypatch):
    """Its cell runs far out over empty ground; thousands of sites lie nearer than its corners and do not matter."""
    sites = np.random.default_rng(5).uniform(0, 1, size=(5000, 2))
    site = sites[sites.sum(axis=1).argmin()]
    cuts, clip = [], G.clip_convex
    monkeypatch.setattr(G, "clip_convex", lambda *args: cuts.append(1) or clip(*args))
    cell = voronoi._cell(site, sites, np.array([(-50.0, -50.0), (50.0, -50.0), (50.0, 50.0), (-50.0, 50.0)]))
    assert len(cuts) < 50
    nearest = np.hypot(*(cell[:, None] - sites).transpose(2, 0, 1)).min(axis=1)
    assert np.allclose(np.hypot(*(cell - site).T), nearest)


def test_cells_tile_an_envelope_much_wider_than_two_clusters(spark):
    rng = np.random.default_rng(6)
    sites = np.vstack([rng.uniform(0, 1, size=(300, 2)), rng.uniform(0, 1, size=(300, 2)) + (40, 7)])
    cells = voronoi.voronoi_cells(spark.createDataFrame(sites.tolist(), "x double, y double"), (-100.0, -100.0, 100.0, 100.0)).collect()
    assert len(cells) == 600 and sum(G.area([[np.array(c["geometry"][0][0])]]) for c in cells) == pytest.approx(40000)
    for c in cells:
        ring = np.array(c["geometry"][0][0])
        nearest = np.hypot(*(ring[:, None] - sites).transpose(2, 0, 1)).min(axis=1)
        assert np.allclose(np.hypot(*(ring - (c["x"], c["y"])).T), nearest)


def test_shared_edges_give_the_area_of_the_whole_overlay():
    rng = np.random.default_rng(5)
    for corners in (4, 7, 30):
        for _ in range(20):
            turn, far = np.sort(rng.uniform(0, 2 * np.pi, corners)), rng.uniform(0.7, 1, corners)
            star = np.stack([far * np.cos(turn), far * np.sin(turn)], axis=1) + rng.normal(0, 0.7, 2)
            a, b = G.repair([[sq(-0.8, -0.5, 0.6, 0.9)]]), G.repair([[np.vstack([star, star[:1]])]])
            whole = G.edges_area(G.intersection(a, b, polygons=False)[0])
            assert G.edges_area(G.shared_edges(a, b)) == pytest.approx(whole, abs=1e-12)
            assert G.edges_area(G.shared_edges(b, a)) == pytest.approx(whole, abs=1e-12)
    apart, holed = [[sq(5, 5, 6, 6)]], [[sq(0, 0, 4, 4), sq(1, 1, 2, 2)[::-1]]]
    assert len(G.shared_edges(apart, [[sq(0, 0, 5, 5)]])) == 0
    assert G.edges_area(G.shared_edges(holed, [[sq(0, 0, 2, 2)]])) == pytest.approx(3)


def test_shared_areas_are_worked_out_once(spark):
    squares = spark.createDataFrame([("a", nested([[sq(0, 0, 2, 2)]]))], f"k string, geometry {spatial.GEOMETRY_TYPE}")
    areas = intersection_areas(squares, "k", squares.withColumnRenamed("k", "other"), "other", equal_area=False)
    assert areas.inputFiles() and [tuple(r) for r in areas.collect()] == [("a", "a", 4.0)]


def test_shared_areas_of_few_megabytes_are_measured_in_many_tasks(spark):
    squares = [(i, nested([[sq(2 * i, 0, 2 * i + 1, 1)]])) for i in range(60)]
    shapes = spark.createDataFrame(squares, "a int, geometry array<array<array<struct<x:double,y:double>>>>").coalesce(1)
    shared = intersection_areas(shapes, "a", shapes.withColumnRenamed("a", "b"), "b", equal_area=False)
    assert len(shared.inputFiles()) > 1
    assert sorted((r["a"], r["b"], round(r["area"], 9)) for r in shared.collect()) == [(i, i, 1.0) for i in range(60)]
