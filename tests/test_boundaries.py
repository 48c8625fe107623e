"""Boundary jobs: defect report on made-up rings, and dissolve area identities on the tables."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealink.operators import geometry as G
from arealink.operators import spatial as S
from arealink.plans import boundaries as B
from arealink.sources.tables import read_table

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def test_validity_report_names_each_defect(spark):
    shapes = spark.createDataFrame([
        ("ok", [[ring((0, 0), (1, 0), (1, 1), (0, 0))]]),
        ("open", [[ring((0, 0), (1, 0), (1, 1), (0, 1))]]),
        ("short", [[ring((0, 0), (1, 0), (0, 0))]]),
        ("repeat", [[ring((0, 0), (1, 0), (1, 0), (1, 1), (0, 0))]]),
        ("bowtie", [[ring((0, 0), (2, 2), (2, 0), (0, 2), (0, 0))]]),
        ("none", None),
        ("empty", []),
    ], f"geo_code string, geometry {GEOM}")
    outline = spark.createDataFrame([(7, [[ring((0, 0), (3, 0), (3, 3), (0, 3), (0, 0))]])],
                                    f"shape_id long, geometry {GEOM}")
    got = {(r["id"], r["problem"]): r["rings"] for r in B.layer_validity_report(shapes, outline).collect()}
    assert got[("open", "unclosed_ring")] == 1
    assert got[("short", "short_ring")] == 1
    assert got[("repeat", "repeated_vertex")] == 1
    assert ("repeat", "self_crossing") not in got
    assert got[("bowtie", "self_crossing")] == 1
    assert got[("none", "null_geometry")] == 0 and got[("empty", "null_geometry")] == 0
    assert not any(k[0] in ("ok", "7") for k in got)


def test_dissolve_area_is_union_of_members(spark, sf001):
    shapes = read_table(spark, sf001, "area_shapes")
    directory = read_table(spark, sf001, "postcode_directory")
    dissolved = {r["geo_id"]: (r["area_m2"], G.from_nested(r["geometry"]))
                 for r in B.dissolve_to_parent(B.repaired_small_areas(shapes), directory, "msoa").collect()}
    pairs = {(r[0], r[1]) for r in directory.select("lsoa11cd", "msoa11cd").distinct().collect() if r[0] and r[1]}
    members = {}
    for r in shapes.where((F.col("layer") == "lsoa") & F.col("geometry").isNotNull()).collect():
        members[r["geo_code"]] = G.repair(G.from_nested(r["geometry"]))
    for parent, (area, geom) in dissolved.items():
        ms = [members[c] for c, p in pairs if p == parent and c in members]
        overlaps = sum(G.edges_area(G.intersection(a, b, polygons=False)[0]) for a, b in itertools.combinations(ms, 2))
        total = sum(G.area(m) for m in ms)
        assert area == pytest.approx(G.area(geom))
        assert area + overlaps == pytest.approx(total, rel=1e-6)


def square(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


OUTLINES = f"shape_id long, layer string, name string, code string, crs int, geometry {GEOM}"
SHAPES = f"geo_code string, geo_label string, layer string, crs int, geometry {GEOM}"


def test_areas_and_centres_of_raw_shapes(spark):
    holed = [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]
    bow_tie = [[ring((0, 0), (2, 2), (2, 0), (0, 2), (0, 0))]]
    shapes = spark.createDataFrame([("A", "", "lsoa", 27700, holed), ("A", "", "msoa", 27700, bow_tie), ("B", "", "lad", 27700, None)], SHAPES)
    areas = {(r["geo_code"], r["layer"]): r["area_m2"] for r in B.zone_areas(shapes).collect()}
    assert areas == {("A", "lsoa"): pytest.approx(15), ("A", "msoa"): pytest.approx(2), ("B", "lad"): None}
    centres = sorted(B.zone_centroids(shapes).collect(), key=lambda r: (r["geo_code"], -(r["x"] or 0)))
    assert tuple(centres[0])[1:] == pytest.approx((61 / 30, 61 / 30))
    assert tuple(centres[1])[1:] == pytest.approx((1, 1))
    assert tuple(centres[2]) == ("B", None, None)


def test_prepared_layers_choose_nations_and_reproject(spark, scratch):
    """A square kilometre around a survey control point of known longitude and latitude."""
    x, y = 651409.903, 313177.270
    around = [[square(x - 500, y - 500, x + 500, y + 500)]]
    codes = [("E01", "lsoa"), ("W02", "msoa"), ("N01", "lsoa"), ("S12", "lad"), ("N09", "lad"), ("K03", "lad")]
    shapes = spark.createDataFrame([(c, f"name {c}", layer, 27700, around) for c, layer in codes] + [("S01", None, "lsoa", 27700, None)], SHAPES)
    outline = spark.createDataFrame([(5, "coastline", "islands", None, 27700, around), (6, "tv_region", "x", "x", 4326, around)], OUTLINES)
    got = {(r["layer"], r["geo_id"]): r["geometry"] for r in B.prepare_boundaries(shapes, outline, path=f"{scratch}/shapes").collect()}
    assert set(got) == {("lsoa", "E01"), ("msoa", "W02"), ("lad", "S12"), ("lsoa", "S01"), ("coastline", "5")}
    assert got.pop(("lsoa", "S01")) is None
    for geometry in got.values():
        assert G.centroid(G.from_nested(geometry)) == pytest.approx((1.716052, 52.657979), abs=1e-4)
    with pytest.raises(B.LayerError, match="3857"):
        B.prepare_boundaries(shapes.withColumn("crs", F.lit(3857)), outline)


def test_land_mask_is_one_outline_without_the_excluded_nation(spark):
    nations = [(1, "admin_region", "England", None, 4326, [[square(0, 50, 2, 52)]]), (2, "admin_region", "Wales", None, 4326, [[square(-2, 50, 0, 52)]]),
               (3, "admin_region", "Northern Ireland", None, 4326, [[square(-8, 54, -6, 55)]]), (4, "tv_region", "x", None, 4326, [[square(5, 5, 6, 6)]])]
    mask = B.land_mask(spark.createDataFrame(nations, OUTLINES)).collect()
    assert len(mask) == 1
    geometry = G.from_nested(mask[0]["geometry"])
    assert len(geometry) == 1 and len(geometry[0]) == 1
    assert G.area(geometry) == pytest.approx(8)


def test_regions_hold_the_centres_of_small_areas(spark, scratch):
    from arealink.plans.catchments import facts_by_region, location_regions
    zones = spark.createDataFrame([("E1", [[square(0, 0, 2, 2)]]), ("E2", [[square(4, 0, 5, 2)]]), ("E3", [[square(9, 9, 10, 10)]]), ("E4", None)], f"geo_id string, geometry {GEOM}")
    regions = spark.createDataFrame([(1, "tv_region", "West", "W", 4326, [[square(-1, -1, 3, 3)]]), (2, "tv_region", "Middle", "M", 4326, [[square(0.5, 0, 6, 3)]]),
                                     (3, "coastline", "no region", "X", 4326, [[square(0, 0, 20, 20)]])], OUTLINES)
    lookup = B.assign_regions(zones, regions, f"{scratch}/lookup", f"{scratch}/csv")
    got = sorted((r["geo_id"], r["region_code"] or "", r["region_name"] or "") for r in lookup.collect())
    assert got == [("E1", "M", "Middle"), ("E1", "W", "West"), ("E2", "M", "Middle"), ("E3", "", ""), ("E4", "", "")]
    exported = {tuple(r) for r in spark.read.csv(f"{scratch}/csv", header=True).collect()}
    assert ("E3", "NA", "NA") in exported and len(exported) == 5
    facts = spark.createDataFrame([("E1", "n", 10.0), ("E2", "n", 5.0), ("E3", "n", 99.0), ("E1", "m", None), ("E2", "m", 1.0)], "geo_id string, name string, value double")
    sums = {(r["region_code"], r["name"]): r["value"] for r in facts_by_region(facts, lookup).collect()}
    assert sums == {("W", "n"): 10.0, ("M", "n"): 15.0, ("W", "m"): None, ("M", "m"): None}
    places = spark.createDataFrame([(1, 1.0, 1.0), (2, 0.5, 1.0), (3, 50.0, 50.0)], "ga_location_id long, longitude double, latitude double")
    got = sorted((r["ga_location_id"], r["region_code"]) for r in location_regions(places, regions).na.fill("").collect())
    assert got == [(1, "M"), (1, "W"), (2, "W"), (3, "")]


def test_outlines_over_many_tiles_equal_one_union(spark):
    """Made-up overlapping shapes with corners, edges and holes on and across tile borders."""
    rng = np.random.default_rng(4)
    shapes = {"A": [], "B": []}
    for i in range(60):
        x, y = rng.integers(-6, 7, 2)
        w, h = rng.integers(1, 7, 2) / rng.choice([1, 2, 3])
        corners = np.array([(x, y), (x + w, y), (x + w, y + h), (x, y + h)], float)
        if i % 3 == 0:
            corners += rng.uniform(-0.3, 0.3, (4, 2))
        shapes["AB"[i % 2]].append(G.repair([[G.close_ring(corners)]]))
    holed = G.repair([[np.array([(10, 0), (30, 0), (30, 9), (10, 9), (10, 0.0)]), np.array([(12, 1), (28, 1), (28, 8), (12, 8), (12, 1.0)])]])
    shapes["A"].append(holed)
    rows = [(k, [[ring(*r) for r in part] for part in g]) for k, gs in shapes.items() for g in gs]
    df = spark.createDataFrame(rows, f"k string, geometry {GEOM}").repartition(4)
    edges = S.coverage_edges(df, ["k"], tile=3.0)
    got = {r["k"]: (G.from_nested(r["geometry"]), r["area"]) for r in S.outlines(edges, ["k"], 3.0).withColumn("area", S.planar_area(F.col("geometry"))).collect()}
    depth = {r["k"]: r["twice"] for r in edges.groupBy("k").agg(S.covered_area(lambda d: F.greatest(d - 1, F.lit(0))).alias("twice")).collect()}
    for k, gs in shapes.items():
        whole = G.union(gs)
        assert got[k][1] == pytest.approx(G.area(whole)) == pytest.approx(G.area(got[k][0]))
        assert G.edges_area(G.intersection(got[k][0], whole, polygons=False)[0]) == pytest.approx(G.area(whole))
        assert len(got[k][0]) == len(whole) and sum(map(len, got[k][0])) == sum(map(len, whole))
        assert depth[k] == pytest.approx(sum(map(G.area, gs)) - G.area(whole))
        assert G.is_valid(got[k][0])


def test_planted_overlap_is_measured(spark):
    """Three made-up squares of one parent, of which two share a strip of 0.5 by 4 and all three a corner."""
    areas = spark.createDataFrame([("E1", [[square(0, 0, 4, 4)]]), ("E2", [[square(3.5, 0, 8, 4)]]), ("E3", [[square(3.5, 3, 4, 5)]]), ("E9", [[square(0, 0, 1, 1)]])],
                                  f"geo_id string, geometry {GEOM}")
    directory = spark.createDataFrame([("E1", "M1"), ("E2", "M1"), ("E3", "M1"), ("E1", "M1"), (None, "M1")], "lsoa11cd string, msoa11cd string")
    row, = B.dissolve_validity(areas, directory, "msoa", tile=2.5).collect()
    assert (row["geo_id"], row["members"], row["valid"]) == ("M1", 3, True)
    assert (row["members_area_m2"], row["area_m2"], row["overlap_m2"]) == pytest.approx((35, 32.5, 2.5))


@pytest.mark.parametrize("valid, parts", [
    (True, [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]], [[(4, 4), (5, 4), (5, 5), (4, 4)]]]),
    (False, [[[(0, 0), (4, 0), (4, 4), (0, 4)]]]),
    (False, [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]]),
    (False, [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]], [[(3, 3), (6, 3), (6, 6), (3, 6), (3, 3)]]]),
    (False, [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(5, 5), (6, 5), (6, 6), (5, 5)]]]),
    (False, [[[(0, 0), (4, 0), (4, 4), (4, 6), (4, 4), (0, 4), (0, 0)]]]),
    (False, [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]], [[(4, 0), (6, 0), (6, 4), (4, 4), (4, 0)]]]),
])
def test_validity_of_outlines(valid, parts):
    """Touching at points is fine; open, crossing, spiked and overlapping rings are not."""
    assert G.is_valid([[np.array(r, float) for r in part] for part in parts]) is valid


def test_shapes_of_a_small_file_are_prepared_in_many_tasks(spark, scratch):
    square = [[[(1e5, 1e5), (2e5, 1e5), (2e5, 2e5), (1e5, 2e5), (1e5, 1e5)]]]
    rows = [(f"E{i:08d}", "Area", "lsoa", 27700, square) for i in range(40)]
    spark.createDataFrame(rows, "geo_code string, geo_label string, layer string, crs int, geometry array<array<array<struct<x:double,y:double>>>>").coalesce(1).write.parquet(f"{scratch}/areas")
    prepared = B.prepare_boundaries(spark.read.parquet(f"{scratch}/areas"), None, layers=("lsoa",))
    assert prepared.rdd.getNumPartitions() > 1 and prepared.count() == 40
