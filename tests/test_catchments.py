"""Catchments and crosswalks on shapes and sessions made up here."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealink.operators import geometry as G
from arealink.operators.voronoi import voronoi_cells
from arealink.plans import catchments as K
from arealink.plans import segments as S

POLYGONS = "array<array<array<struct<x: double, y: double>>>>"


def _ring(*corners):
    return [[[(float(x), float(y)) for x, y in (*corners, corners[0])]]]


def _band_area(latitude):
    """Ellipsoidal area of a small step of longitude and latitude, up to a constant."""
    s = np.sin(np.radians(latitude))
    return np.cos(np.radians(latitude)) / (1 - 0.00669437999014 * s * s) ** 2


def test_crosswalk_on_a_long_diagonal_edge(spark):
    """Two catchments meet in an edge of five degrees that crosses the zone."""
    cells = spark.createDataFrame(
        [(1, "South", _ring((0, 50), (5, 50), (5, 55)), 4.0, 51.0), (2, "North", _ring((0, 50), (5, 55), (0, 55)), 1.0, 54.0)],
        f"ga_location_id long, city string, geometry {POLYGONS}, x double, y double")
    zones = spark.createDataFrame([("E1", "Zone", _ring((2, 52), (3, 52), (3, 52.6), (2, 52.6)))], f"geo_id string, geo_name string, geometry {POLYGONS}")
    got = {r["ga_location_id"]: r["area_pct"] for r in K.area_crosswalk(cells, zones).collect()}
    latitude = np.linspace(52, 52.6, 20001)
    south = np.clip(3 - (latitude - 50), 0, 1)  # longitudes east of the edge
    want = (south * _band_area(latitude)).sum() / _band_area(latitude).sum()
    assert got[1] == pytest.approx(want, rel=1e-3)
    assert got[2] == pytest.approx(1 - want, rel=1e-3)


def test_voronoi_goes_on_until_every_site_has_its_cell(spark):
    """A cluster so dense that its outer sites widen their search over more than 24 levels."""
    rng = np.random.default_rng(4)
    points = [(0.5 + float(x), 0.5 + float(y)) for x, y in rng.random((60, 2)) * 1e-8] + [(0.1, 0.1), (0.9, 0.2)]
    cells = voronoi_cells(spark.createDataFrame(points, "x double, y double"), (0.0, 0.0, 1.0, 1.0), levels=28)
    assert cells.select("x", "y").distinct().count() == cells.count() == 62


def test_sessions_per_region_and_catchment(spark):
    day = dt.datetime(2021, 6, 1, 12)
    row = lambda i, view, city, n: (i, view, day, day, "United Kingdom", city, "51.0", "-1.0", None, None, n)
    sessions = spark.createDataFrame(
        [row(1, "a", "X", 5), row(1, "a", "X", 5), row(2, "a", "X", 7), row(3, "a", "Y", 100), row(4, "b", "X", 1)],
        "row_id long, view_id string, ts timestamp, loaded_at timestamp, country string, city string, latitude string, longitude string, "
        "age_bracket string, gender string, sessions long")
    catalogue = spark.createDataFrame([("a", "All Web Site Data"), ("b", "Test")], "view_id string, view_name string")
    places = spark.createDataFrame([(1, "X", "51.0", "-1.0"), (2, "Z", "51.0", "-1.0")], "ga_location_id long, city string, lat_raw string, lon_raw string")
    regions = spark.createDataFrame([(1, "R1"), (1, "R2"), (2, "R1")], "ga_location_id long, region_code string")
    got = K.traffic_by_region(sessions, catalogue, places, regions).collect()
    assert sorted(map(tuple, got)) == [("a", "R1", 12), ("a", "R2", 12)]
    facts = spark.createDataFrame([(1, "X", K.RESIDENTS, 400.0), (1, "X", "males", 100.0), (2, "Z", "males", 3.0)],
                                  "ga_location_id long, ga_city string, name string, value double")
    got = {r["ga_city"]: tuple(r)[2:] for r in K.catchment_penetration(sessions, catalogue, places, facts).collect()}
    assert got == {"X": (12, 400.0, 30.0), "Z": (0, None, None)}
    shares = {(r["ga_city"], r["name"]): r["share"] for r in K.catchment_residents(facts).collect()}
    assert shares == {("X", K.RESIDENTS): 1.0, ("X", "males"): 0.25, ("Z", "males"): None}


def test_cluster_names_are_an_input(spark):
    segments = spark.createDataFrame([("E1", 1), ("E2", 2), ("E3", None)], "geo_id string, cluster int")
    names = [(1, " Été "), (1, " Été "), (9, "unused")]
    got = S.label_segments(segments, spark.createDataFrame(names, "cluster int, cluster_name string")).collect()
    assert {r["geo_id"]: r["cluster_name"] for r in got} == {"E1": " Été ", "E2": None, "E3": None}
    with pytest.raises(ValueError, match="more than one name: 1"):
        S.label_segments(segments, spark.createDataFrame([*names, (1, "Other")], "cluster int, cluster_name string"))


def _area(geometry):
    return G.area(G.from_nested(geometry))


def test_catchments_end_at_the_coast(spark):
    coast = spark.createDataFrame([(_ring((0, 0), (4, 0), (4, 2), (0, 2)),), (_ring((10, 0), (11, 0), (11, 1), (10, 1)),)], f"geometry {POLYGONS}")
    places = [(1, "West", 1.0, 1.0), (2, "East", 3.0, 1.0), (3, "East too", 3.0, 1.0), (4, "At sea", 9.0, 0.5), (5, "Nowhere", None, None)]
    got = K.location_catchments(spark.createDataFrame(places, "ga_location_id long, city string, longitude double, latitude double"), coast).collect()
    areas = {(r["ga_location_id"], r["city"], r["x"]): _area(r["geometry"]) for r in got}
    assert areas == {(1, "West", 1.0): pytest.approx(4), (2, "East", 3.0): pytest.approx(4), (3, "East too", 3.0): pytest.approx(4), (None, None, 9.0): pytest.approx(1)}


def test_sectors_from_postcode_positions(spark):
    rows = [("AB1 1AA", 0.5, 1.0), ("AB1 1AB", 0.5, 1.0), ("AB1 1AC", 1.5, 1.0), ("AB1 2AA", 3.0, 1.0)]
    centres = K.sector_centroids(spark.createDataFrame(rows, "postcode string, longitude double, latitude double"))
    got = {r["post_sector"]: (r["longitude"], r["latitude"]) for r in centres.collect()}
    assert got == {"AB1 1": (1.0, 1.0), "AB1 2": (3.0, 1.0)}
    land = spark.createDataFrame([(_ring((0, 0), (4, 0), (4, 2), (0, 2)),)], f"geometry {POLYGONS}")
    sectors = K.postcode_sector_polygons(centres, land)
    assert {r["post_sector"]: _area(r["geometry"]) for r in sectors.collect()} == {"AB1 1": pytest.approx(4), "AB1 2": pytest.approx(4)}
    zones = spark.createDataFrame([("E1", _ring((1, 0.5), (5, 0.5), (5, 1), (1, 1)))], f"geo_id string, geometry {POLYGONS}")
    shares = K.sector_crosswalk(sectors, zones)
    assert {r["post_sector"]: r["area_pct"] for r in shares.collect()} == {"AB1 1": pytest.approx(1 / 3), "AB1 2": pytest.approx(2 / 3)}
    facts = spark.createDataFrame([("E1", "n", 30.0), ("E9", "n", 7.0)], "geo_id string, name string, value double")
    assert {r["post_sector"]: r["value"] for r in K.facts_by_sector(facts, shares).collect()} == {"AB1 1": pytest.approx(10), "AB1 2": pytest.approx(20)}


def test_postcodes_outside_their_small_area(spark):
    areas = spark.createDataFrame([("E1", _ring((0, 0), (10, 0), (10, 10), (0, 10))), ("E2", _ring((10, 0), (20, 0), (20, 10), (10, 10)))], f"geo_id string, geometry {POLYGONS}")
    points = [("right", 5, 5), ("wrong", 15, 5), ("edge", 10, 5), ("outside", 50, 50), ("unknown", 5, 6), ("unplaced", 0, 0)]
    directory = [("right", "E1"), ("wrong", "E1"), ("edge", "E1"), ("outside", None), ("unplaced", "E1")]
    got = K.postcode_zone_check(spark.createDataFrame(points, "postcode string, easting long, northing long"),
                                spark.createDataFrame(directory, "pcd7 string, lsoa11cd string"), areas).collect()
    assert {tuple(r) for r in got} == {("wrong", "E1", "E2"), ("edge", "E1", None), ("unknown", None, "E1")}


def test_segments_on_maps_and_in_catchments(spark):
    shape = _ring((0, 0), (1, 0), (1, 1))
    zones = spark.createDataFrame([(g, g.lower(), shape) for g in ("E1", "E2", "E3", "E4")], f"geo_id string, geo_name string, geometry {POLYGONS}")
    segments = spark.createDataFrame([("E1", 1, ""), ("E2", 2, ""), ("E3", 1, ""), ("E5", None, None)], "geo_id string, cluster int, cluster_name string")
    assert {tuple(r) for r in S.cluster_sizes(segments).collect()} == {(1, 2), (2, 1)}
    layer = {r["geo_id"]: (r["cluster"], r["colour"]) for r in S.segment_map_layer(zones, segments).collect()}
    assert layer["E1"] == layer["E3"] != layer["E2"] and layer["E4"] == (None, None)
    rates = spark.createDataFrame([("E1", "n", 0.5), ("E3", "n", None), ("E2", "n", 0.1), ("E5", "n", 9.0)], "geo_id string, name string, rate double")
    z = spark.createDataFrame([("E1", "n", 1.0), ("E3", "n", 2.0), ("E2", "n", -1.0)], "geo_id string, name string, z double")
    assert {tuple(r) for r in S.cluster_profiles(segments, rates, z).collect()} == {(1, "n", 2, 0.5, 1.5), (2, "n", 1, 0.1, -1.0)}
    facts = spark.createDataFrame([("E1", K.RESIDENTS, 100.0), ("E2", K.RESIDENTS, 300.0), ("E3", K.RESIDENTS, 200.0)], "geo_id string, name string, value double")
    weights = spark.createDataFrame([("E1", 7, 1.0), ("E2", 7, 0.5), ("E3", 7, 0.25)], "geo_id string, ga_location_id long, area_pct double")
    assert {tuple(r) for r in S.catchment_segment_mix(facts, segments, weights).collect()} == {(7, 1, 150.0, 0.5), (7, 2, 150.0, 0.5)}
    directory = spark.createDataFrame([("E1", "D1"), ("E2", "D1"), ("E4", "D1"), ("E3", "D2")], "lsoa11cd string, ladcd string")
    table = {r["geo_id"]: (r["value"], r["class"]) for r in S.choropleth_table(zones, facts, directory, "D1", n_classes=2).collect()}
    assert table == {"E1": (100.0, 1), "E2": (300.0, 2), "E4": (None, None)}


def test_sectors_keep_their_cells_when_centres_round_differently(spark):
    """Made up: centres that come out a little different each time they are worked out, as averages may."""
    jitter = F.udf(lambda: random.random() * 1e-9, "double").asNondeterministic()
    centres = spark.createDataFrame([("AA1 1", 1.0, 1.0), ("AA1 2", 3.0, 1.0), ("AA1 3", 2.0, 3.0)], "post_sector string, longitude double, latitude double")
    square = [[[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]]]
    land = spark.createDataFrame([(square,)], "geometry array<array<array<struct<x:double,y:double>>>>")
    sectors = K.postcode_sector_polygons(centres.withColumn("longitude", F.col("longitude") + jitter()), land)
    assert {r["post_sector"] for r in sectors.collect()} == {"AA1 1", "AA1 2", "AA1 3"}


def test_cells_of_few_megabytes_are_worked_out_in_many_tasks(spark):
    sites = spark.createDataFrame([(float(x), float(y) + x % 2 / 3) for x in range(20) for y in range(20)], "x double, y double")
    cells = voronoi_cells(sites, (-1.0, -1.0, 21.0, 21.0))
    assert len([f for f in cells.inputFiles() if "/site_cells-" in f]) > 1 and cells.count() == 400
