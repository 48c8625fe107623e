"""Visitors by small area, visits against expectation, drivers, segment drift and catchment accuracy, on made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealink.operators.spatial import planar_area
from arealink.operators.voronoi import nearest_sites
from arealink.plans import audience as A
from arealink.plans import catchments as K
from arealink.plans import segments as S

RESIDENTS = "variable_all_usual_residents"
SESSIONS = "view_id string, ga_location_id long, sessions long"
FACTS = "geo_id string, name string, value double"


def _by_key(df, keys=2):
    return {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}


def test_area_traffic_follows_residents(spark):
    crosswalk = spark.createDataFrame([("E1", 1, 1.0), ("E2", 1, 0.5), ("E2", 2, 0.5), ("E3", 1, 1.0), ("E4", 3, 1.0), ("E1", None, 0.2)],
                                      "geo_id string, ga_location_id long, area_pct double")
    facts = spark.createDataFrame([("E1", RESIDENTS, 100.0), ("E2", RESIDENTS, 600.0), ("E3", RESIDENTS, 0.0), ("E4", RESIDENTS, None), ("E1", "other", 9.0)], FACTS)
    sessions = spark.createDataFrame([("v", 1, 80), ("v", 2, 10), ("v", 3, 99), ("w", 2, 0), ("x", 3, 5)], SESSIONS)
    assert _by_key(A.area_traffic(sessions, crosswalk, facts)) == {
        ("v", "E1"): pytest.approx((20, 100, 200)), ("v", "E2"): pytest.approx((70, 600, 1000 * 70 / 600)), ("w", "E2"): (0, 600, 0)}


def test_traffic_potential_adds_up_to_the_sessions(spark):
    mix = spark.createDataFrame([(1, 1, 50.0, 0.5), (1, 2, 50.0, 0.5), (2, 2, 100.0, 1.0), (2, 3, 0.0, 0.0), (3, 3, 0.0, None)],
                                "ga_location_id long, cluster int, residents double, share double")
    places = spark.createDataFrame([(1, "Aby"), (2, "Bey"), (3, "Cey")], "ga_location_id long, city string")
    sessions = spark.createDataFrame([("v", 1, 20), ("v", 2, 50), ("v", 3, 9), ("w", 2, 0)], SESSIONS)
    # Segment 1: 10 visits by 50 people; segment 2: 60 by 150.
    assert _by_key(A.traffic_potential(sessions, mix, places)) == {
        ("v", 1): pytest.approx(("Aby", 20, 100, 30, 100 * 20 / 30)), ("v", 2): pytest.approx(("Bey", 50, 100, 40, 125)),
        ("w", 2): ("Bey", 0, 100, 0, None)}


def test_traffic_drivers_match_numpy(spark):
    rng = np.random.default_rng(5)
    people, share, visits = rng.integers(50, 900, 40), 0.3 + rng.random(40) * 1e-5, rng.integers(0, 300, 40)
    rows = []
    for i in range(40):
        rows += [(i, RESIDENTS, float(people[i]), 1.0), (i, "varied", 0.0, float(share[i])), (i, "same", 0.0, 0.25), (i, "rare", 0.0, 0.1 * i if i < 2 else None)]
    rows += [(90, RESIDENTS, 0.0, None), (90, "varied", 3.0, None), (91, "varied", 3.0, 0.9)]
    residents = spark.createDataFrame(rows, "ga_location_id long, name string, value double, share double")
    sessions = spark.createDataFrame([(v, i, int(n) * k) for v, k in (("v", 1), ("twice", 2)) for i, n in enumerate(visits)] + [("v", 90, 7), ("v", 91, 7), ("lost", 90, 1)], SESSIONS)
    got = _by_key(A.traffic_drivers(sessions, residents))
    cov = np.cov(visits / people, share, aweights=people)
    want = cov[0, 1] / np.sqrt(cov[0, 0] * cov[1, 1])
    assert got == {(v, name): result for v in ("v", "twice") for name, result in (("varied", (40, pytest.approx(want, abs=1e-7))), ("same", (40, None)), ("rare", (2, None)))}


def test_segment_drift_keeps_the_meaning_of_segments(spark):
    def facts(rates, extra):
        return spark.createDataFrame([r for k, (f, g) in rates.items() for r in ((k, RESIDENTS, 100.0), (k, "f", f), (k, "g", g), (k, extra, 1.0))], FACTS)

    then = facts({"A": (1.0, 5.0), "B": (3.0, 5.0), "C": (20.0, 5.0), "D": (22.0, 5.0), "E": (22.0, 5.0)}, "only_2011")
    now = facts({"A": (1.0, 5.0), "B": (21.0, 5.0), "C": (20.0, 9.0), "D": (None, 5.0), "N": (0.0, 5.0)}, "only_2021")
    segments = spark.createDataFrame([("A", 1), ("B", 1), ("C", 2), ("D", 2), ("E", None)], "geo_id string, cluster int")
    assert _by_key(S.segment_drift(segments, then, now), 1) == {
        ("A",): (1, 1, 1), ("B",): (1, 1, 2), ("C",): (2, 2, 2), ("D",): (2, 2, None), ("E",): (None, 2, None), ("N",): (None, None, 1)}


def test_nearest_sites_match_all_distances(spark):
    rng = np.random.default_rng(8)
    sites = np.vstack([rng.random((60, 2)), 0.5 + rng.random((60, 2)) * 0.01, [[2.0, 0.0], [2.0, 2.0]]])
    points = np.vstack([rng.random((400, 2)), 0.5 + rng.random((100, 2)) * 0.01, sites[:5], [[3.0, 1.0], [-4.0, 9.0]]])
    table = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "point long, x double, y double")
    where = spark.createDataFrame([(float(x), float(y)) for x, y in np.vstack([sites, sites[:9]])], "x double, y double")
    got = {(r["point"], r["site_x"], r["site_y"]) for r in nearest_sites(table, where).collect()}
    apart = ((points[:, None] - sites[None]) ** 2).sum(axis=2)
    i, j = np.nonzero(apart == apart.min(axis=1, keepdims=True))
    assert got == {(int(a), float(sites[b, 0]), float(sites[b, 1])) for a, b in zip(i, j)}
    assert len(got) == len(points) + 1


def test_apportion_accuracy_counts_people_where_postcodes_lie(spark):
    places = spark.createDataFrame([(1, "Aby", 0.0, 0.0), (2, "Bey", 4.0, 0.0), (3, "Bey East", 4.0, 0.0), (4, "Far", 90.0, 9.0)], "ga_location_id long, city string, longitude double, latitude double")
    facts = spark.createDataFrame([("E1", RESIDENTS, 90.0), ("E2", RESIDENTS, 40.0), ("E3", RESIDENTS, 7.0)], FACTS)
    counts = spark.createDataFrame([(1, RESIDENTS, 50.0), (2, RESIDENTS, 40.0), (1, "f", 1.0)], "ga_location_id long, name string, value double")
    directory = spark.createDataFrame([("P1", None, 0, "E1"), ("P2", None, 0, "E1"), ("P3", None, 0, "E1"), ("P4", None, 0, "E2"), ("P5", 201001, 0, "E2"), ("P6", None, 1, "E2"), ("P7", None, 0, "E3"), ("P8", None, 0, None)],
                                      "pcd7 string, doterm int, usertype int, lsoa11cd string")
    # P4 is as far from place 1 as from the two places that share a point; P7 has no location.
    latlon = spark.createDataFrame([("P1", 0.1, 0.0), ("P2", 0.2, 0.5), ("P3", 3.9, 0.0), ("P4", 2.0, 0.0), ("P5", 0.0, 0.0), ("P6", 0.0, 0.0), ("P8", 0.0, 0.0)], "postcode string, longitude double, latitude double")
    got = _by_key(K.apportion_accuracy(places, counts, facts, directory, latlon), 1)
    third = 40 / 3
    assert got == {(1,): pytest.approx(("Aby", 50, 60 + third, (60 + third) / 50)), (2,): pytest.approx(("Bey", 40, 15 + third, (15 + third) / 40)),
                   (3,): ("Bey East", 0, pytest.approx(15 + third), None), (4,): ("Far", 0, 0, None)}


def test_segment_patches_join_neighbours_of_one_segment(spark, scratch):
    def box(x, y, w=1, h=1):
        return [[[(float(px), float(py)) for px, py in ((x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y))]]]

    # B touches A along part of an edge, C touches B at a corner, D crosses C without a corner in it; E and F lie apart.
    shapes = {"A": box(0, 0), "B": box(1, 0.5), "C": box(2, 1.5, 3), "D": box(3, 1, 1, 3), "E": box(9, 9), "F": box(2, 0.5), "G": box(1, -0.5)}
    layer = spark.createDataFrame(list(shapes.items()), "geo_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    segments = spark.createDataFrame([(k, 1) for k in "ABCDEH"] + [("F", 2), ("G", None)], "geo_id string, cluster int")
    facts = spark.createDataFrame([(k, RESIDENTS, 10.0) for k in "ABCDEFGH"], FACTS)
    got = _by_key(S.segment_patches(segments, facts, layer, f"{scratch}/patches", tile=2.0), 1)
    assert got == {**{(k,): (1, "A", 4, 40) for k in "ABCD"}, ("E",): (1, "E", 1, 10), ("F",): (2, "F", 1, 10), ("H",): (1, "H", 1, 10)}
    outlines = spark.read.parquet(f"{scratch}/patches").select("patch_id", planar_area(F.col("geometry")).alias("area"))
    assert _by_key(outlines, 1) == {("A",): pytest.approx((7,)), ("E",): pytest.approx((1,)), ("F",): pytest.approx((1,))}
