"""Rates, z-scores, quantile classes and k-means on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealink.operators.tables import dense_row_ids, quantile_breaks
from arealink.plans import segments as S

FACTS = "geo_id string, name string, value double"


def test_per_capita_and_z_scores(spark):
    facts = spark.createDataFrame([
        ("A", "variable_all_usual_residents", 10.0), ("A", "f", 1.0), ("A", "g", 5.0),
        ("B", "variable_all_usual_residents", 10.0), ("B", "f", 2.0), ("B", "g", 5.0),
        ("C", "variable_all_usual_residents", 10.0), ("C", "f", 3.0), ("C", "g", 5.0),
        ("D", "variable_all_usual_residents", 0.0), ("D", "f", 3.0), ("D", "g", None),
    ], FACTS)
    rates = S.per_capita_rates(facts)
    got = {(r["geo_id"], r["name"]): r["rate"] for r in rates.collect()}
    assert got[("A", "f")] == pytest.approx(0.1) and got[("D", "f")] is None and got[("D", "g")] is None
    z = {(r["geo_id"], r["name"]): r["z"] for r in S.standardized_features(rates).collect()}
    assert [z[(k, "f")] for k in "ABC"] == pytest.approx([-1, 0, 1])
    assert [z[(k, "g")] for k in "ABC"] == [0.0, 0.0, 0.0]
    exempt = {(r["geo_id"], r["name"]): r["rate"] for r in S.per_capita_rates(facts, exempt=["g"]).collect()}
    assert exempt[("A", "g")] == 5.0


def test_quantile_classes(spark):
    facts = spark.createDataFrame([(k, "n", v) for k, v in zip("ABCDE", [1.0, 2.0, 4.0, 8.0, None])], FACTS)
    assert quantile_breaks(facts.select("value"), "value", 4) == pytest.approx([1.75, 3.0, 5.0])
    got = {r["geo_id"]: r["class"] for r in S.measure_quantile_classes(facts, "n").collect()}
    assert got == {"A": 1, "B": 2, "C": 3, "D": 4, "E": None}


def test_dense_row_ids_follow_order_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    got = dense_row_ids(df, ["v"], "rid").collect()
    assert sorted((r["rid"], r["v"]) for r in got) == [(i + 1, i) for i in range(1000)]


def _kmeans_law(points, labels):
    means = {c: points[labels == c].mean(axis=0) for c in set(labels)}
    for p, c in zip(points, labels):
        own = ((p - means[c]) ** 2).sum()
        best = min(((p - m) ** 2).sum() for m in means.values())
        assert own <= best * (1 + 1e-6) + 1e-12


def test_kmeans_recovers_planted_clusters_and_is_stable(spark):
    rng = np.random.default_rng(3)
    centres = rng.uniform(-20, 20, size=(4, 3))
    rows = []
    for i in range(200):
        c = centres[i % 4] + rng.normal(0, 0.3, size=3)
        rows += [(f"a{i:03d}", f"f{j}", float(c[j])) for j in range(3)]
    z = spark.createDataFrame(rows, "geo_id string, name string, z double")
    seg = S.kmeans_segments(z, k=4, seed=42)
    got = {r["geo_id"]: r["cluster"] for r in seg.collect()}
    planted = {f"a{i:03d}": i % 4 for i in range(200)}
    pairs = {(planted[g], got[g]) for g in got}
    assert len(pairs) == 4
    pts = np.array([[v for (_, _, v) in rows[3 * i:3 * i + 3]] for i in range(200)])
    _kmeans_law(pts, np.array([got[f"a{i:03d}"] for i in range(200)]))
    again = {r["geo_id"]: r["cluster"] for r in S.kmeans_segments(z, k=4, seed=42).collect()}
    assert again == got


def test_clustering_rounds_of_few_areas_take_one_task(spark):
    rows = [(f"a{i}", n, float((i * step) % 17)) for i in range(60) for n, step in (("f", 3), ("g", 5))]
    z = spark.createDataFrame(rows, "geo_id string, name string, z double")
    spark.sparkContext.setJobGroup("clustering", "rounds")
    S.kmeans_segments(z, k=3)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("clustering") for s in tracker.getJobInfo(j).stageIds]
    rounds = [s for s in stages if s and "KMeans" in s.name]
    assert rounds and all(s.numTasks == 1 for s in rounds)


def test_incomplete_areas_get_null_cluster(spark):
    rows = [(f"a{i}", n, float(i % 3) if not (i == 0 and n == "g") else None) for i in range(12) for n in ("f", "g")]
    z = spark.createDataFrame(rows, "geo_id string, name string, z double")
    got = {r["geo_id"]: r["cluster"] for r in S.kmeans_segments(z, k=3).collect()}
    assert got["a0"] is None and all(got[f"a{i}"] is not None for i in range(1, 12))
    assert S.cluster_colours(12) == sorted(set(S.cluster_colours(12)), key=S.cluster_colours(12).index)


def test_segment_traffic_index_splits_sessions_by_residents(spark):
    """Made up: place 1 is half segment 1, place 2 all segment 2, place 3 has nobody to split by."""
    mix = spark.createDataFrame([(1, 1, 50.0, 0.5), (1, 2, 50.0, 0.5), (2, 2, 300.0, 1.0), (3, 3, 0.0, None)], "ga_location_id long, cluster int, residents double, share double")
    sessions = spark.createDataFrame([("v", 1, 20), ("v", 2, 30), ("v", 3, 99), ("w", 3, 5), ("z", 2, 0), ("z", 9, 7)], "view_id string, ga_location_id long, sessions long")
    got = {(r["view_id"], r["cluster"]): tuple(r)[2:] for r in S.segment_traffic_index(sessions, mix).collect()}
    assert got == {("v", 1): pytest.approx((10, 0.2, 0.125, 160)), ("v", 2): pytest.approx((40, 0.8, 0.875, 100 * 0.8 / 0.875)), ("z", 2): (0, None, 0.875, None)}


def test_postcode_segments_keep_every_postcode(spark, scratch):
    directory = spark.createDataFrame([("AA1 1AA", None, "E1"), ("AA1 1AB", 201001, "E1"), ("AA1 1AC", None, None), ("AA1 1AD", None, "E2"), ("AA1 1AE", None, "E9")],
                                      "pcd7 string, doterm int, lsoa11cd string")
    segments = spark.createDataFrame([("E1", 3, "Towns"), ("E2", None, None), (None, 4, "Nowhere")], "geo_id string, cluster int, cluster_name string")
    regions = spark.createDataFrame([("E1", "R1", "North"), ("E1", "R2", "South"), ("E2", None, None), (None, "R9", "None")], "geo_id string, region_code string, region_name string")
    got = {tuple(r) for r in S.postcode_segments(directory, segments, regions, f"{scratch}/lookup").collect()}
    assert got == {
        ("AA1 1AA", True, "E1", 3, "Towns", "R1", "North"), ("AA1 1AA", True, "E1", 3, "Towns", "R2", "South"),
        ("AA1 1AB", False, "E1", 3, "Towns", "R1", "North"), ("AA1 1AB", False, "E1", 3, "Towns", "R2", "South"),
        ("AA1 1AC", True, None, None, None, None, None), ("AA1 1AD", True, "E2", None, None, None, None), ("AA1 1AE", True, "E9", None, None, None, None)}
    assert spark.read.parquet(f"{scratch}/lookup").count() == 7
