"""Physical plan checks: the shapes that decide how the jobs scale."""

from pyspark.sql import functions as F

from arealink.operators.spatial import points_in_polygons, polygon_pairs
from arealink.plans import census as C
from arealink.plans import traffic as T
from arealink.sources.tables import read_dictionary, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        fresh = df.select("*")
        return fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", prev)


def test_traffic_report_pushes_filters_and_stays_in_the_jvm(spark, sf001):
    sessions, catalogue = read_table(spark, sf001, "traffic_sessions"), read_table(spark, sf001, "view_catalogue")
    p = plan(T.traffic_report(sessions, catalogue))
    assert "EqualTo(country,United Kingdom)" in p and "GreaterThanOrEqual(ts" in p
    assert not any(n in p for n in PYTHON_NODES + PAIR_NODES)
    assert "SortAggregate" not in p


def test_census_merge_has_no_python_and_no_single_partition_step(spark, sf001):
    lines = read_table(spark, sf001, "census_lines")
    d = C.census_dictionary(read_dictionary(spark, sf001))
    merged = C.merged_facts_2011(lines, d, read_table(spark, sf001, "postcode_directory"))
    p = plan(merged.groupBy("geo_id").pivot("name", C.variable_order(d)).agg(F.first("value")))
    assert not any(n in p for n in PYTHON_NODES + PAIR_NODES)
    assert "SinglePartition" not in p
    assert "StringStartsWith(path,2011/scotland/)" in p and "StringStartsWith(path,2011/england_wales/)" in p


def test_spatial_joins_are_equi_joins_on_tiles(spark, sf001):
    shapes = read_table(spark, sf001, "area_shapes").where("layer = 'lsoa'").select(
        F.col("geo_code").alias("id"), "geometry")
    pts = read_table(spark, sf001, "postcode_points").select("postcode", "easting", "northing")
    p1 = plan(points_in_polygons(pts, "postcode", "easting", "northing", shapes, "id", cell=5000.0))
    p2 = plan(polygon_pairs(shapes, "id", shapes.withColumnRenamed("id", "id2"), "id2", cell=5000.0))
    for p in (p1, p2):
        assert not any(n in p for n in PAIR_NODES)
        assert "HashJoin" in p or "SortMergeJoin" in p


def test_geometries_of_pairs_are_not_broadcast(spark):
    """Made up: two small squares, whose files are small enough to broadcast."""
    square = "array(array(array(named_struct('x', 0D, 'y', 0D), named_struct('x', 1D, 'y', 0D), named_struct('x', 1D, 'y', 1D), named_struct('x', 0D, 'y', 0D))))"
    shapes = spark.range(2).select("id", F.expr(square).alias("geometry"))
    pairs = polygon_pairs(shapes, "id", shapes.withColumnRenamed("id", "id2"), "id2", cell=5.0)
    broadcast = [line for line in plan(pairs).splitlines() if "BroadcastExchange" in line or "BroadcastHashJoin" in line]
    assert pairs.count() == 4 and plan(pairs).count("SortMergeJoin") == 2 and len(broadcast) <= 2
