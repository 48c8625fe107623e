"""Geodemographic segmentation: rates, z-scores, k-means and segment summaries.

Long facts (geo_id, name, value) become per-capita rates by dividing by the
area's resident population (a window over the area, one shuffle by area),
then z-scores with per-variable means and sample deviations (a small
aggregate joined back).  Areas are clustered with MLlib k-means on the
z-score vectors; clusters are renumbered by their smallest member id so the
labels do not depend on MLlib's internal order.
"""

from __future__ import annotations

import colorsys
import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealink.operators.spatial import dissolve, neighbours
from arealink.operators.tables import classify, components, quantile_breaks, share_of_group
from arealink.plans.census import RESIDENTS, child_parent_pairs
from arealink.session import written

DEFAULT_K = 12
DEFAULT_MAX_ITER = 1000
DEFAULT_SEED = 42
#: Areas that one task of a clustering round compares with all centres, in well under a second.
AREAS_PER_TASK = 10_000
#: Centres that move less than this stand still.  Sums arrive in any order and round differently each time, by
#: less than 1e-12; one area that changes its cluster moves two centres by more than this, even among 10 million.
SETTLED = 1e-9


def per_capita_rates(facts: DataFrame, denominator: str = RESIDENTS,
                     exempt: Sequence[str] = ()) -> DataFrame:
    """Each measure over the area's denominator value: (geo_id, name, rate).

    Division by zero, by a null or by a missing denominator gives null;
    exempt names keep their value.
    """
    w = Window.partitionBy("geo_id")
    denom = F.max(F.when(F.col("name") == denominator, F.col("value"))).over(w)
    rated = facts.withColumn("_denom", denom).where(F.col("name") != denominator)
    rate = F.try_divide(F.col("value"), F.col("_denom"))
    if exempt:
        rate = F.when(F.col("name").isin(*exempt), F.col("value")).otherwise(rate)
    return rated.select("geo_id", "name", rate.alias("rate"))


def standardized_features(rates: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Z-scores per variable (sample deviation); 0 where the deviation is 0 or undefined.

    Means and deviations are those of ``basis``, other rates of the same variables, if given.
    """
    stats = (rates if basis is None else basis).groupBy("name").agg(F.avg("rate").alias("_mean"), F.stddev_samp("rate").alias("_sd"))
    joined = rates.join(F.broadcast(stats), "name")
    z = F.when(F.col("rate").isNull(), F.lit(None).cast("double")).when(
        F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(0.0)).otherwise(
        (F.col("rate") - F.col("_mean")) / F.col("_sd"))
    return joined.select("geo_id", "name", z.alias("z"))


def feature_vectors(z: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per area with its z-scores in ``names`` order; complete rows only get a vector."""
    wide = z.groupBy("geo_id").pivot("name", list(names)).agg(F.first("z"))
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(f"`{n}`").isNotNull()
    wide = wide.withColumn("_complete", complete)
    assembler = VectorAssembler(inputCols=list(names), outputCol="features", handleInvalid="keep")
    return assembler.transform(wide).select("geo_id", "_complete", "features")


def kmeans_segments(z: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                    seed: int = DEFAULT_SEED, partitions: int | None = None) -> DataFrame:
    """Cluster areas on their z-score vectors: (geo_id, cluster), cluster 1..k or null.

    The input is put in a fixed partitioning and order first, so repeated runs
    give the same labels.  Iteration runs until no area changes its cluster, or
    to the cap; areas with any missing z-score get a null cluster.
    """
    names = sorted(r["name"] for r in z.select("name").distinct().collect())
    # Written, the vectors are made once, and each round's tasks know nothing of the steps before.
    vec = written(feature_vectors(z, names), "feature_vectors")
    complete = vec.where("_complete")
    # Every round hears from every task, so there are only as many tasks as the areas keep busy.
    most = int(z.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = partitions or min(most, max(1, math.ceil(complete.count() / AREAS_PER_TASK)))
    ready = complete.repartition(n, "geo_id").sortWithinPartitions("geo_id").persist(StorageLevel.MEMORY_AND_DISK)
    distinct_points = ready.select(vector_to_array("features").alias("v")).distinct().count()
    if distinct_points == 0:
        return vec.select("geo_id", F.lit(None).cast("int").alias("cluster"))
    if distinct_points == 1:
        return vec.select("geo_id", F.when(F.col("_complete"), F.lit(1)).cast("int").alias("cluster"))
    k = min(k, distinct_points)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=SETTLED, featuresCol="features",
                   predictionCol="_pred").fit(ready)
    assigned = model.transform(ready).select("geo_id", "_pred")
    order = assigned.groupBy("_pred").agg(F.min("geo_id").alias("_first"))
    renumber = order.select("_pred", F.row_number().over(Window.orderBy("_first")).alias("cluster"))
    labelled = assigned.join(F.broadcast(renumber), "_pred").select("geo_id", F.col("cluster").cast("int"))
    return vec.select("geo_id").join(labelled, "geo_id", "left")


def segment_areas(facts: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                  seed: int = DEFAULT_SEED, path: str | None = None) -> DataFrame:
    """Segmentation of every area of ``facts``: (geo_id, cluster, cluster_name)."""
    z = standardized_features(per_capita_rates(facts))
    clusters = kmeans_segments(z, k, max_iter, seed)
    areas = facts.select("geo_id").distinct()
    out = areas.join(clusters, "geo_id", "left").select(
        "geo_id", "cluster", F.when(F.col("cluster").isNotNull(), F.lit("")).alias("cluster_name"))
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    return out


def label_segments(segments: DataFrame, names: DataFrame, path: str | None = None) -> DataFrame:
    """The segmentation with the names an analyst gave its clusters: (geo_id, cluster, cluster_name).

    ``names`` has cluster and cluster_name.  Clusters without a name, and areas without a cluster,
    have none.  Fails if a cluster has two names.
    """
    given = names.select("cluster", "cluster_name").where("cluster is not null").distinct()
    twice = given.groupBy("cluster").count().where("count > 1").orderBy("cluster").collect()
    if twice:
        raise ValueError("clusters with more than one name: " + ", ".join(str(r["cluster"]) for r in twice))
    out = segments.select("geo_id", "cluster").join(given, "cluster", "left").select("geo_id", "cluster", "cluster_name")
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    return out


def cluster_sizes(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def cluster_profiles(segments: DataFrame, rates: DataFrame, z: DataFrame) -> DataFrame:
    """Mean rate and mean z-score of every variable per cluster."""
    members = segments.where(F.col("cluster").isNotNull()).select("geo_id", "cluster")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_areas"))
    both = rates.join(z, ["geo_id", "name"], "full")
    prof = both.join(members, "geo_id").groupBy("cluster", "name").agg(
        F.avg("rate").alias("mean_rate"), F.avg("z").alias("mean_z"))
    return prof.join(sizes, "cluster").select("cluster", "name", "n_areas", "mean_rate", "mean_z")


def _nearest_cluster(z: DataFrame, centres: DataFrame, column: str) -> DataFrame:
    """The cluster whose centre is nearest to each area's z-scores; none for an area that lacks one of them."""
    apart = z.join(F.broadcast(centres), "name").groupBy("geo_id", "cluster").agg(
        F.sum(F.pow(F.col("z") - F.col("centre"), 2)).alias("_apart"), F.count("z").alias("_known"), F.max("variables").alias("_all"))
    return apart.where(F.col("_known") == F.col("_all")).groupBy("geo_id").agg(F.min_by("cluster", F.struct("_apart", "cluster")).alias(column))


def segment_drift(segments: DataFrame, facts: DataFrame, later_facts: DataFrame) -> DataFrame:
    """Areas of a later census placed in the segments of an earlier one.

    ``segments`` is the segmentation of ``facts``, the 2011 counts; ``later_facts`` are those of 2021.
    Both are compared on the variables they share, measured against the spread of 2011, so that a segment
    means the same in both years.  An area that is now nearest to another segment's centre than in 2011
    has changed.  (geo_id, cluster, nearest_2011, nearest_2021), one row per area of either census.
    """
    shared = facts.select("name").distinct().join(later_facts.select("name").distinct(), "name")
    basis = per_capita_rates(facts).join(F.broadcast(shared), "name", "left_semi")
    z = standardized_features(basis)
    later = standardized_features(per_capita_rates(later_facts), basis)
    members = segments.where("cluster is not null").select("geo_id", "cluster")
    centres = z.join(members, "geo_id").groupBy("cluster", "name").agg(F.avg("z").alias("centre"))
    # A row per cluster and variable: at most a few thousand, whatever the number of areas.
    centres = written(centres.join(centres.groupBy("cluster").agg(F.count(F.lit(1)).alias("variables")), "cluster"), "cluster_centres")
    areas = facts.select("geo_id").union(later_facts.select("geo_id")).distinct()
    return (areas.join(members, "geo_id", "left").join(_nearest_cluster(z, centres, "nearest_2011"), "geo_id", "left")
            .join(_nearest_cluster(later, centres, "nearest_2021"), "geo_id", "left")
            .select("geo_id", "cluster", "nearest_2011", "nearest_2021"))


def segment_patches(segments: DataFrame, facts: DataFrame, shapes: DataFrame, path: str | None = None, tile: float = 20000.0) -> DataFrame:
    """Neighbouring areas of one segment joined into patches: (geo_id, cluster, patch_id, areas, residents).

    ``shapes`` holds the areas' valid geometries; areas that share at least a corner are neighbours, and one
    without a shape is a patch of its own.  A patch is named after its smallest area.  ``path`` gets a map
    layer with one outline per patch.
    """
    members = segments.where("cluster is not null").select("geo_id", "cluster")
    placed = written(shapes.select("geo_id", "geometry").join(members, "geo_id"), "segment_shapes")
    groups = components(neighbours(placed, "geo_id", "cluster")).select(F.col("id").alias("geo_id"), F.col("component").alias("patch_id"))
    people = facts.where(F.col("name") == RESIDENTS).select("geo_id", F.col("value").alias("_residents"))
    areas = written(members.join(groups, "geo_id", "left").join(people, "geo_id", "left")
                    .select("geo_id", "cluster", F.coalesce("patch_id", "geo_id").alias("patch_id"), "_residents"), "patch_members")
    if path:
        layer = dissolve(placed.select("geo_id", "geometry").join(areas.select("geo_id", "patch_id", "cluster"), "geo_id"), ["patch_id", "cluster"], tile)
        layer.write.mode("overwrite").parquet(path)
    sizes = areas.groupBy("patch_id").agg(F.count(F.lit(1)).alias("areas"), F.sum("_residents").alias("residents"))
    return areas.join(sizes, "patch_id").select("geo_id", "cluster", "patch_id", "areas", "residents")


def cluster_colours(k: int) -> list[str]:
    """``k`` distinct #rrggbb colours spread around the hue circle."""
    out = []
    for i in range(k):
        r, g, b = colorsys.hsv_to_rgb(i / k, 0.65, 0.85)
        out.append("#{:02x}{:02x}{:02x}".format(int(r * 255), int(g * 255), int(b * 255)))
    return out


def segment_map_layer(zones: DataFrame, segments: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Prepared zones with their cluster, name and colour (nulls where unassigned)."""
    spark = zones.sparkSession
    palette = spark.createDataFrame(list(enumerate(cluster_colours(k), start=1)), "cluster int, colour string")
    seg = segments.select("geo_id", "cluster", "cluster_name").join(F.broadcast(palette), "cluster", "left")
    return zones.select("geo_id", "geo_name", "geometry").join(seg, "geo_id", "left").select(
        "geo_id", "geo_name", "geometry", "cluster", "cluster_name", "colour")


def measure_quantile_classes(facts: DataFrame, name: str = RESIDENTS, n_classes: int = 4) -> DataFrame:
    """Quantile class of one measure for every area that has a row for it."""
    rows = facts.where(F.col("name") == name).select("geo_id", "value")
    breaks = quantile_breaks(rows, "value", n_classes)
    return rows.select("geo_id", "value", classify(F.col("value"), breaks).alias("class"))


def choropleth_table(zones: DataFrame, facts: DataFrame, directory: DataFrame, district: str,
                     measure: str = RESIDENTS, n_classes: int = 4) -> DataFrame:
    """One district's prepared zones with a measure and its within-district class."""
    pairs = child_parent_pairs(directory, "lsoa11cd", "ladcd").where(F.col("_parent") == district)
    z = zones.join(pairs, zones["geo_id"] == pairs["_child"], "left_semi").select("geo_id", "geo_name", "geometry")
    vals = facts.where(F.col("name") == measure).select("geo_id", "value")
    joined = z.join(vals, "geo_id", "left")
    breaks = quantile_breaks(joined.select("value"), "value", n_classes)
    return joined.select("geo_id", "geo_name", "geometry", "value",
                         classify(F.col("value"), breaks).alias("class"))


def catchment_segment_mix(facts: DataFrame, segments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Apportioned residents per catchment and segment, with each segment's share."""
    res = facts.where(F.col("name") == RESIDENTS).select("geo_id", F.col("value").alias("res"))
    seg = segments.where(F.col("cluster").isNotNull()).select("geo_id", "cluster")
    xw = crosswalk.select("geo_id", "ga_location_id", "area_pct")
    per = res.join(seg, "geo_id").join(xw, "geo_id").groupBy("ga_location_id", "cluster").agg(
        F.sum(F.col("res") * F.col("area_pct")).alias("residents"))
    tot = per.groupBy("ga_location_id").agg(F.sum("residents").alias("_t"))
    return per.join(tot, "ga_location_id").select(
        "ga_location_id", "cluster", "residents", F.try_divide(F.col("residents"), F.col("_t")).alias("share"))


def segment_traffic_index(sessions: DataFrame, mix: DataFrame) -> DataFrame:
    """Which segments each view draws its visitors from, 100 meaning as many as their residents suggest.

    ``sessions`` has view_id, ga_location_id and sessions; ``mix`` is ``catchment_segment_mix``.  A location's
    sessions are split by its residents' segments; locations whose split is unknown are left out.
    (view_id, cluster, sessions, sessions_share, residents_share, index).
    """
    split = sessions.join(mix.where("share is not null"), "ga_location_id").groupBy("view_id", "cluster").agg(
        F.sum(F.col("sessions") * F.col("share")).alias("sessions"))
    residents = mix.groupBy(F.lit("all").alias("_everyone"), "cluster").agg(F.sum("residents").alias("_residents"))
    typical = share_of_group(residents, ["_everyone"], "_residents", "residents_share").select("cluster", "residents_share")
    shared = share_of_group(split, ["view_id"], "sessions", "sessions_share").join(typical, "cluster")
    return shared.select("view_id", "cluster", "sessions", "sessions_share", "residents_share",
                         (100 * F.try_divide("sessions_share", F.col("residents_share"))).alias("index"))


def postcode_segments(directory: DataFrame, segments: DataFrame, regions: DataFrame, path: str | None = None) -> DataFrame:
    """Segment and broadcast region of every postcode, for coding files of addresses.

    ``segments`` is a named segmentation, ``regions`` the region lookup of small areas.  Every postcode of
    the directory is there, also terminated ones and those without an area; one whose area lies in
    several regions has a row for each.
    """
    named = segments.select(F.col("geo_id").alias("lsoa11cd"), "cluster", "cluster_name")
    placed = regions.select(F.col("geo_id").alias("lsoa11cd"), "region_code", "region_name")
    out = (directory.select("pcd7", F.isnull("doterm").alias("live"), "lsoa11cd").join(named, "lsoa11cd", "left").join(placed, "lsoa11cd", "left")
           .select("pcd7", "live", "lsoa11cd", "cluster", "cluster_name", "region_code", "region_name"))
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    return out
