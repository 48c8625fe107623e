"""Boundary layers: validity report, preparation, land mask, dissolves and regions.

Raw layers come in the British National Grid or in longitude/latitude.  A
shape is *repaired* to the region its rings enclose (a part covers points
inside an odd number of its rings; parts are unioned), which fixes either
ring orientation, self-crossing rings and overlapping parts.  Preparation
reprojects to WGS84, repairs, and simplifies small-area layers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealink.operators import geometry as G
from arealink.operators.projection import SUPPORTED_CRS
from arealink.operators.spatial import (
    coverage_edges,
    covered_area,
    dissolve,
    geoms_from_arrow,
    map_batches,
    outlines,
    planar_area,
    points_in_polygons,
    prepare_geometry,
    repaired_shapes,
    spread_shapes,
    subdivided,
    transform_geometry,
)
from arealink.plans.census import child_parent_pairs
from arealink.session import written

AREA_SIMPLIFY_DEGREES = 0.0005
COAST_SIMPLIFY_DEGREES = 0.001
PREPARED_COLUMNS = ["layer", "geo_id", "geo_name", "geometry"]


class LayerError(ValueError):
    """A layer cannot be used as given (for example, an unsupported CRS)."""


def check_crs(layer: DataFrame) -> None:
    """Fail if any row's CRS is neither 27700 nor 4326."""
    bad = layer.where(~F.col("crs").isin(*SUPPORTED_CRS)).select("crs").distinct().collect()
    if bad:
        raise LayerError(f"unsupported CRS {[r['crs'] for r in bad]}; expected {SUPPORTED_CRS}")


# ---------------------------------------------------------------------------- validity

def _ring_problems(ring: np.ndarray) -> set[str]:
    problems = set()
    n = len(ring)
    closed = n > 0 and bool(np.array_equal(ring[0], ring[-1]))
    if not closed:
        problems.add("unclosed_ring")
    if n + (0 if closed else 1) < 4:
        problems.add("short_ring")
    repeated = np.concatenate([[False], np.all(ring[1:] == ring[:-1], axis=1)])[:n]
    if repeated.any():
        problems.add("repeated_vertex")
    # Equal vertices in a row are one vertex here: repeating one is not a crossing.
    ring = ring[~repeated]
    if len(ring) >= 4 and _self_crossing(ring, closed):
        problems.add("self_crossing")
    return problems


def _orient(ax, ay, bx, by, cx, cy):
    return np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_seg(ax, ay, bx, by, cx, cy):
    return (np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by))


def _self_crossing(ring: np.ndarray, closed: bool) -> bool:
    segs = np.hstack([ring[:-1], ring[1:]])
    m = len(segs)
    i, j = G._candidate_pairs(segs)
    if len(i) == 0:
        # candidate search drops zero-length edges only through box overlap; nothing to test
        return False
    adjacent = (j == i + 1) | (closed & (i == 0) & (j == m - 1))
    i, j = i[~adjacent], j[~adjacent]
    if len(i) == 0:
        return False
    ax, ay, bx, by = segs[i].T
    cx, cy, dx, dy = segs[j].T
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    proper = (o1 != o2) & (o3 != o4)
    touch = (
        ((o1 == 0) & _on_seg(ax, ay, bx, by, cx, cy)) | ((o2 == 0) & _on_seg(ax, ay, bx, by, dx, dy))
        | ((o3 == 0) & _on_seg(cx, cy, dx, dy, ax, ay)) | ((o4 == 0) & _on_seg(cx, cy, dx, dy, bx, by))
    )
    return bool((proper | touch).any())


def _validity_batch(batch: pa.RecordBatch) -> dict:
    geoms = geoms_from_arrow(batch.column("geometry"))
    ids = batch.column("id").to_pylist()
    srcs = batch.column("source").to_pylist()
    out_src, out_id, out_problem, out_rings = [], [], [], []
    for s, i, g in zip(srcs, ids, geoms):
        if not g:
            out_src.append(s); out_id.append(i); out_problem.append("null_geometry"); out_rings.append(0)
            continue
        counts: dict[str, int] = {}
        for part in g:
            for ring in part:
                for p in _ring_problems(ring):
                    counts[p] = counts.get(p, 0) + 1
        for p, c in sorted(counts.items()):
            out_src.append(s); out_id.append(i); out_problem.append(p); out_rings.append(c)
    return {"source": pa.array(out_src, pa.string()), "id": pa.array(out_id, pa.string()),
            "problem": pa.array(out_problem, pa.string()), "rings": pa.array(out_rings, pa.int64())}


def layer_validity_report(area_shapes: DataFrame, outline_shapes: DataFrame) -> DataFrame:
    """Geometry defects per shape and problem, with the number of rings affected."""
    a = area_shapes.select(F.lit("area_shapes").alias("source"), F.col("geo_code").alias("id"), "geometry")
    o = outline_shapes.select(F.lit("outline_shapes").alias("source"), F.col("shape_id").cast("string").alias("id"), "geometry")
    return map_batches(a.unionByName(o), _validity_batch, "source string, id string, problem string, rings bigint")


# ---------------------------------------------------------------------------- areas and centroids

def zone_areas(area_shapes: DataFrame) -> DataFrame:
    """Planar area (square metres) of every repaired raw shape."""
    measured = repaired_shapes(area_shapes.select("geo_code", "layer", "geometry"), keep_geometry=False)
    return measured.select("geo_code", "layer", F.col("area").alias("area_m2"))


def zone_centroids(area_shapes: DataFrame) -> DataFrame:
    """Area-weighted centre of every repaired raw shape, in its own CRS."""
    measured = repaired_shapes(area_shapes.select("geo_code", "geometry"), keep_geometry=False)
    return measured.select("geo_code", F.col("cx").alias("x"), F.col("cy").alias("y"))


# ---------------------------------------------------------------------------- preparation

def _prepared(df: DataFrame, tolerance: float | None) -> DataFrame:
    return transform_geometry(df, lambda g, crs: prepare_geometry(g, crs, tolerance))


def prepare_boundaries(area_shapes: DataFrame, outline_shapes: DataFrame,
                       layers: tuple[str, ...] = ("lsoa", "msoa", "lad", "coastline"),
                       path: str | None = None, check: bool = True) -> DataFrame:
    """Prepared layers in WGS84: (layer, geo_id, geo_name, geometry).

    Small areas (lsoa, msoa) exclude Northern Ireland (codes starting N) and
    are simplified to 0.0005 degrees; districts keep E, W and S codes and are
    not simplified; the coastline is carried whole.  Null geometry stays null.
    """
    parts = []
    small = [l for l in layers if l in ("lsoa", "msoa")]
    if small:
        src = area_shapes.where(F.col("layer").isin(*small) & ~F.col("geo_code").startswith("N"))
        if check:
            check_crs(src)
        src = src.select("layer", F.col("geo_code").alias("geo_id"), F.col("geo_label").alias("geo_name"), "crs", "geometry")
        parts.append(_prepared(spread_shapes(src, "geo_id"), AREA_SIMPLIFY_DEGREES))
    if "lad" in layers:
        src = area_shapes.where((F.col("layer") == "lad") & F.substring("geo_code", 1, 1).isin("E", "W", "S"))
        if check:
            check_crs(src)
        src = src.select("layer", F.col("geo_code").alias("geo_id"), F.col("geo_label").alias("geo_name"), "crs", "geometry")
        parts.append(_prepared(src, None))
    if "coastline" in layers:
        src = outline_shapes.where(F.col("layer") == "coastline")
        if check:
            check_crs(src)
        src = src.select("layer", F.col("shape_id").cast("string").alias("geo_id"), F.col("name").alias("geo_name"), "crs", "geometry")
        parts.append(_prepared(src, None))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select(*PREPARED_COLUMNS)
    if path:
        out.write.mode("overwrite").partitionBy("layer").parquet(path)
        back = out.sparkSession.read.parquet(path)
        return back.select(*PREPARED_COLUMNS)
    return out


def land_mask(outline_shapes: DataFrame, exclude: tuple[str, ...] = ("Northern Ireland",),
              path: str | None = None) -> DataFrame:
    """One simplified outline from the administrative regions, leaving out ``exclude``."""
    regions = outline_shapes.where(
        (F.col("layer") == "admin_region") & F.col("name").isNotNull() & ~F.col("name").isin(*exclude))
    check_crs(regions)
    repaired = _prepared(regions.select("shape_id", "crs", "geometry"), None)
    whole = dissolve(subdivided(repaired.select(F.lit(1).alias("_k"), "geometry")), ["_k"], tile=1.0)
    out = transform_geometry(
        whole.select(F.lit(4326).alias("crs"), "geometry"),
        lambda g, crs: G.repair(G.simplify(g, COAST_SIMPLIFY_DEGREES)),
    ).select("geometry")
    if path:
        out.write.mode("overwrite").parquet(path)
        return out.sparkSession.read.parquet(path)
    return out


def coast_mask(outline_shapes: DataFrame) -> DataFrame:
    """The prepared coastline in WGS84, one geometry per row of the layer."""
    return prepare_boundaries(None, outline_shapes, layers=("coastline",)).select("geometry")


def repaired_small_areas(area_shapes: DataFrame) -> DataFrame:
    """Small-area shapes repaired in their own grid: (geo_id, geometry); shapes without geometry go."""
    members = area_shapes.where((F.col("layer") == "lsoa") & F.col("geometry").isNotNull())
    check_crs(members)
    return repaired_shapes(spread_shapes(members.select(F.col("geo_code").alias("geo_id"), "geometry"), "geo_id")).select("geo_id", "geometry")


def _members(small_areas: DataFrame, directory: DataFrame, level: str) -> DataFrame:
    """Repaired small areas under each parent that the directory gives them: (geo_id, geometry)."""
    pairs = child_parent_pairs(directory, "lsoa11cd", {"msoa": "msoa11cd", "lad": "ladcd"}[level])
    return small_areas.join(pairs, small_areas["geo_id"] == pairs["_child"]).select(F.col("_parent").alias("geo_id"), "geometry")


def dissolve_to_parent(small_areas: DataFrame, directory: DataFrame, level: str = "msoa", tile: float = 20000.0) -> DataFrame:
    """Parent outlines as unions of their repaired small areas (planar, grid CRS)."""
    whole = dissolve(_members(small_areas, directory, level), ["geo_id"], tile)
    return whole.select(F.lit(level).alias("level"), "geo_id", "geometry", planar_area(F.col("geometry")).alias("area_m2"))


def dissolve_validity(small_areas: DataFrame, directory: DataFrame, level: str = "msoa", tile: float = 20000.0) -> DataFrame:
    """Whether each dissolved outline is valid and agrees with its members.

    (level, geo_id, members, members_area_m2, area_m2, overlap_m2, valid).  The overlap is measured on the
    members: ground under k of them counts k - 1 times.  For a right dissolve, area_m2 + overlap_m2 =
    members_area_m2.
    """
    members = written(_members(small_areas, directory, level), "dissolve_members")
    edges = written(coverage_edges(members, ["geo_id"], tile), "coverage_edges")
    sizes = members.groupBy("geo_id").agg(F.count(F.lit(1)).alias("members"), F.sum(planar_area(F.col("geometry"))).alias("members_area_m2"))
    overlaps = edges.groupBy("geo_id").agg(covered_area(lambda depth: F.greatest(depth - 1, F.lit(0))).alias("overlap_m2"))

    def check(batch: pa.RecordBatch) -> dict:
        return {"geo_id": batch.column("geo_id"), "area_m2": batch.column("area_m2"),
                "valid": pa.array([G.is_valid(g) for g in geoms_from_arrow(batch.column("geometry"))], pa.bool_())}

    whole = outlines(edges, ["geo_id"], tile).withColumn("area_m2", planar_area(F.col("geometry")))
    checked = map_batches(whole, check, "geo_id string, area_m2 double, valid boolean")
    return checked.join(sizes, "geo_id").join(overlaps, "geo_id").select(
        F.lit(level).alias("level"), "geo_id", "members", "members_area_m2", "area_m2", "overlap_m2", "valid")


# ---------------------------------------------------------------------------- regions

def tv_regions(outline_shapes: DataFrame) -> DataFrame:
    """Broadcast regions, repaired, in WGS84: (region_key, region_code, region_name, geometry)."""
    regions = outline_shapes.where(F.col("layer") == "tv_region")
    check_crs(regions)
    src = regions.select(F.col("shape_id").alias("region_key"), F.col("code").alias("region_code"),
                         F.col("name").alias("region_name"), "crs", "geometry")
    return _prepared(src, None)


def assign_points_to_regions(points: DataFrame, key: str, x: str, y: str, regions: DataFrame) -> DataFrame:
    """Every region whose interior holds each point; points in none get one null row."""
    hits = points_in_polygons(points, key, x, y, subdivided(regions.select("region_key", "geometry")), "region_key").distinct()
    named = hits.join(regions.select("region_key", "region_code", "region_name"), "region_key")
    return points.select(key).join(named, key, "left").select(key, "region_code", "region_name")


def assign_regions(prepared_lsoa: DataFrame, outline_shapes: DataFrame, path: str | None = None,
                   csv_path: str | None = None) -> DataFrame:
    """Each prepared small area with the broadcast regions holding its centroid."""
    zones = written(repaired_shapes(prepared_lsoa.select("geo_id", "geometry"), keep_geometry=False), "zone_centres")
    out = assign_points_to_regions(zones, "geo_id", "cx", "cy", tv_regions(outline_shapes))
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    if csv_path:
        out.write.mode("overwrite").csv(csv_path, header=True, nullValue="NA", emptyValue="", escape='"')
    return out
