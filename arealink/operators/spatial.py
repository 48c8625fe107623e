"""Distributed spatial operators over polygon layers.

Geometry columns are ``array<array<array<struct<x, y>>>>`` (parts, rings,
vertices).  Spark does the planning work:

* bounding boxes are JVM expressions over the nested arrays;
* what may meet comes together by grid tile, never in a cartesian product:
  points and polygons as the two sides of a tile, polygon pairs as boxes whose
  geometries follow only for pairs that remain;
* large unions are worked out tile by tile, where borders between neighbours
  vanish, so that only outlines are ever gathered;
* exact tests and polygon booleans run on Arrow data, converting nested arrays
  to NumPy through their offsets (no per-vertex Python objects).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arealink.operators import geometry as G
from arealink.session import ship_package, written

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


# ---------------------------------------------------------------------------- Arrow conversion

def geoms_from_arrow(arr: pa.Array) -> list:
    """Nested Arrow geometries to kernel geometries (None for null)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return []
    part_off = arr.offsets.to_numpy()
    rings = arr.values
    ring_off = rings.offsets.to_numpy()
    verts = rings.values
    vert_off = verts.offsets.to_numpy()
    pts = verts.values
    xs = pts.field("x").to_numpy(zero_copy_only=False)
    ys = pts.field("y").to_numpy(zero_copy_only=False)
    xy = np.stack([xs, ys], axis=1) if len(xs) else np.zeros((0, 2))
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    out = []
    for i in range(n):
        if not valid[i]:
            out.append(None)
            continue
        parts = []
        for p in range(part_off[i], part_off[i + 1]):
            rs = []
            for r in range(ring_off[p], ring_off[p + 1]):
                a, b = vert_off[r], vert_off[r + 1]
                if b > a:
                    rs.append(xy[a:b])
            if rs:
                parts.append(rs)
        out.append(parts)
    return out


def geoms_to_arrow(geoms: list) -> pa.Array:
    """Kernel geometries back to a nested Arrow array."""
    part_off, ring_off, vert_off = [0], [0], [0]
    chunks = []
    mask = []
    for g in geoms:
        mask.append(g is None)
        for part in g or []:
            for ring in part:
                chunks.append(np.asarray(ring, dtype=float))
                vert_off.append(vert_off[-1] + len(ring))
            ring_off.append(len(vert_off) - 1)
        part_off.append(len(ring_off) - 1)
    xy = np.vstack(chunks) if chunks else np.zeros((0, 2))
    points = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], names=["x", "y"])
    verts = pa.ListArray.from_arrays(pa.array(vert_off, pa.int32()), points)
    rings = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), verts)
    return pa.ListArray.from_arrays(pa.array(part_off, pa.int32()), rings, mask=pa.array(mask, pa.bool_()))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; ``fn`` returns output columns by name."""
    ship_package(df.sparkSession)
    out_schema = StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows == 0:
                continue
            cols = fn(b)
            yield pa.RecordBatch.from_arrays([cols[n] for n in names], names=names)

    return df.mapInArrow(run, out_schema)


def _arr(values, typ) -> pa.Array:
    return pa.array(values, type=typ)


# ---------------------------------------------------------------------------- JVM-side helpers

def _coords(geometry: Column, axis: str) -> Column:
    return F.flatten(F.flatten(F.transform(
        geometry, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v[axis])))))


def with_bbox(df: DataFrame, geometry: str = "geometry", prefix: str = "") -> DataFrame:
    """Add xmin, ymin, xmax, ymax columns computed in the JVM."""
    xs, ys = _coords(F.col(geometry), "x"), _coords(F.col(geometry), "y")
    return df.withColumns({
        f"{prefix}xmin": F.array_min(xs), f"{prefix}ymin": F.array_min(ys),
        f"{prefix}xmax": F.array_max(xs), f"{prefix}ymax": F.array_max(ys),
    })


MAX_TILES_ACROSS = 256


def default_cell_size(boxes: DataFrame, prefix: str = "") -> float:
    """A grid tile about twice the median box extent (an approximate quantile suffices).

    The tile is never smaller than the largest extent / 256, so one very large
    shape covers at most about 65,000 tiles.
    """
    ext = F.greatest(F.col(f"{prefix}xmax") - F.col(f"{prefix}xmin"), F.col(f"{prefix}ymax") - F.col(f"{prefix}ymin"))
    row = boxes.where(F.col(f"{prefix}xmin").isNotNull()).select(
        F.percentile_approx(ext, 0.5).alias("m"), F.max(ext).alias("top")).first()
    m = row["m"] if row and row["m"] else 1.0
    top = row["top"] if row and row["top"] else 0.0
    return max(float(m) * 2.0, float(top) / MAX_TILES_ACROSS, 1e-9)


def box_tiles(prefix: str, cell: float) -> Column:
    """Array of (tx, ty) tiles covered by a box."""
    x0 = F.floor(F.col(f"{prefix}xmin") / cell)
    x1 = F.floor(F.col(f"{prefix}xmax") / cell)
    y0 = F.floor(F.col(f"{prefix}ymin") / cell)
    y1 = F.floor(F.col(f"{prefix}ymax") / cell)
    return F.flatten(F.transform(
        F.sequence(x0, x1), lambda tx: F.transform(F.sequence(y0, y1), lambda ty: F.struct(tx.alias("tx"), ty.alias("ty")))))


# ---------------------------------------------------------------------------- per-row kernels

def _schema_with(df: DataFrame, added: str, geometry: bool = True) -> str:
    """The columns of ``df`` but its geometry, then ``added`` ones, then perhaps a geometry."""
    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != "geometry"]
    return ", ".join([*own, *([added] if added else []), *([f"geometry {GEOMETRY_TYPE}"] if geometry else [])])


def spread_shapes(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt over all tasks by their keys: a few megabytes can hold shapes that take long to work on."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def repaired_shapes(df: DataFrame, keep_geometry: bool = True) -> DataFrame:
    """Every row with its geometry repaired, and that region's planar ``area`` and centre (cx, cy).

    Other columns pass through.  A null geometry has no area and no centre, an empty one the area
    0.  Without ``keep_geometry`` only the measures come back from the workers.
    """
    def run(batch: pa.RecordBatch) -> dict:
        shapes = [G.repair(g) for g in geoms_from_arrow(batch.column("geometry"))]
        centres = [G.centroid(g) or (None, None) for g in shapes]
        cols = {n: batch.column(n) for n in batch.schema.names if n != "geometry"}
        cols["area"] = _arr([G.area(g) for g in shapes], pa.float64())
        cols["cx"], cols["cy"] = (_arr([c[i] for c in centres], pa.float64()) for i in (0, 1))
        if keep_geometry:
            cols["geometry"] = geoms_to_arrow(shapes)
        return cols

    return map_batches(df, run, _schema_with(df, "area double, cx double, cy double", keep_geometry))


def subdivided(df: DataFrame, most: int = 400) -> DataFrame:
    """Every geometry cut into pieces of at most ``most`` vertices, a row each; other columns repeat.

    Joins that look for what lies in or across a large outline then meet small pieces of it, spread
    over all tasks.  Geometries must be valid; null and empty ones have no pieces.
    """
    def run(batch: pa.RecordBatch) -> dict:
        pieces = [(i, p) for i, g in enumerate(geoms_from_arrow(batch.column("geometry"))) for p in G.subdivide(g or [], most)]
        rows = pa.array([i for i, _ in pieces], pa.int64())
        cols = {n: batch.column(n).take(rows) for n in batch.schema.names if n != "geometry"}
        cols["geometry"] = geoms_to_arrow([p for _, p in pieces])
        return cols

    return map_batches(df, run, _schema_with(df, ""))


def _transform_batch(fn: Callable) -> Callable[[pa.RecordBatch], dict]:
    def run(batch: pa.RecordBatch) -> dict:
        geoms = geoms_from_arrow(batch.column("geometry"))
        crs = batch.column("crs").to_pylist()
        out = [fn(g, c) for g, c in zip(geoms, crs)]
        cols = {n: batch.column(n) for n in batch.schema.names if n != "geometry"}
        cols["geometry"] = geoms_to_arrow(out)
        return cols
    return run


def transform_geometry(df: DataFrame, fn: Callable, geometry: str = "geometry") -> DataFrame:
    """Apply ``fn(geometry, crs)`` to every row; other columns pass through."""
    src = df.withColumnRenamed(geometry, "geometry")
    return map_batches(src, _transform_batch(fn), _schema_with(src, ""))


def prepare_geometry(g, crs, tolerance: float | None = None, reproject: bool = True):
    """Reproject to WGS84, repair, and optionally simplify a geometry."""
    from arealink.operators.projection import reproject_geometry
    if g is None:
        return None
    if reproject:
        g = reproject_geometry(g, int(crs))
    r = G.repair(g)
    if tolerance:
        r = G.repair(G.simplify(r, tolerance))
    return r


# ---------------------------------------------------------------------------- point in polygon

#: Points of one tile that a task tests at once.
CROWD = 50_000
#: Bound on the crowded tiles, which are broadcast.
MOST_CROWDED = 100_000


def _points_within(keys: tuple[str, str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Which polygons hold which points strictly, for the points and polygons of one tile."""
    def run(points: pa.Table, polygons: pa.Table) -> pa.Table:
        at = np.stack([points["_px"].to_numpy(), points["_py"].to_numpy()], axis=1)
        point, polygon = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, shape in enumerate(geoms_from_arrow(polygons["geometry"])) if len(at) else ():
            x0, y0, x1, y1 = G.bbox(shape)
            near = np.flatnonzero((at[:, 0] > x0) & (at[:, 0] < x1) & (at[:, 1] > y0) & (at[:, 1] < y1))
            inside = near[G.contains_strictly(shape, at[near])]
            point.append(inside)
            polygon.append(np.full(len(inside), i))
        return pa.table({keys[0]: points["_point"].take(pa.array(np.concatenate(point))), keys[1]: polygons["_polygon"].take(pa.array(np.concatenate(polygon)))})

    return run


def points_in_polygons(points: DataFrame, point_key: str, x: str, y: str,
                       polygons: DataFrame, poly_key: str, geometry: str = "geometry",
                       cell: float | None = None) -> DataFrame:
    """Pairs (point_key, poly_key) where the polygon's interior holds the point.

    Polygons must be valid (repaired).  Boundary points are not inside.  Points and polygons meet by
    grid tile; a polygon is sent to a tile once, not with every point.  The points of a crowded tile are
    dealt over several tasks, and the tile's polygons go to each of them.
    """
    polys = with_bbox(polygons.select(F.col(poly_key).alias("_polygon"), F.col(geometry).alias("geometry"))).where("xmin is not null")
    polys = written(polys, "polygons")
    if cell is None:
        cell = default_cell_size(polys)
    pts = points.select(F.col(point_key).alias("_point"), F.col(x).cast("double").alias("_px"),
                        F.col(y).cast("double").alias("_py")).where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    pts = pts.withColumns({"tx": F.floor(F.col("_px") / cell), "ty": F.floor(F.col("_py") / cell)})
    counts = written(pts.groupBy("tx", "ty").agg(F.count(F.lit(1)).alias("n")), "tile_counts")
    crowd = max(CROWD, (counts.agg(F.sum("n")).first()[0] or 0) // MOST_CROWDED)
    shares = F.broadcast(counts.where(F.col("n") > crowd).select("tx", "ty", F.ceil(F.col("n") / crowd).alias("shares")))
    own = F.coalesce("shares", F.lit(1))
    pts = pts.join(shares, ["tx", "ty"], "left").withColumn("share", F.pmod(F.xxhash64("_point"), own))
    tiles = polys.select("_polygon", "geometry", F.inline(box_tiles("", cell))).join(shares, ["tx", "ty"], "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), own - 1)))
    place = ["tx", "ty", "share"]
    schema = ", ".join(f"`{k}` {df.schema[c].dataType.simpleString()}" for k, df, c in ((point_key, pts, "_point"), (poly_key, tiles, "_polygon")))
    ship_package(points.sparkSession)
    return (pts.select(*place, "_point", "_px", "_py").groupBy(*place).cogroup(tiles.select(*place, "_polygon", "geometry").groupBy(*place))
            .applyInArrow(_points_within((point_key, poly_key)), schema))


# ---------------------------------------------------------------------------- polygon pairs

def polygon_pairs(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                  cell: float | None = None) -> DataFrame:
    """Pairs of rows whose geometry boxes overlap: (left_key, l_geometry, right_key, r_geometry).

    Keys must be unique.  Only boxes and keys are dealt over grid tiles; each pair is found once, in the
    tile holding the lower-left corner of the boxes' overlap, and then gets its geometries.
    """
    sides = []
    for df, key, own, prefix in ((left, left_key, "_lk", "l_"), (right, right_key, "_rk", "r_")):
        shapes = with_bbox(df.select(F.col(key).alias(own), F.col("geometry").alias(f"{prefix}geometry")), f"{prefix}geometry", prefix)
        sides.append(written(shapes.where(F.col(f"{prefix}xmin").isNotNull()), "boxed_shapes"))
    lb, rb = sides
    if cell is None:
        cell = max(default_cell_size(lb, "l_"), default_cell_size(rb, "r_"))
    lt = lb.drop("l_geometry").select("*", F.inline(box_tiles("l_", cell)))
    rt = rb.drop("r_geometry").select("*", F.inline(box_tiles("r_", cell)))
    ox = F.greatest("l_xmin", "r_xmin")
    oy = F.greatest("l_ymin", "r_ymin")
    pairs = lt.join(rt, ["tx", "ty"]).where(
        (F.col("l_xmin") <= F.col("r_xmax")) & (F.col("r_xmin") <= F.col("l_xmax"))
        & (F.col("l_ymin") <= F.col("r_ymax")) & (F.col("r_ymin") <= F.col("l_ymax"))
        & (F.floor(ox / cell) == F.col("tx")) & (F.floor(oy / cell) == F.col("ty"))).select("_lk", "_rk")
    # Geometries take many times the memory that their files suggest: they are shuffled, not broadcast by way of Spark's driver.
    both = pairs.join(rb.select("_rk", "r_geometry").hint("merge"), "_rk").join(lb.select("_lk", "l_geometry").hint("merge"), "_lk")
    return both.select(F.col("_lk").alias(left_key), "l_geometry", F.col("_rk").alias(right_key), "r_geometry")


def _intersection_area_batch(equal_area: bool):
    from arealink.operators.projection import equal_area_xy

    def run(batch: pa.RecordBatch) -> dict:
        ls = geoms_from_arrow(batch.column("l_geometry"))
        rs = geoms_from_arrow(batch.column("r_geometry"))
        areas = []
        for a, b in zip(ls, rs):
            # Edges are straight in the layer's own coordinates, so pieces are cut there and then measured.
            edges = G.shared_edges(a, b)
            if equal_area and len(edges):
                # Straight edges bend when projected: four steps each follow them closely.
                steps = edges[:, None, :2] + np.linspace(0, 1, 5)[None, :, None] * (edges[:, None, 2:] - edges[:, None, :2])
                x, y = equal_area_xy(steps[..., 0], steps[..., 1])
                edges = np.stack([x[:, :-1], y[:, :-1], x[:, 1:], y[:, 1:]], axis=-1).reshape(-1, 4)
            areas.append(G.edges_area(edges))
        return {"_lk": batch.column("_lk"), "_rk": batch.column("_rk"), "area": _arr(areas, pa.float64())}
    return run


def intersection_areas(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                       equal_area: bool = True, cell: float | None = None) -> DataFrame:
    """Area of every non-empty intersection of a left and a right geometry.

    With ``equal_area`` the inputs are longitude/latitude and areas are square
    metres on the WGS84 ellipsoid; otherwise planar units.  The areas are
    written, so that totals and shares are taken from one computation.
    """
    pairs = polygon_pairs(left, left_key, right, right_key, cell)
    pairs = pairs.select(F.col(left_key).alias("_lk"), "l_geometry", F.col(right_key).alias("_rk"), "r_geometry")
    lk = pairs.schema["_lk"].dataType.simpleString()
    rk = pairs.schema["_rk"].dataType.simpleString()
    out = map_batches(spread_shapes(pairs, "_lk", "_rk"), _intersection_area_batch(equal_area), f"_lk {lk}, _rk {rk}, area double")
    return written(out.where("area > 0").select(F.col("_lk").alias(left_key), F.col("_rk").alias(right_key), "area"), "shared_areas")


def neighbours(df: DataFrame, key: str, group: str, tol: float = 0.005) -> DataFrame:
    """Pairs (a, b) of keys in the same group whose valid geometries share at least one point, corners included."""
    def side(name: str) -> DataFrame:
        return df.select(F.struct(F.col(key).alias("key"), F.col(group).alias("of")).alias(name), "geometry")

    # Groups are compared on the keys alone, before pairs get their geometries.
    pairs = polygon_pairs(side("_a"), "_a", side("_b"), "_b").where("_a.key < _b.key and _a.of = _b.of").select(
        F.col("_a.key").alias("a"), F.col("_b.key").alias("b"), "l_geometry", "r_geometry")

    def run(batch: pa.RecordBatch) -> dict:
        both = zip(geoms_from_arrow(batch.column("l_geometry")), geoms_from_arrow(batch.column("r_geometry")), strict=True)
        return {"a": batch.column("a"), "b": batch.column("b"), "touch": pa.array([G.touches(x, y, tol) for x, y in both], pa.bool_())}

    of = df.schema[key].dataType.simpleString()
    return map_batches(spread_shapes(pairs, "a", "b"), run, f"a {of}, b {of}, touch boolean").where("touch").select("a", "b")


def mask_pieces(mask: DataFrame, most: int = 400) -> DataFrame:
    """A mask of valid geometries cut into numbered pieces of at most ``most`` vertices: (piece, geometry)."""
    pieces = subdivided(mask.select("geometry"), most)
    return written(pieces.select(F.monotonically_increasing_id().alias("piece"), "geometry"), "mask_pieces")


def clip_to_mask(df: DataFrame, keys: list[str], mask: DataFrame) -> DataFrame:
    """What of each geometry lies in the mask: (keys, geometry); rows outside it are dropped.

    ``mask`` is what ``mask_pieces`` gives.  Each row is cut by the pieces its box meets, and what is
    left is merged again per row, which ``keys`` tell apart.
    """
    pairs = spread_shapes(polygon_pairs(df.select(F.struct(*keys).alias("_row"), "geometry"), "_row", mask, "piece"), "_row", "piece")
    src = pairs.select("_row.*", F.col("l_geometry").alias("geometry"), "r_geometry")

    def run(batch: pa.RecordBatch) -> dict:
        both = zip(geoms_from_arrow(batch.column("geometry")), geoms_from_arrow(batch.column("r_geometry")), strict=True)
        return {**{k: batch.column(k) for k in keys}, "geometry": geoms_to_arrow([G.intersection(a, b)[1] for a, b in both])}

    cut = map_batches(src, run, _schema_with(df.select(*keys), ""))
    return merged(cut.where(F.size("geometry") > 0), keys)


# ---------------------------------------------------------------------------- dissolve

def _key_schema(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def merged(df: DataFrame, keys: list[str]) -> DataFrame:
    """Union of the few valid geometries of each key; a single one passes as it is."""
    def run(table: pa.Table) -> pa.Table:
        shapes = [g for g in geoms_from_arrow(table.column("geometry")) if g]
        whole = shapes[0] if len(shapes) == 1 else G.union(shapes)
        return pa.table({**{k: table.column(k).slice(0, 1) for k in keys}, "geometry": geoms_to_arrow([whole])})

    ship_package(df.sparkSession)
    return spread_shapes(df.select(*keys, "geometry"), *keys).groupBy(*keys).applyInArrow(run, f"{_key_schema(df, keys)}, geometry {GEOMETRY_TYPE}")


def coverage_edges(df: DataFrame, keys: list[str], tile: float) -> DataFrame:
    """How often the valid geometries of each key cover the ground beside their edges.

    (keys, x1, y1, x2, y2, left, right): every edge once, cut where edges or tile borders cross it, with
    the number of geometries on its left and right.  Each tile is worked out on its own from the
    geometries whose box meets it, so a key with very many of them is spread over all tasks.
    """
    def run(table: pa.Table) -> pa.Table:
        shapes = [g for g in geoms_from_arrow(table.column("geometry")) if g]
        edges, left, right = G.tile_coverage(shapes, (table["tx"][0].as_py(), table["ty"][0].as_py()), tile)
        first = pa.array(np.zeros(len(edges), np.int64))
        return pa.table({**{k: table.column(k).take(first) for k in keys}, **dict(zip(("x1", "y1", "x2", "y2"), edges.T)), "left": left, "right": right})

    ship_package(df.sparkSession)
    boxed = with_bbox(df.select(*keys, "geometry")).where("xmin is not null").select(*keys, "geometry", F.inline(box_tiles("", tile)))
    edge = "x1 double, y1 double, x2 double, y2 double, left long, right long"
    return spread_shapes(boxed, *keys, "tx", "ty").groupBy(*keys, "tx", "ty").applyInArrow(run, f"{_key_schema(df, keys)}, {edge}")


def outlines(edges: DataFrame, keys: list[str], tile: float) -> DataFrame:
    """The ground that ``coverage_edges`` shows as covered, one valid geometry per key.

    Borders between neighbours have gone before: a group holds only the outline that it returns.
    """
    def run(table: pa.Table) -> pa.Table:
        around = np.stack([table.column(c).to_numpy() for c in ("x1", "y1", "x2", "y2")], axis=1)
        return pa.table({**{k: table.column(k).slice(0, 1) for k in keys}, "geometry": geoms_to_arrow([G.outline(around, tile)])})

    covered = F.col("left") > 0
    border = edges.where(covered != (F.col("right") > 0))
    # The covered side comes to lie on the left.
    ends = [F.when(covered, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in (("x1", "x2"), ("y1", "y2"), ("x2", "x1"), ("y2", "y1"))]
    return spread_shapes(border.select(*keys, *ends), *keys).groupBy(*keys).applyInArrow(run, f"{_key_schema(edges, keys)}, geometry {GEOMETRY_TYPE}")


def dissolve(df: DataFrame, keys: list[str], tile: float) -> DataFrame:
    """Union of any number of valid geometries per key."""
    return outlines(coverage_edges(df, keys, tile), keys, tile)


def planar_area(geometry: Column) -> Column:
    """Area of a valid geometry, whose holes run against their shells; null gives null."""
    def ring(r: Column) -> Column:
        strips = F.zip_with(r, F.slice(r, 2, F.size(r)), lambda a, b: (a["x"] - b["x"]) * (a["y"] + b["y"]) / 2)
        return F.aggregate(strips, F.lit(0.0), lambda total, strip: total + F.coalesce(strip, F.lit(0.0)))

    return F.aggregate(F.flatten(geometry), F.lit(0.0), lambda total, r: total + ring(r))


def covered_area(depth: Callable[[Column], Column]) -> Column:
    """Aggregate over ``coverage_edges``: the integral over the ground of a function of its depth."""
    change = depth(F.col("left")) - depth(F.col("right"))
    return F.sum(change * (F.col("x1") - F.col("x2")) * (F.col("y1") + F.col("y2")) / 2)
