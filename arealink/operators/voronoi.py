"""Voronoi cells of point sites, computed without gathering all sites in one place.

Each site looks for neighbours in the grid tiles around its own (an
equi-join on tile keys), at the level of a tile hierarchy where its tile is
not crowded.  Its cell starts as the envelope and is cut by the
perpendicular bisector with each neighbour, nearest first.  The cell is final
once every vertex lies within half the searched radius of the site: no site
outside that radius can cut it.

Other cells, at the edge of the sites or beside a gap, reach far.  A site can
cut a cell only from within a circle around one of its corners that runs
through the cell's own site.  These circles lie mostly on empty ground, so the
cell meets only the blocks of sites that they reach: first one site of each
block, which makes the circles small, and then all sites of the few blocks
left.  The result is exact whatever the spread of the sites.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealink.operators import geometry as G
from arealink.operators.spatial import GEOMETRY_TYPE, box_tiles, default_cell_size, geoms_from_arrow, geoms_to_arrow, map_batches, spread_shapes, with_bbox
from arealink.session import written

CELLS = f"x double, y double, geometry {GEOMETRY_TYPE}, final boolean"


def _cell(s: np.ndarray, cand: np.ndarray, poly: np.ndarray) -> np.ndarray:
    """What remains of the convex ``poly`` (open ring) around site ``s`` given candidate neighbours."""
    apart = np.hypot(*(cand - s).T)
    cand = cand[np.argsort(apart, kind="stable")][np.count_nonzero(apart == 0):]
    while len(poly) and len(cand):
        # The side of each bisector on which each corner lies: whoever cuts no corner off now never will.
        m, dv = (s + cand) / 2, cand - s
        dx, dy = m[:, :1] - dv[:, 1:] - m[:, :1], m[:, 1:] + dv[:, :1] - m[:, 1:]
        cuts = (dx * (poly[:, 1] - m[:, 1:]) - dy * (poly[:, 0] - m[:, :1]) < 0).any(axis=1)
        cand, m, dv = cand[cuts], m[cuts], dv[cuts]
        if len(cand):
            poly = G.clip_convex(poly, m[0], m[0] + np.array([-dv[0, 1], dv[0, 0]]))
            cand = cand[1:]
    return poly


def _cut_cells(env: tuple[float, float, float, float]) -> Callable[[pa.RecordBatch], dict]:
    """Cells cut by their candidates, from the geometry they have or else the envelope; final if within half their radius."""
    x0, y0, x1, y1 = env
    whole = np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1)], dtype=float)

    def run(batch: pa.RecordBatch) -> dict:
        sites = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y")], axis=1)
        radius = batch.column("radius").to_numpy(zero_copy_only=False)
        before = geoms_from_arrow(batch.column("geometry"))
        cands = batch.column("cands")
        off = cands.offsets.to_numpy()
        near = np.stack([cands.values.field(c).to_numpy(zero_copy_only=False) for c in ("x", "y")], axis=1)
        geoms, final = [], []
        for i, s in enumerate(sites):
            poly = _cell(s, near[off[i]:off[i + 1]], before[i][0][0][:-1] if before[i] else whole)
            final.append(len(poly) == 0 or bool(2 * np.hypot(*(poly - s).T).max() <= radius[i]))
            geoms.append([[np.vstack([poly, poly[:1]])]] if len(poly) >= 3 else [])
        return {"x": batch.column("x"), "y": batch.column("y"), "geometry": geoms_to_arrow(geoms), "final": pa.array(final, pa.bool_())}

    return run


def _cut_from_afar(cells: DataFrame, blocks: DataFrame, sites: Column, env: tuple[float, float, float, float], anew: bool = False) -> DataFrame:
    """The cells cut by ``sites`` of every block that a circle around one of their corners reaches.

    ``anew`` starts from the envelope again.  All sites that made the cells must be among ``sites`` then; they lie
    on the circles, and cutting twice along one edge would leave needless corners on it.
    """
    corner = F.transform(F.col("geometry")[0][0], lambda v: F.struct(
        v["x"].alias("x"), v["y"].alias("y"), (F.hypot(v["x"] - F.col("x"), v["y"] - F.col("y")) * (1 + 1e-9)).alias("r")))
    # Few cells and small blocks make small files, but many pairs: whichever side stays where it is lies in all tasks.
    open_ = spread_shapes(cells.select("x", "y", "geometry", corner.alias("corners")), "x", "y")
    blocks = spread_shapes(blocks, "level", "tx", "ty")
    reached = F.exists("corners", lambda v: F.hypot(
        v["x"] - F.greatest(F.col("bx0"), F.least(F.col("bx1"), v["x"])), v["y"] - F.greatest(F.col("by0"), F.least(F.col("by1"), v["y"]))) <= v["r"])
    met = open_.join(blocks.select("bx0", "by0", "bx1", "by1", sites.alias("sites")), reached)
    grouped = met.groupBy("x", "y").agg((F.lit(None).cast(GEOMETRY_TYPE) if anew else F.first("geometry")).alias("geometry"), F.flatten(F.collect_list("sites")).alias("cands"), F.lit(0.0).alias("radius"))
    return written(map_batches(grouped, _cut_cells(env), CELLS).drop("final"), "far_cells")


def voronoi_cells(sites: DataFrame, envelope: tuple[float, float, float, float],
                  tiles_per_site: float = 0.25, max_per_tile: int = 32, levels: int = 16) -> DataFrame:
    """Cells of the distinct (x, y) sites within ``envelope``: (x, y, geometry).

    Tiles form a hierarchy: level 0 holds about 1 / ``tiles_per_site`` sites
    per tile on average and each level halves the tile side.  A site searches
    at the coarsest level whose tile holds at most ``max_per_tile`` sites, so
    a dense cluster searches small tiles and its candidate lists stay short.
    Distances are planar in the coordinates given.
    """
    spark = sites.sparkSession
    pts = sites.select(F.col("x").cast("double"), F.col("y").cast("double")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    n = pts.count()
    if n == 0:
        return spark.createDataFrame([], f"x double, y double, geometry {GEOMETRY_TYPE}")
    x0, y0, x1, y1 = envelope
    span = max(x1 - x0, y1 - y0)
    cell0 = math.sqrt(max((x1 - x0) * (y1 - y0), span * span * 1e-12) / (n * tiles_per_site))
    level_tiles = F.array(*[
        F.struct(F.lit(lv).alias("level"),
                 F.floor((F.col("x") - x0) / (cell0 / 2 ** lv)).alias("tx"),
                 F.floor((F.col("y") - y0) / (cell0 / 2 ** lv)).alias("ty"))
        for lv in range(levels)])
    tiled = written(pts.select("x", "y", F.inline(level_tiles)), "site_tiles")
    counts = tiled.groupBy("level", "tx", "ty").agg(F.count(F.lit(1)).alias("n"))
    chosen = tiled.join(counts, ["level", "tx", "ty"]).where(
        (F.col("n") <= max_per_tile) | (F.col("level") == levels - 1)).groupBy("x", "y").agg(
        F.min("level").alias("level"))
    placed = written(chosen.join(tiled, ["x", "y", "level"]), "site_search")
    around = F.array(*[F.struct((F.col("tx") + dx).alias("tx"), (F.col("ty") + dy).alias("ty")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    neighbours = spread_shapes(tiled, "x", "y").select("level", "tx", "ty", F.col("x").alias("nx"), F.col("y").alias("ny"))
    near = placed.select("x", "y", "level", F.inline(around)).join(neighbours, ["level", "tx", "ty"]).drop("tx", "ty")
    grouped = spread_shapes(near, "x", "y").groupBy("x", "y", "level").agg(
        F.collect_list(F.struct(F.col("nx").alias("x"), F.col("ny").alias("y"))).alias("cands"))
    first = grouped.select("x", "y", F.lit(None).cast(GEOMETRY_TYPE).alias("geometry"), "cands", (cell0 / F.pow(F.lit(2.0), "level")).alias("radius"))
    cells = written(map_batches(first, _cut_cells(envelope), CELLS), "site_cells")
    final, far = (cells.where(c).drop("final") for c in ("final", "not final"))
    if far.isEmpty():
        return final
    # The sites of one tile all search at its level, so these tiles hold every site once.
    site = F.struct("x", "y")
    blocks = written(placed.groupBy("level", "tx", "ty").agg(
        F.min("x").alias("bx0"), F.min("y").alias("by0"), F.max("x").alias("bx1"), F.max("y").alias("by1"), F.collect_list(site).alias("sites")), "site_blocks")
    nearly = _cut_from_afar(far, blocks, F.slice("sites", 1, 1), envelope)
    return final.unionByName(_cut_from_afar(nearly, blocks, F.col("sites"), envelope, anew=True))


def nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """The nearest of the (x, y) sites to each point, by planar distance: (point columns, site_x, site_y).

    ``points`` has a unique ``point`` and its x and y.  Equally near sites give a row each.  A point lies in
    its nearest site's Voronoi cell, so it meets only sites whose cell's box holds it, by grid tile.
    """
    both = points.select("x", "y").union(sites.select("x", "y"))
    x0, y0, x1, y1 = both.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if x0 is None:
        x0 = y0 = x1 = y1 = 0.0
    pad = max(x1 - x0, y1 - y0, 1e-6) * 0.01
    cells = with_bbox(voronoi_cells(sites, (x0 - pad, y0 - pad, x1 + pad, y1 + pad))).where("xmin is not null")
    # Corners are rounded: a little room keeps points on a border in the boxes on both sides.
    room = pad * 1e-6
    boxes = written(cells.select(F.col("x").alias("site_x"), F.col("y").alias("site_y"), (F.col("xmin") - room).alias("xmin"), (F.col("ymin") - room).alias("ymin"),
                                 (F.col("xmax") + room).alias("xmax"), (F.col("ymax") + room).alias("ymax")), "cell_boxes")
    side = default_cell_size(boxes)
    placed = points.withColumns({"tx": F.floor(F.col("x") / side), "ty": F.floor(F.col("y") / side)})
    near = placed.join(boxes.select("*", F.inline(box_tiles("", side))), ["tx", "ty"]).where("x between xmin and xmax and y between ymin and ymax")
    apart = F.pow(F.col("x") - F.col("site_x"), 2) + F.pow(F.col("y") - F.col("site_y"), 2)
    first = F.rank().over(Window.partitionBy("point").orderBy("_apart"))
    return (near.withColumn("_apart", apart).withColumn("_rank", first).where("_rank = 1")
            .select(*(F.col(f"`{c}`") for c in points.columns), "site_x", "site_y"))
