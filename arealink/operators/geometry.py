"""Planar polygon kernels used inside Arrow batches.

A geometry is a list of parts; a part is a list of rings; a ring is an
``(n, 2)`` float array whose last vertex repeats the first.  Within a part the
first ring is the shell and later rings are holes, but the kernels never rely
on orientation or nesting: a part covers the points enclosed by an odd number
of its rings, and a geometry covers the union of its parts.

All boolean work goes through one *overlay* routine:

1. every ring edge of every input is split at every crossing or overlap with
   another edge (candidate pairs come from a uniform grid, not all pairs);
2. identical pieces are merged, and each piece is kept when the region
   predicate differs on its two sides (tested just left and right of its
   midpoint), oriented so that the region lies on its left;
3. area and centroid follow from the oriented pieces by Green's theorem;
   polygons, when wanted, are traced from them (outer rings anticlockwise,
   holes clockwise, each hole given to the smallest shell around it).

These functions are the per-row helpers of the spatial jobs; Spark decides
which rows meet (grid joins) and runs them in parallel.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np

Ring = np.ndarray
Part = list
Geometry = list


# ---------------------------------------------------------------------------- conversion

def from_nested(value) -> Geometry | None:
    """Arrow/pandas nested value (parts -> rings -> {x, y}) to the kernel form."""
    if value is None:
        return None
    parts = []
    for part in value:
        if part is None:
            continue
        rings = []
        for ring in part:
            if ring is None or len(ring) == 0:
                continue
            arr = np.array([(p["x"], p["y"]) for p in ring], dtype=float)
            rings.append(arr)
        if rings:
            parts.append(rings)
    return parts


def close_ring(ring: np.ndarray) -> np.ndarray:
    if len(ring) and not np.array_equal(ring[0], ring[-1]):
        ring = np.vstack([ring, ring[:1]])
    return ring


def all_rings(geom: Geometry) -> list[np.ndarray]:
    return [close_ring(r) for part in geom for r in part]


def ring_segments(rings: Sequence[np.ndarray]) -> np.ndarray:
    """(n, 4) array of ring edges x1, y1, x2, y2, zero-length edges removed."""
    segs = [np.hstack([r[:-1], r[1:]]) for r in rings if len(r) >= 2]
    if not segs:
        return np.zeros((0, 4))
    s = np.vstack(segs)
    keep = (s[:, 0] != s[:, 2]) | (s[:, 1] != s[:, 3])
    return s[keep]


def bbox(geom: Geometry) -> tuple[float, float, float, float] | None:
    pts = [r for part in geom for r in part]
    if not pts:
        return None
    a = np.vstack(pts)
    return float(a[:, 0].min()), float(a[:, 1].min()), float(a[:, 0].max()), float(a[:, 1].max())


# ---------------------------------------------------------------------------- point tests

def crossing_parity(points: np.ndarray, segs: np.ndarray, chunk: int = 2_000_000) -> np.ndarray:
    """Parity of crossings of a rightward ray from each point with the segments."""
    n = len(points)
    out = np.zeros(n, dtype=bool)
    if n == 0 or len(segs) == 0:
        return out
    x1, y1, x2, y2 = segs.T
    step = max(1, chunk // max(1, len(segs)))
    for s in range(0, n, step):
        px = points[s:s + step, 0:1]
        py = points[s:s + step, 1:2]
        straddle = (y1 > py) != (y2 > py)
        with np.errstate(divide="ignore", invalid="ignore"):
            xint = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
        hits = straddle & (px < xint)
        out[s:s + step] = (hits.sum(axis=1) % 2) == 1
    return out


def on_boundary(points: np.ndarray, segs: np.ndarray, tol: float = 0.0) -> np.ndarray:
    """True where a point lies on a segment (within ``tol``)."""
    n = len(points)
    out = np.zeros(n, dtype=bool)
    if n == 0 or len(segs) == 0:
        return out
    x1, y1, x2, y2 = segs.T
    step = max(1, 2_000_000 // max(1, len(segs)))
    for s in range(0, n, step):
        px = points[s:s + step, 0:1]
        py = points[s:s + step, 1:2]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        within = (
            (np.minimum(x1, x2) - tol <= px) & (px <= np.maximum(x1, x2) + tol)
            & (np.minimum(y1, y2) - tol <= py) & (py <= np.maximum(y1, y2) + tol)
        )
        length = np.hypot(x2 - x1, y2 - y1)
        out[s:s + step] = (within & (np.abs(cross) <= tol * length)).any(axis=1)
    return out


def contains_strictly(geom: Geometry, points: np.ndarray) -> np.ndarray:
    """Points in the interior of a valid geometry; boundary points are outside."""
    segs = ring_segments(all_rings(geom))
    inside = crossing_parity(points, segs)
    return inside & ~on_boundary(points, segs)


def touches(a: Geometry, b: Geometry, tol: float) -> bool:
    """Whether two valid geometries share a point, or a corner of one comes within ``tol`` of the other."""
    x0, y0 = np.maximum(bbox(a)[:2], bbox(b)[:2]) - tol
    x1, y1 = np.minimum(bbox(a)[2:], bbox(b)[2:]) + tol
    edges = []
    for shape, other in ((a, b), (b, a)):
        own = ring_segments(all_rings(shape))
        corners = own[(own[:, 0] >= x0) & (own[:, 0] <= x1) & (own[:, 1] >= y0) & (own[:, 1] <= y1), :2]
        if len(corners) and (on_boundary(corners, ring_segments(all_rings(other)), tol).any() or contains_strictly(other, corners).any()):
            return True
        lo, hi = np.minimum(own[:, :2], own[:, 2:]), np.maximum(own[:, :2], own[:, 2:])
        edges.append(own[(hi >= (x0, y0)).all(axis=1) & (lo <= (x1, y1)).all(axis=1)])

    def beside(lines: np.ndarray, points: np.ndarray) -> np.ndarray:
        ax, ay, bx, by = lines.T[:, :, None]
        return np.sign((bx - ax) * (points[:, 1] - ay) - (by - ay) * (points[:, 0] - ax))

    # What is left are edges that cross between their corners.
    p, q = edges
    apart_q = beside(p, q[:, :2]) * beside(p, q[:, 2:]) < 0
    apart_p = (beside(q, p[:, :2]) * beside(q, p[:, 2:]) < 0).T
    return bool((apart_p & apart_q).any())


def part_fill(geom: Geometry) -> Callable[[np.ndarray], np.ndarray]:
    """Fill test of a raw geometry: union over parts of even-odd fill."""
    part_segs = [ring_segments([close_ring(r) for r in part]) for part in geom]
    boxes = [
        (s[:, [0, 2]].min(), s[:, [1, 3]].min(), s[:, [0, 2]].max(), s[:, [1, 3]].max()) if len(s) else None
        for s in part_segs
    ]

    def fill(points: np.ndarray) -> np.ndarray:
        out = np.zeros(len(points), dtype=bool)
        for segs, b in zip(part_segs, boxes):
            if b is None:
                continue
            sel = (
                ~out & (points[:, 0] >= b[0]) & (points[:, 0] <= b[2])
                & (points[:, 1] >= b[1]) & (points[:, 1] <= b[3])
            )
            if sel.any():
                out[sel] = crossing_parity(points[sel], segs)
        return out

    return fill


# ---------------------------------------------------------------------------- splitting

def _candidate_pairs(segs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of segments whose boxes overlap, found through a grid."""
    n = len(segs)
    if n < 2:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    xmin = np.minimum(segs[:, 0], segs[:, 2])
    xmax = np.maximum(segs[:, 0], segs[:, 2])
    ymin = np.minimum(segs[:, 1], segs[:, 3])
    ymax = np.maximum(segs[:, 1], segs[:, 3])
    ext = max(xmax.max() - xmin.min(), ymax.max() - ymin.min(), 1e-300)
    lengths = np.maximum(xmax - xmin, ymax - ymin)
    cell = max(float(np.median(lengths)) * 2.0, ext / 4096.0, 1e-300)
    gx0 = np.floor((xmin - xmin.min()) / cell).astype(np.int64)
    gx1 = np.floor((xmax - xmin.min()) / cell).astype(np.int64)
    gy0 = np.floor((ymin - ymin.min()) / cell).astype(np.int64)
    gy1 = np.floor((ymax - ymin.min()) / cell).astype(np.int64)
    nx = gx1 - gx0 + 1
    ny = gy1 - gy0 + 1
    counts = nx * ny
    seg_idx = np.repeat(np.arange(n), counts)
    offs = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    cx = gx0[seg_idx] + offs % nx[seg_idx]
    cy = gy0[seg_idx] + offs // nx[seg_idx]
    key = cx * (gy1.max() + 2) + cy
    order = np.argsort(key, kind="stable")
    key = key[order]
    seg_idx = seg_idx[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    ii, jj = [], []
    for size in np.unique(sizes[sizes > 1]):
        grp = starts[sizes == size]
        a, b = np.triu_indices(size, 1)
        ii.append(seg_idx[(grp[:, None] + a[None, :]).ravel()])
        jj.append(seg_idx[(grp[:, None] + b[None, :]).ravel()])
    if not ii:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    i = np.concatenate(ii)
    j = np.concatenate(jj)
    lo, hi = np.minimum(i, j), np.maximum(i, j)
    keep = lo != hi
    i, j = np.divmod(np.unique(lo[keep] * n + hi[keep]), n)
    ov = (xmin[i] <= xmax[j]) & (xmin[j] <= xmax[i]) & (ymin[i] <= ymax[j]) & (ymin[j] <= ymax[i])
    return i[ov], j[ov]


def split_segments(segs: np.ndarray) -> np.ndarray:
    """Split segments at every crossing and overlap; returns (m, 4) pieces.

    A crossing point is computed once and shared by both segments, and points
    within rounding distance of an endpoint snap to it, so pieces meet at
    exactly equal coordinates.
    """
    n = len(segs)
    if n == 0:
        return segs
    i, j = _candidate_pairs(segs)
    splits: list[list[tuple[float, float, float]]] = [[] for _ in range(n)]
    if len(i):
        p = segs[i, :2]
        r = segs[i, 2:] - p
        q = segs[j, :2]
        s = segs[j, 2:] - q
        qp = q - p
        denom = r[:, 0] * s[:, 1] - r[:, 1] * s[:, 0]
        scale = np.maximum(np.abs(r).max(axis=1), np.abs(s).max(axis=1))
        eps = 1e-12
        par = np.abs(denom) <= eps * scale * scale
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (qp[:, 0] * s[:, 1] - qp[:, 1] * s[:, 0]) / denom
            u = (qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]) / denom
        hit = ~par & (t >= -eps) & (t <= 1 + eps) & (u >= -eps) & (u <= 1 + eps)
        for k in np.flatnonzero(hit):
            tk, uk = float(t[k]), float(u[k])
            ii, jj = int(i[k]), int(j[k])
            if tk <= eps:
                pt = segs[ii, :2]
            elif tk >= 1 - eps:
                pt = segs[ii, 2:]
            elif uk <= eps:
                pt = segs[jj, :2]
            elif uk >= 1 - eps:
                pt = segs[jj, 2:]
            else:
                pt = p[k] + tk * r[k]
            x, y = float(pt[0]), float(pt[1])
            if eps < tk < 1 - eps:
                splits[ii].append((tk, x, y))
            if eps < uk < 1 - eps:
                splits[jj].append((uk, x, y))
        # collinear overlaps: split each segment at the other's endpoints
        col = par & (np.abs(qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]) <= eps * scale * scale)
        for k in np.flatnonzero(col):
            ii, jj = int(i[k]), int(j[k])
            for a, b in ((ii, jj), (jj, ii)):
                pa = segs[a, :2]
                ra = segs[a, 2:] - pa
                rr = float(ra @ ra)
                for end in (segs[b, :2], segs[b, 2:]):
                    tt = float((end - pa) @ ra) / rr
                    if eps < tt < 1 - eps:
                        splits[a].append((tt, float(end[0]), float(end[1])))
    has_split = np.array([bool(x) for x in splits])
    pieces = [segs[~has_split]]
    for k in np.flatnonzero(has_split):
        pts = sorted(set(splits[k]))
        xs = [segs[k, 0]] + [x for _, x, _ in pts] + [segs[k, 2]]
        ys = [segs[k, 1]] + [y for _, _, y in pts] + [segs[k, 3]]
        sub = np.array([[xs[a], ys[a], xs[a + 1], ys[a + 1]] for a in range(len(xs) - 1)
                        if xs[a] != xs[a + 1] or ys[a] != ys[a + 1]]).reshape(-1, 4)
        pieces.append(sub)
    return np.vstack(pieces)


# ---------------------------------------------------------------------------- overlay

MERGE_RELATIVE = 1e-9


def merge_close_nodes(segs: np.ndarray, rel: float = MERGE_RELATIVE) -> np.ndarray:
    """Give nodes closer than ``rel`` x extent one position; drop edges that vanish.

    Vertices computed independently for neighbouring shapes (the shared
    corner of two Voronoi cells, or where each meets the coast) differ in the
    last digits; as one node, shared boundaries cancel and rings close.  Two
    nodes within the tolerance share a cell in at least one of four grids of
    twice the tolerance, offset by the tolerance along each axis; nodes
    sharing a cell take the smallest label until labels stop changing.
    """
    if len(segs) == 0:
        return segs
    pts = np.vstack([segs[:, :2], segs[:, 2:]])
    ext = float(max(np.ptp(pts[:, 0]), np.ptp(pts[:, 1]), 1e-300))
    tol = ext * rel
    uniq, inverse = np.unique(pts, axis=0, return_inverse=True)
    inverse = inverse.ravel()
    n = len(uniq)
    origin = uniq.min(axis=0)
    groups = []
    for sx in (0.0, tol):
        for sy in (0.0, tol):
            k = np.floor((uniq - origin + np.array([sx, sy])) / (2 * tol)).astype(np.int64)
            key = k[:, 0] * (int(k[:, 1].max()) + 2) + k[:, 1]
            cells, g = np.unique(key, return_inverse=True)
            if len(cells) < n:
                groups.append(g.ravel())
    if not groups:
        return segs
    label = np.arange(n)
    for _ in range(64):
        before = label
        for g in groups:
            low = np.full(g.max() + 1, n)
            np.minimum.at(low, g, label)
            label = np.minimum(label, low[g])
        label = label[label]
        if np.array_equal(label, before):
            break
    moved = uniq[label][inverse]
    out = np.hstack([moved[: len(segs)], moved[len(segs):]])
    keep = (out[:, 0] != out[:, 2]) | (out[:, 1] != out[:, 3])
    return out[keep]


def sided_edges(segs: np.ndarray, depth: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges split at every crossing, each once, with the ``depth`` just left and right of it."""
    segs = merge_close_nodes(segs)
    pieces = merge_close_nodes(split_segments(segs))
    if len(pieces) == 0:
        return pieces, depth(pieces[:, :2]), depth(pieces[:, :2])
    a = pieces[:, :2]
    b = pieces[:, 2:]
    swap = (a[:, 0] > b[:, 0]) | ((a[:, 0] == b[:, 0]) & (a[:, 1] > b[:, 1]))
    lo = np.where(swap[:, None], b, a)
    hi = np.where(swap[:, None], a, b)
    canon = np.unique(np.hstack([lo, hi]), axis=0)
    lo, hi = canon[:, :2], canon[:, 2:]
    d = hi - lo
    length = np.hypot(d[:, 0], d[:, 1])
    normal = np.stack([-d[:, 1], d[:, 0]], axis=1) / length[:, None]
    mid = (lo + hi) / 2
    off = (length * 1e-6)[:, None]
    return canon, depth(mid + normal * off), depth(mid - normal * off)


def boundary_edges(segs: np.ndarray, region: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Oriented boundary of ``region`` from candidate edges: region on the left."""
    edges, left, right = sided_edges(segs, region)
    return np.vstack([edges[left & ~right], edges[right & ~left][:, [2, 3, 0, 1]]])


def edges_area(edges: np.ndarray) -> float:
    if len(edges) == 0:
        return 0.0
    x1, y1, x2, y2 = edges.T
    return float(0.5 * np.sum(x1 * y2 - x2 * y1))


def edges_centroid(edges: np.ndarray) -> tuple[float, float] | None:
    if len(edges) == 0:
        return None
    # shift to a local origin for numerical stability
    ox, oy = edges[:, 0].mean(), edges[:, 1].mean()
    x1, y1, x2, y2 = edges[:, 0] - ox, edges[:, 1] - oy, edges[:, 2] - ox, edges[:, 3] - oy
    cross = x1 * y2 - x2 * y1
    area = 0.5 * cross.sum()
    if area == 0:
        return None
    cx = ((x1 + x2) * cross).sum() / (6 * area)
    cy = ((y1 + y2) * cross).sum() / (6 * area)
    return float(cx + ox), float(cy + oy)


def _ring_area(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return float(0.5 * np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def trace_rings(edges: np.ndarray) -> list[np.ndarray]:
    """Closed rings from oriented edges, turning as far left as possible at each node."""
    out_edges: dict[tuple[float, float], list[int]] = defaultdict(list)
    for k, (x1, y1, _, _) in enumerate(edges):
        out_edges[(x1, y1)].append(k)
    used = np.zeros(len(edges), dtype=bool)
    rings = []
    for start in range(len(edges)):
        if used[start]:
            continue
        ring = [edges[start, :2]]
        k = start
        while True:
            used[k] = True
            x1, y1, x2, y2 = edges[k]
            ring.append(edges[k, 2:])
            if (x2, y2) == (edges[start, 0], edges[start, 1]):
                break
            cands = [c for c in out_edges[(x2, y2)] if not used[c]]
            if not cands:
                break
            if len(cands) == 1:
                k = cands[0]
                continue
            din = math.atan2(y2 - y1, x2 - x1)
            best, best_turn = None, -10.0
            for c in cands:
                dout = math.atan2(edges[c, 3] - edges[c, 1], edges[c, 2] - edges[c, 0])
                turn = (dout - din + math.pi) % (2 * math.pi) - math.pi
                if turn > best_turn:
                    best, best_turn = c, turn
            k = best
        r = np.array(ring)
        if len(r) >= 4 and np.array_equal(r[0], r[-1]):
            rings.append(r)
    return rings


def assemble(rings: list[np.ndarray]) -> Geometry:
    """Group traced rings into parts: anticlockwise shells with their clockwise holes."""
    shells = [(r, _ring_area(r)) for r in rings if _ring_area(r) > 0]
    holes = [r for r in rings if _ring_area(r) < 0]
    parts = [[s] for s, _ in shells]
    if holes and shells:
        shell_segs = [ring_segments([s]) for s, _ in shells]
        for h in holes:
            a, b = h[0], h[1]
            d = b - a
            n = np.array([-d[1], d[0]]) / math.hypot(d[0], d[1])
            probe = ((a + b) / 2 + n * math.hypot(d[0], d[1]) * 1e-6)[None, :]
            best, best_area = None, math.inf
            for idx, (s, area) in enumerate(shells):
                if area < best_area and crossing_parity(probe, shell_segs[idx])[0]:
                    best, best_area = idx, area
            if best is not None:
                parts[best].append(h)
    return parts


def overlay(segs: np.ndarray, region: Callable[[np.ndarray], np.ndarray], polygons: bool = True):
    """Boundary edges of a region, and (optionally) its polygons."""
    edges = boundary_edges(segs, region)
    if not polygons:
        return edges, None
    return edges, assemble(trace_rings(edges))


def repair(geom: Geometry | None) -> Geometry | None:
    """Valid polygons covering the union over parts of each part's even-odd fill."""
    if geom is None:
        return None
    segs = ring_segments(all_rings(geom))
    if len(segs) == 0:
        return []
    _, polys = overlay(segs, part_fill(geom))
    return polys


def union(geoms: Sequence[Geometry]) -> Geometry:
    """Union of valid geometries (shared edges disappear)."""
    valid = [g for g in geoms if g]
    if not valid:
        return []
    segs = ring_segments([r for g in valid for r in all_rings(g)])
    fills = [part_fill([[r for part in g for r in part]]) for g in valid]
    boxes = [bbox(g) for g in valid]

    def region(points: np.ndarray) -> np.ndarray:
        out = np.zeros(len(points), dtype=bool)
        for f, b in zip(fills, boxes):
            sel = (~out & (points[:, 0] >= b[0]) & (points[:, 0] <= b[2])
                   & (points[:, 1] >= b[1]) & (points[:, 1] <= b[3]))
            if sel.any():
                out[sel] = f(points[sel])
        return out

    _, polys = overlay(segs, region)
    return polys


def intersection(a: Geometry, b: Geometry, polygons: bool = True):
    """Edges (and polygons) of the intersection of two valid geometries."""
    if not a or not b:
        return np.zeros((0, 4)), ([] if polygons else None)
    fa = part_fill([[r for part in a for r in part]])
    fb = part_fill([[r for part in b for r in part]])
    ba, bb = bbox(a), bbox(b)
    lo = (max(ba[0], bb[0]), max(ba[1], bb[1]))
    hi = (min(ba[2], bb[2]), min(ba[3], bb[3]))
    if lo[0] > hi[0] or lo[1] > hi[1]:
        return np.zeros((0, 4)), ([] if polygons else None)
    segs = ring_segments(all_rings(a) + all_rings(b))
    sx0 = np.minimum(segs[:, 0], segs[:, 2])
    sx1 = np.maximum(segs[:, 0], segs[:, 2])
    sy0 = np.minimum(segs[:, 1], segs[:, 3])
    sy1 = np.maximum(segs[:, 1], segs[:, 3])
    near = (sx1 >= lo[0]) & (sx0 <= hi[0]) & (sy1 >= lo[1]) & (sy0 <= hi[1])
    return overlay(segs[near], lambda p: fa(p) & fb(p), polygons)


def _convex_outline(geom: Geometry) -> np.ndarray | None:
    """Corners of a convex geometry of one ring, anticlockwise; None for any other."""
    if len(geom) != 1 or len(geom[0]) != 1:
        return None
    ring = close_ring(geom[0][0])
    steps = np.diff(ring if _ring_area(ring) > 0 else ring[::-1], axis=0)
    after = np.roll(steps, -1, axis=0)
    turns = steps[:, 0] * after[:, 1] - steps[:, 1] * after[:, 0]
    if (turns < -1e-9 * np.hypot(*steps.T) * np.hypot(*after.T)).any():
        return None
    return (ring if _ring_area(ring) > 0 else ring[::-1])[:-1]


def shared_edges(a: Geometry, b: Geometry) -> np.ndarray:
    """Edges of the intersection of two valid geometries.

    A ring that each side of a convex outline cuts at most once is cut side by side, which takes a small
    part of the time of a whole overlay.
    """
    for shape, other in ((a, b), (b, a)):
        around = _convex_outline(shape) if shape and other and len(other) == 1 and len(other[0]) == 1 else None
        if around is None:
            continue
        # Small coordinates keep more digits of small pieces.
        origin = around[0].copy()
        sides, left = around - origin, close_ring(other[0][0])[:-1] - origin
        least = 1e-14 * np.prod(np.ptp(sides, axis=0) + np.ptp(left, axis=0))
        for p, q in zip(sides, np.roll(sides, -1, axis=0), strict=True):
            within = (q[0] - p[0]) * (left[:, 1] - p[1]) - (q[1] - p[1]) * (left[:, 0] - p[0]) >= 0
            if np.count_nonzero(within != np.roll(within, -1)) > 2:
                break
            left = clip_convex(left, p, q)
            if len(left) < 3:
                return np.zeros((0, 4))
        else:
            edges = np.hstack([left, np.roll(left, -1, axis=0)])
            size = edges_area(edges)
            if abs(size) <= least:
                return np.zeros((0, 4))
            return (edges if size > 0 else edges[:, [2, 3, 0, 1]]) + np.tile(origin, 2)
    return intersection(a, b, polygons=False)[0]


def subdivide(geom: Geometry, most: int) -> list[Geometry]:
    """Cut a valid geometry into pieces of at most ``most`` vertices that share only edges.

    Cuts run a little beside the middle, where no coordinate of a few decimals lies.
    """
    pieces, open_ = [], [geom] if geom else []
    while open_:
        g = open_.pop()
        x0, y0, x1, y1 = bbox(g)
        wide, side = x1 - x0 >= y1 - y0, max(x1 - x0, y1 - y0)
        if sum(len(r) for part in g for r in part) <= most or side < 1e-7:
            pieces.append(g)
            continue
        cut = (x0 if wide else y0) + side * 0.49876543217
        for low, high in ((-np.inf, cut), (cut, np.inf)):
            a, b = (max(x0 - side, low), y0 - side) if wide else (x0 - side, max(y0 - side, low))
            c, d = (min(x1 + side, high), y1 + side) if wide else (x1 + side, min(y1 + side, high))
            half = intersection(g, [[np.array([(a, b), (c, b), (c, d), (a, d), (a, b)])]])[1]
            if half:
                open_.append(half)
    return pieces


def area(geom: Geometry | None) -> float | None:
    """Area of a valid geometry (shells minus holes)."""
    if geom is None:
        return None
    return float(sum(_ring_area(close_ring(r)) for part in geom for r in part))


def centroid(geom: Geometry | None) -> tuple[float, float] | None:
    if not geom:
        return None
    return edges_centroid(ring_segments(all_rings(geom)))


def is_valid(geom: Geometry) -> bool:
    """Whether rings are closed, edges neither cross nor overlap, and parts and holes lie as they should.

    Crossing rings, holes outside their shell and parts that share ground all make the rings' signed
    areas differ from the ground they cover.
    """
    if any(len(r) < 4 or not np.array_equal(r[0], r[-1]) for part in geom for r in part):
        return False
    segs = ring_segments(all_rings(geom))
    pieces = split_segments(segs)
    ends = np.sort(pieces[:, [0, 2]] + 1j * pieces[:, [1, 3]], axis=1)
    if len(np.unique(ends, axis=0)) < len(ends):
        return False
    covered = edges_area(boundary_edges(segs, part_fill(geom)))
    signed = sum(abs(_ring_area(part[0])) - sum(abs(_ring_area(hole)) for hole in part[1:]) for part in geom)
    return math.isclose(covered, signed, rel_tol=1e-8)


# ---------------------------------------------------------------------------- tiles

def cut_at_tiles(segs: np.ndarray, side: float) -> np.ndarray:
    """Segments cut where they cross the borders of square tiles.

    An edge is cut at the same points whichever way it runs.
    """
    for axis in (0, 1):
        flip = segs[:, axis] > segs[:, axis + 2]
        low = np.where(flip[:, None], segs[:, [2, 3, 0, 1]], segs)
        first = np.floor(low[:, axis] / side) + 1
        cuts = np.maximum(np.ceil(low[:, axis + 2] / side) - first, 0).astype(np.int64)
        row = np.repeat(np.arange(len(segs)), cuts)
        border = (first[row] + np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * side
        a, d = low[row, :2], low[row, 2:] - low[row, :2]
        nodes = a + d * ((border - a[:, axis]) / d[:, axis])[:, None]
        nodes[:, axis] = border
        rows = np.concatenate([np.arange(len(segs)), row, np.arange(len(segs))])
        points = np.vstack([low[:, :2], nodes, low[:, 2:]])
        order = np.lexsort((np.repeat([0, 1, 2], [len(segs), len(row), len(segs)]), rows))
        # Within a row the nodes already run from the lower to the higher end.
        rows, points = rows[order], points[order]
        same = rows[1:] == rows[:-1]
        segs = np.hstack([points[:-1][same], points[1:][same]])
    return segs


def tile_coverage(geoms: Sequence[Geometry], tile: tuple[int, int], side: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of valid geometries in one tile, each once, with the number of geometries on its two sides."""
    segs = cut_at_tiles(ring_segments([r for g in geoms for r in all_rings(g)]), side)
    middle = (segs[:, :2] + segs[:, 2:]) / 2
    segs = segs[(np.floor(middle / side) == np.array(tile)).all(axis=1)]
    fills = [(bbox(g), part_fill([all_rings(g)])) for g in geoms]

    def depth(points: np.ndarray) -> np.ndarray:
        out = np.zeros(len(points), np.int64)
        for (x0, y0, x1, y1), fill in fills:
            near = (points[:, 0] >= x0) & (points[:, 0] <= x1) & (points[:, 1] >= y0) & (points[:, 1] <= y1)
            out[near] += fill(points[near])
        return out

    return sided_edges(segs, depth)


def outline(edges: np.ndarray, side: float) -> Geometry:
    """Polygons from the oriented boundary edges of all tiles, in any order; nodes that only tile borders made go."""
    rings = []
    edges = edges[np.lexsort(edges.T)]
    for ring in trace_rings(merge_close_nodes(edges)):
        before, after = np.roll(ring[:-1], 1, axis=0), ring[1:]
        here = ring[:-1]
        u, v = here - before, after - here
        straight = np.abs(u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0]) <= 1e-9 * np.hypot(*u.T) * np.hypot(*v.T)
        kept = here[~(straight & (here == np.round(here / side) * side).any(axis=1))]
        rings.append(close_ring(kept if len(kept) > 2 else here))
    return assemble(rings)


# ---------------------------------------------------------------------------- convex clipping

def clip_convex(poly: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Keep the part of a polygon (open vertex list) on or left of line a->b, which may cross it twice."""
    if len(poly) == 0:
        return poly
    d = b - a
    side = d[0] * (poly[:, 1] - a[1]) - d[1] * (poly[:, 0] - a[0])
    inside = side >= 0
    if inside.all():
        return poly
    if not inside.any():
        return poly[:0]
    after, beyond = np.roll(poly, -1, axis=0), np.roll(side, -1)
    crossing = inside != np.roll(inside, -1)
    # Each corner may stay, and may be followed by the point where its edge crosses the line.
    out = np.empty((2 * len(poly), 2))
    out[::2] = poly
    t = side[crossing] / (side[crossing] - beyond[crossing])
    out[1::2][crossing] = poly[crossing] + t[:, None] * (after[crossing] - poly[crossing])
    return out[np.stack([inside, crossing], axis=1).ravel()]


# ---------------------------------------------------------------------------- simplification

def _douglas_peucker(pts: np.ndarray, tol: float) -> np.ndarray:
    n = len(pts)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        s, e = stack.pop()
        if e <= s + 1:
            continue
        seg = pts[s + 1:e]
        a, b = pts[s], pts[e]
        d = b - a
        ln = math.hypot(d[0], d[1])
        if ln == 0:
            dist = np.hypot(seg[:, 0] - a[0], seg[:, 1] - a[1])
        else:
            dist = np.abs(d[0] * (seg[:, 1] - a[1]) - d[1] * (seg[:, 0] - a[0])) / ln
        k = int(np.argmax(dist))
        if dist[k] > tol:
            m = s + 1 + k
            keep[m] = True
            stack.append((s, m))
            stack.append((m, e))
    return pts[keep]


def _simplify_ring(ring: np.ndarray, tol: float) -> np.ndarray:
    """Douglas-Peucker on a closed ring, split at its farthest vertex from the start."""
    if len(ring) <= 4:
        return ring
    far = int(np.argmax(np.hypot(ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1])))
    a = _douglas_peucker(ring[: far + 1], tol)
    b = _douglas_peucker(ring[far:], tol)
    return np.vstack([a, b[1:]])


def _segments_cross(segs: np.ndarray, owners: np.ndarray) -> bool:
    """True if any two non-adjacent edges touch or cross."""
    i, j = _candidate_pairs(segs)
    if len(i) == 0:
        return False
    p, r = segs[i, :2], segs[i, 2:] - segs[i, :2]
    q, s = segs[j, :2], segs[j, 2:] - segs[j, :2]
    shared = (
        np.all(segs[i, 2:] == segs[j, :2], axis=1) | np.all(segs[j, 2:] == segs[i, :2], axis=1)
        | np.all(segs[i, :2] == segs[j, :2], axis=1) | np.all(segs[i, 2:] == segs[j, 2:], axis=1)
    )
    qp = q - p
    denom = r[:, 0] * s[:, 1] - r[:, 1] * s[:, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (qp[:, 0] * s[:, 1] - qp[:, 1] * s[:, 0]) / denom
        u = (qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]) / denom
    proper = (denom != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
    col = (denom == 0) & ((qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]) == 0)
    if col.any():
        rr = (r * r).sum(axis=1)
        t0 = (qp * r).sum(axis=1) / np.where(rr == 0, 1, rr)
        t1 = ((q + s - p) * r).sum(axis=1) / np.where(rr == 0, 1, rr)
        overlap = np.minimum(np.maximum(t0, t1), 1) - np.maximum(np.minimum(t0, t1), 0)
        col = col & (overlap > 0)
    bad = (proper & ~shared) | col
    return bool(bad.any())


def simplify(geom: Geometry | None, tol: float) -> Geometry | None:
    """Thin vertices to within ``tol`` while keeping every ring simple and apart.

    Rings are simplified together; if the result has crossing or collapsed
    rings, the tolerance of the offending geometry is halved until it does
    not (tolerance zero returns the input).
    """
    if not geom:
        return geom
    t = tol
    for _ in range(30):
        out = []
        ok = True
        for part in geom:
            rings = []
            for r in part:
                s = _simplify_ring(close_ring(r), t)
                if len(s) < 4 or abs(_ring_area(s)) == 0:
                    ok = False
                rings.append(s)
            out.append(rings)
        if ok:
            segs_list = [np.hstack([r[:-1], r[1:]]) for part in out for r in part]
            segs = np.vstack(segs_list)
            keep = (segs[:, 0] != segs[:, 2]) | (segs[:, 1] != segs[:, 3])
            if not _segments_cross(segs[keep], None):
                return out
        t /= 2
        if t < tol * 1e-6:
            break
    return geom
