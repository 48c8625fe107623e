"""British National Grid (EPSG:27700) to WGS84 longitude/latitude.

The method is the Ordnance Survey one: inverse transverse Mercator on the
Airy 1830 ellipsoid gives OSGB36 latitude and longitude, which go to
Cartesian coordinates, through a seven-parameter Helmert shift, and back to
latitude and longitude on WGS84.  Accuracy is a few metres, the accuracy of
the Helmert shift.

The formulas are written once over a small math namespace so that the same
code runs on NumPy arrays (inside Arrow batches, for polygon vertices) and on
Spark columns (for point tables, staying inside the JVM).  Fixed-point
iterations are unrolled a fixed number of times.
"""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Airy 1830 ellipsoid and the National Grid projection (Ordnance Survey).
AIRY_A = 6377563.396
AIRY_B = 6356256.909
GRID_SCALE = 0.9996012717
GRID_LAT0 = math.radians(49.0)
GRID_LON0 = math.radians(-2.0)
GRID_E0 = 400000.0
GRID_N0 = -100000.0

# Helmert shift OSGB36 -> WGS84: translation (m), rotation (arc seconds), scale (ppm).
HELMERT_T = (446.448, -125.157, 542.060)
HELMERT_R_SEC = (0.1502, 0.2470, 0.8421)
HELMERT_S_PPM = -20.4894

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

SUPPORTED_CRS = (27700, 4326)

_AIRY_E2 = (AIRY_A ** 2 - AIRY_B ** 2) / AIRY_A ** 2
_N = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
_WGS_E2 = 2 * WGS84_F - WGS84_F ** 2
_ARC = math.pi / (180 * 3600)

NUMPY = SimpleNamespace(sin=np.sin, cos=np.cos, tan=np.tan, sqrt=np.sqrt, atan2=np.arctan2)
SPARK = SimpleNamespace(sin=F.sin, cos=F.cos, tan=F.tan, sqrt=F.sqrt, atan2=F.atan2)


def _meridional_arc(m, phi):
    n = _N
    d, s = phi - GRID_LAT0, phi + GRID_LAT0
    return AIRY_B * GRID_SCALE * (
        (1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * d
        - (3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * m.sin(d) * m.cos(s)
        + (15 / 8 * n ** 2 + 15 / 8 * n ** 3) * m.sin(2 * d) * m.cos(2 * s)
        - 35 / 24 * n ** 3 * m.sin(3 * d) * m.cos(3 * s)
    )


def _latitude_step(m, northing, phi):
    return phi + (northing - GRID_N0 - _meridional_arc(m, phi)) / (AIRY_A * GRID_SCALE)


def _grid_to_osgb36(m, easting, phi):
    """Latitude and longitude on Airy 1830 from easting and the footpoint latitude."""
    sin_p, cos_p, tan_p = m.sin(phi), m.cos(phi), m.tan(phi)
    w = 1 - _AIRY_E2 * sin_p * sin_p
    nu = AIRY_A * GRID_SCALE / m.sqrt(w)
    rho = AIRY_A * GRID_SCALE * (1 - _AIRY_E2) / (w * m.sqrt(w))
    eta2 = nu / rho - 1
    t2 = tan_p * tan_p
    sec = 1 / cos_p
    de = easting - GRID_E0
    vii = tan_p / (2 * rho * nu)
    viii = tan_p / (24 * rho * nu ** 3) * (5 + 3 * t2 + eta2 - 9 * t2 * eta2)
    ix = tan_p / (720 * rho * nu ** 5) * (61 + 90 * t2 + 45 * t2 * t2)
    x = sec / nu
    xi = sec / (6 * nu ** 3) * (nu / rho + 2 * t2)
    xii = sec / (120 * nu ** 5) * (5 + 28 * t2 + 24 * t2 * t2)
    xiia = sec / (5040 * nu ** 7) * (61 + 662 * t2 + 1320 * t2 * t2 + 720 * t2 * t2 * t2)
    lat = phi - vii * de ** 2 + viii * de ** 4 - ix * de ** 6
    lon = GRID_LON0 + x * de - xi * de ** 3 + xii * de ** 5 - xiia * de ** 7
    return lat, lon


def _helmert_to_wgs84_xyz(m, lat, lon):
    sin_p = m.sin(lat)
    nu = AIRY_A / m.sqrt(1 - _AIRY_E2 * sin_p * sin_p)
    x = nu * m.cos(lat) * m.cos(lon)
    y = nu * m.cos(lat) * m.sin(lon)
    z = (1 - _AIRY_E2) * nu * sin_p
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (r * _ARC for r in HELMERT_R_SEC)
    s1 = 1 + HELMERT_S_PPM * 1e-6
    return (
        tx + s1 * x - rz * y + ry * z,
        ty + rz * x + s1 * y - rx * z,
        tz - ry * x + rx * y + s1 * z,
    )


def _wgs84_lat_step(m, p, z, phi):
    sin_p = m.sin(phi)
    nu = WGS84_A / m.sqrt(1 - _WGS_E2 * sin_p * sin_p)
    return m.atan2(z + _WGS_E2 * nu * sin_p, p)


FOOTPOINT_ITERATIONS = 8
LATITUDE_ITERATIONS = 5


def osgb_to_wgs84(easting: np.ndarray, northing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectorised grid to WGS84: returns (longitude, latitude) in degrees."""
    m = NUMPY
    e = np.asarray(easting, dtype=float)
    n = np.asarray(northing, dtype=float)
    phi = (n - GRID_N0) / (AIRY_A * GRID_SCALE) + GRID_LAT0
    for _ in range(FOOTPOINT_ITERATIONS):
        phi = _latitude_step(m, n, phi)
    lat, lon = _grid_to_osgb36(m, e, phi)
    x, y, z = _helmert_to_wgs84_xyz(m, lat, lon)
    p = np.sqrt(x * x + y * y)
    phi = np.arctan2(z, p * (1 - _WGS_E2))
    for _ in range(LATITUDE_ITERATIONS):
        phi = _wgs84_lat_step(m, p, z, phi)
    return np.degrees(np.arctan2(y, x)), np.degrees(phi)


def with_wgs84(df: DataFrame, easting: str, northing: str, lon_out: str = "longitude",
               lat_out: str = "latitude") -> DataFrame:
    """Add WGS84 longitude/latitude columns computed from grid columns, in the JVM.

    Each iteration is its own projection so the expression tree stays small.
    """
    m = SPARK
    e, n = F.col(easting).cast("double"), F.col(northing).cast("double")
    out = df.withColumn("_phi", (n - GRID_N0) / (AIRY_A * GRID_SCALE) + GRID_LAT0)
    for _ in range(FOOTPOINT_ITERATIONS):
        out = out.withColumn("_phi", _latitude_step(m, n, F.col("_phi")))
    lat, lon = _grid_to_osgb36(m, e, F.col("_phi"))
    out = out.withColumns({"_lat36": lat, "_lon36": lon})
    x, y, z = _helmert_to_wgs84_xyz(m, F.col("_lat36"), F.col("_lon36"))
    out = out.withColumns({"_x": x, "_y": y, "_z": z})
    out = out.withColumn("_p", F.sqrt(F.col("_x") ** 2 + F.col("_y") ** 2))
    out = out.withColumn("_phi", F.atan2(F.col("_z"), F.col("_p") * (1 - _WGS_E2)))
    for _ in range(LATITUDE_ITERATIONS):
        out = out.withColumn("_phi", _wgs84_lat_step(m, F.col("_p"), F.col("_z"), F.col("_phi")))
    out = out.withColumns({
        lon_out: F.degrees(F.atan2(F.col("_y"), F.col("_x"))),
        lat_out: F.degrees(F.col("_phi")),
    })
    return out.drop("_phi", "_lat36", "_lon36", "_x", "_y", "_z", "_p")


def reproject_geometry(geom, crs: int):
    """Reproject a kernel geometry from ``crs`` to WGS84 (identity for 4326)."""
    if geom is None or crs == 4326:
        return geom
    if crs != 27700:
        raise ValueError(f"unsupported CRS {crs}; expected one of {SUPPORTED_CRS}")
    out = []
    for part in geom:
        rings = []
        for r in part:
            lon, lat = osgb_to_wgs84(r[:, 0], r[:, 1])
            rings.append(np.stack([lon, lat], axis=1))
        out.append(rings)
    return out


# ---------------------------------------------------------------------------- areas on the ellipsoid

def _authalic_q(sin_phi: np.ndarray, e: float) -> np.ndarray:
    return (1 - e * e) * (
        sin_phi / (1 - e * e * sin_phi * sin_phi)
        - (1 / (2 * e)) * np.log((1 - e * sin_phi) / (1 + e * sin_phi))
    )


_E = math.sqrt(_WGS_E2)
_QP = float(_authalic_q(np.array([1.0]), _E)[0])
_RQ = WGS84_A * math.sqrt(_QP / 2)


def equal_area_xy(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cylindrical equal-area coordinates (metres) on the WGS84 authalic sphere.

    Planar areas in these coordinates equal areas on the ellipsoid for shapes
    whose edges follow the projected straight lines.
    """
    x = _RQ * np.radians(lon)
    y = _RQ * _authalic_q(np.sin(np.radians(lat)), _E) / _QP
    return x, y
