"""Postcode geography, traffic-location catchments and crosswalks between geographies.

* Postcode points are reprojected in the JVM and reduced to sector centres.
* Catchments are Voronoi cells of traffic locations clipped to the coast;
  sector polygons are Voronoi cells of sector centres clipped to the land.
* A crosswalk gives each small area's covered area split between catchments
  (or sectors), measured on the WGS84 ellipsoid; census counts then move to
  the new geography by area weighting.

The coastline and land outlines are cut into small pieces first, and cells
meet only the pieces near them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealink.functions.text import postcode_area, postcode_sector
from arealink.operators.projection import with_wgs84
from arealink.operators.spatial import clip_to_mask, intersection_areas, mask_pieces, points_in_polygons, with_bbox
from arealink.operators.voronoi import nearest_sites, voronoi_cells
from arealink.plans.boundaries import assign_points_to_regions, tv_regions
from arealink.plans.census import RESIDENTS, apportion
from arealink.plans.traffic import DEFAULT_FROM, DEFAULT_TO, main_view_traffic, once_per_row
from arealink.session import written


# ---------------------------------------------------------------------------- postcodes

def located_points(points: DataFrame) -> DataFrame:
    """Postcode points except the (0, 0) placeholder (a single zero stays)."""
    return points.where(~((F.col("easting") == 0) & (F.col("northing") == 0)))


def postcode_latlon(points: DataFrame) -> DataFrame:
    """WGS84 longitude and latitude of every located postcode."""
    pts = located_points(points).select("postcode", "easting", "northing")
    return with_wgs84(pts, "easting", "northing").select("postcode", "longitude", "latitude")


def postcode_geography(directory: DataFrame) -> DataFrame:
    """Sector, area and live flag of every directory postcode."""
    return directory.select(
        "pcd7",
        postcode_sector(F.col("pcd7")).alias("post_sector"),
        postcode_area(F.col("pcd7")).alias("post_area"),
        F.col("doterm").isNull().alias("live"),
        "oa11cd", "lsoa11cd",
    )


def postcode_zone_check(points: DataFrame, directory: DataFrame, repaired_lsoa: DataFrame) -> DataFrame:
    """Postcodes whose point lies in another small area than the directory says.

    ``repaired_lsoa`` holds (geo_id, geometry) in the points' grid CRS.
    """
    pts = located_points(points).select("postcode", "easting", "northing")
    hits = points_in_polygons(pts, "postcode", "easting", "northing", repaired_lsoa, "geo_id")
    located = hits.groupBy("postcode").agg(F.min("geo_id").alias("located_lsoa"))
    d = directory.select(F.col("pcd7").alias("postcode"), F.col("lsoa11cd").alias("directory_lsoa"))
    out = pts.select("postcode").join(located, "postcode", "left").join(d, "postcode", "left")
    return out.where(~F.col("located_lsoa").eqNullSafe(F.col("directory_lsoa"))).select(
        "postcode", "directory_lsoa", "located_lsoa")


def sector_centroids(latlon: DataFrame) -> DataFrame:
    """Mean of each sector's distinct postcode positions (coincident postcodes count once)."""
    pts = latlon.select(postcode_sector(F.col("postcode")).alias("post_sector"), "longitude", "latitude").distinct()
    return pts.groupBy("post_sector").agg(F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude"))


# ---------------------------------------------------------------------------- masks

def _envelope(sites: DataFrame, mask: DataFrame, pad: float = 0.1) -> tuple[float, float, float, float]:
    """A box around all sites and the mask, with a margin."""
    boxes = with_bbox(mask).select("xmin", "ymin", "xmax", "ymax").union(sites.select("x", "y", "x", "y")).toDF("x0", "y0", "x1", "y1")
    x0, y0, x1, y1 = boxes.agg(F.min("x0"), F.min("y0"), F.max("x1"), F.max("y1")).first()
    if x0 is None:
        return 0.0, 0.0, 1.0, 1.0
    px, py = max((x1 - x0) * pad, 1e-6), max((y1 - y0) * pad, 1e-6)
    return x0 - px, y0 - py, x1 + px, y1 + py


def _clipped_cells(sites: DataFrame, pieces: DataFrame) -> DataFrame:
    """Voronoi cells of the sites within the mask: (x, y, geometry)."""
    return clip_to_mask(voronoi_cells(sites, _envelope(sites, pieces)), ["x", "y"], pieces)


# ---------------------------------------------------------------------------- catchments

def location_catchments(locations: DataFrame, coast: DataFrame, path: str | None = None) -> DataFrame:
    """Voronoi cells of location points clipped to the coast, then labelled.

    ``locations`` has ga_location_id, city, longitude, latitude; ``coast`` the
    coastline's valid geometries.  A cell is labelled with every location at its site when the
    site lies inside the coast; an offshore site leaves one unlabelled row.
    Columns: ga_location_id, city, geometry, x, y (the site).
    """
    pieces = mask_pieces(coast)
    sites = locations.select(F.col("longitude").alias("x"), F.col("latitude").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    cells = _clipped_cells(sites, pieces)
    places = sites.select(F.struct("x", "y").alias("site"), "x", "y")
    inside = points_in_polygons(places, "site", "x", "y", pieces, "piece")
    onshore = inside.select("site.*", F.lit(True).alias("onshore")).distinct()
    labels = locations.select("ga_location_id", "city", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    labelled = cells.join(onshore, ["x", "y"], "left").join(
        labels, ["x", "y"], "left").select(
        F.when(F.col("onshore"), F.col("ga_location_id")).alias("ga_location_id"),
        F.when(F.col("onshore"), F.col("city")).alias("city"), "geometry", "x", "y")
    out = labelled.dropDuplicates(["x", "y", "ga_location_id"])
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    return out


def _normalised_crosswalk(pieces: DataFrame, zone_key: str) -> DataFrame:
    total = pieces.groupBy(zone_key).agg(F.sum("area").alias("_zone_total"))
    return pieces.join(total, zone_key).withColumn("area_pct", F.col("area") / F.col("_zone_total"))


def area_crosswalk(catchments: DataFrame, zones: DataFrame, path: str | None = None) -> DataFrame:
    """Each catchment's share of each small area's covered area.

    ``catchments``: ga_location_id, city, geometry, x, y; ``zones``: prepared
    lsoa rows (geo_id, geo_name, geometry).  Shares use ellipsoidal areas and
    are normalised over all pieces of a zone, unlabelled ones included,
    before unlabelled rows are removed.
    """
    cells = catchments.select(F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string")).alias("cell"),
                              "geometry").dropDuplicates(["cell"])
    z = zones.select("geo_id", "geometry").where(F.col("geometry").isNotNull())
    pieces = intersection_areas(cells, "cell", z, "geo_id")
    rows = catchments.select(
        F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string")).alias("cell"),
        "ga_location_id", F.col("city").alias("ga_city"))
    per_row = pieces.join(rows, "cell")
    shares = _normalised_crosswalk(per_row, "geo_id")
    out = shares.where(F.col("ga_location_id").isNotNull()).join(
        zones.select("geo_id", "geo_name"), "geo_id").select(
        "geo_id", "geo_name", "ga_location_id", "ga_city", "area_pct")
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    return out


def postcode_sector_polygons(centroids: DataFrame, land: DataFrame, path: str | None = None) -> DataFrame:
    """Voronoi cells of sector centres clipped to the land, a row for each sector."""
    pieces = mask_pieces(land)
    # Cells find their sector by its exact centre, so centres are worked out once.
    centroids = written(centroids, "sector_centres")
    sites = centroids.select(F.col("longitude").alias("x"), F.col("latitude").alias("y")).distinct()
    labelled = _clipped_cells(sites, pieces).join(centroids.select("post_sector", F.col("longitude").alias("x"), F.col("latitude").alias("y")),
                          ["x", "y"])
    out = labelled.select("post_sector", "geometry")
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    return out


def sector_crosswalk(sectors: DataFrame, zones: DataFrame) -> DataFrame:
    """Each sector's share of each small area's covered area (ellipsoidal)."""
    z = zones.select("geo_id", "geometry").where(F.col("geometry").isNotNull())
    pieces = intersection_areas(sectors.select("post_sector", "geometry"), "post_sector", z, "geo_id")
    return _normalised_crosswalk(pieces, "geo_id").select("geo_id", "post_sector", "area_pct")


# ---------------------------------------------------------------------------- joins to traffic and census

def location_regions(locations: DataFrame, outline_shapes: DataFrame) -> DataFrame:
    """Broadcast regions whose interior holds each location (null row if none)."""
    return assign_points_to_regions(locations, "ga_location_id", "longitude", "latitude", tv_regions(outline_shapes))


def main_view_rows(sessions: DataFrame, catalogue: DataFrame, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """UK rows of the main views in the date range, each row_id once."""
    return once_per_row(main_view_traffic(sessions, catalogue, date_from, date_to), ["view_id", "city", "latitude", "longitude", "sessions"], sessions)


def _match_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Sessions per view and location; summed per place first, so a busy city joins as a few rows."""
    rows = rows.groupBy("view_id", "city", "latitude", "longitude").agg(F.sum("sessions").alias("sessions"))
    keys = locations.select("ga_location_id", F.col("city").alias("_c"), F.col("lat_raw").alias("_la"), F.col("lon_raw").alias("_lo"))
    return rows.join(keys, (rows["city"] == keys["_c"]) & (rows["latitude"] == keys["_la"]) & (rows["longitude"] == keys["_lo"]))


def location_sessions(sessions: DataFrame, catalogue: DataFrame, locations: DataFrame) -> DataFrame:
    """UK sessions of the main views per view and location: (view_id, ga_location_id, sessions)."""
    rows = _match_locations(main_view_rows(sessions, catalogue), locations)
    return rows.groupBy("view_id", "ga_location_id").agg(F.sum("sessions").alias("sessions"))


def traffic_by_region(sessions: DataFrame, catalogue: DataFrame, locations: DataFrame,
                      regions: DataFrame) -> DataFrame:
    """UK main-view sessions per view and broadcast region of the location.

    Sessions are first summed per (view, location) - a partial aggregate - and
    only then spread over the location's regions.
    """
    per_loc = location_sessions(sessions, catalogue, locations)
    return per_loc.join(regions, "ga_location_id").groupBy("view_id", "region_code").agg(
        F.sum("sessions").alias("sessions"))


def catchment_penetration(sessions: DataFrame, catalogue: DataFrame, locations: DataFrame,
                          catchment_facts: DataFrame) -> DataFrame:
    """Sessions per thousand apportioned residents for every location."""
    rows = _match_locations(main_view_rows(sessions, catalogue), locations)
    per_loc = rows.groupBy("ga_location_id").agg(F.sum("sessions").alias("_s"))
    res = catchment_facts.where(F.col("name") == RESIDENTS).groupBy("ga_location_id").agg(
        F.sum("value").alias("residents"))
    out = locations.select("ga_location_id", F.col("city").alias("ga_city")).join(
        per_loc, "ga_location_id", "left").join(res, "ga_location_id", "left")
    return out.select(
        "ga_location_id", "ga_city", F.coalesce("_s", F.lit(0)).cast("long").alias("sessions"), "residents",
        (F.lit(1000.0) * F.try_divide(F.coalesce("_s", F.lit(0)).cast("double"), F.col("residents"))).alias("sessions_per_1000"),
    )


def facts_by_region(facts: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Small-area counts summed per broadcast region (areas without a region dropped)."""
    lk = region_lookup.where(F.col("region_code").isNotNull()).select("geo_id", "region_code").distinct()
    from arealink.functions.numbers import strict_sum
    return facts.join(lk, "geo_id").groupBy("region_code", "name").agg(strict_sum("value").alias("value"))


def apportion_counts(facts: DataFrame, crosswalk: DataFrame, path: str | None = None) -> DataFrame:
    """Census counts per catchment: (ga_location_id, ga_city, name, value)."""
    out = apportion(facts, crosswalk, ["ga_location_id", "ga_city"])
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    return out


def catchment_residents(catchment_facts: DataFrame) -> DataFrame:
    """Counts per catchment with their share of the catchment's residents.

    The share is null where the catchment has no usual residents, or none known.
    """
    total = catchment_facts.where(F.col("name") == RESIDENTS).select("ga_location_id", "ga_city", F.col("value").alias("_residents"))
    city = total.withColumnsRenamed({"ga_location_id": "_id", "ga_city": "_city"})
    joined = catchment_facts.join(city, (F.col("ga_location_id") == F.col("_id")) & F.col("ga_city").eqNullSafe(F.col("_city")), "left")
    return joined.select("ga_location_id", "ga_city", "name", "value", F.try_divide("value", F.col("_residents")).alias("share"))


def apportion_accuracy(locations: DataFrame, catchment_facts: DataFrame, facts: DataFrame,
                       directory: DataFrame, latlon: DataFrame) -> DataFrame:
    """Residents per catchment by area weighting beside a count that follows where postcodes lie.

    Area weighting takes people to be spread evenly over a small area.  The second count spreads them over
    the area's live residential postcodes and gives each postcode's part to the nearest location, or to
    equally near ones in equal parts.  A ratio far from 1 marks a catchment whose figures mislead.
    (ga_location_id, ga_city, by_area, by_postcode, ratio), one row per location.
    """
    homes = directory.where("doterm is null and usertype = 0 and lsoa11cd is not null").join(latlon, F.col("pcd7") == F.col("postcode")).select(
        F.col("pcd7").alias("point"), F.col("lsoa11cd").alias("geo_id"), F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    people = facts.where(F.col("name") == RESIDENTS).select("geo_id", "value")
    each = homes.groupBy("geo_id").agg(F.count(F.lit(1)).alias("_homes")).join(people, "geo_id").select("geo_id", (F.col("value") / F.col("_homes")).alias("part"))
    points = written(homes.join(each, "geo_id").select("point", "x", "y", "part"), "home_postcodes")
    sites = locations.where("longitude is not null and latitude is not null").select("ga_location_id", F.col("longitude").alias("site_x"), F.col("latitude").alias("site_y"))
    nearest = nearest_sites(points, sites.select(F.col("site_x").alias("x"), F.col("site_y").alias("y")))
    # Postcodes are summed per set of equally near sites before they meet the locations there.
    sharing = sites.groupBy("site_x", "site_y").agg(F.count(F.lit(1)).alias("_here"))
    shared = nearest.join(sharing, ["site_x", "site_y"])
    ways = F.sum("_here").over(Window.partitionBy("point"))
    per_site = shared.withColumn("_each", F.col("part") / ways).groupBy("site_x", "site_y").agg(F.sum("_each").alias("by_postcode"))
    by_postcode = sites.join(per_site, ["site_x", "site_y"]).select("ga_location_id", "by_postcode")
    by_area = catchment_facts.where(F.col("name") == RESIDENTS).groupBy("ga_location_id").agg(F.sum("value").alias("by_area"))
    out = locations.select("ga_location_id", F.col("city").alias("ga_city")).join(by_area, "ga_location_id", "left").join(by_postcode, "ga_location_id", "left")
    return out.select("ga_location_id", "ga_city", F.coalesce("by_area", F.lit(0.0)).alias("by_area"), F.coalesce("by_postcode", F.lit(0.0)).alias("by_postcode")) \
        .withColumn("ratio", F.try_divide("by_postcode", F.col("by_area")))


def facts_by_sector(facts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Census counts per postcode sector by area weighting."""
    return apportion(facts, crosswalk, ["post_sector"])


# ---------------------------------------------------------------------------- reference SQL

POSTCODE_PARTS_SQL = """
SELECT pcd7, left(pcd7, length(pcd7) - 2) AS post_sector,
       NULLIF(regexp_extract(pcd7, '^[^0-9]+'), '') AS post_area,
       doterm IS NULL AS live, oa11cd, lsoa11cd
FROM postcode_directory
"""
