"""All published datasets, each made from the published rows of those it needs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealink.plans import boundaries as B
from arealink.plans import catchments as K
from arealink.plans import census as C
from arealink.plans import segments as S
from arealink.plans import traffic as T
from arealink.session import written
from arealink.sources.store import Dataset


def _layer(shapes: DataFrame, name: str) -> DataFrame:
    return shapes.where(F.col("layer") == name)


def _check_locations(rows: DataFrame) -> None:
    """Location ids run from 1 without gaps."""
    ids = rows.agg(F.count(F.lit(1)).alias("n"), F.min("ga_location_id").alias("low"), F.max("ga_location_id").alias("high")).first()
    if ids["n"] and (ids["low"], ids["high"]) != (1, ids["n"]):
        raise ValueError("location ids have gaps")


def _check_shares(rows: DataFrame) -> None:
    """An area is not given away more than once."""
    over = rows.groupBy("geo_id").agg(F.sum("area_pct").alias("share")).where("share > 1 + 1e-6").first()
    if over:
        raise ValueError(f"shares of {over['geo_id']} add up to {over['share']}")


def published_datasets(table: Callable[[str], DataFrame], dictionary: DataFrame) -> list[Dataset]:
    """Every dataset that later jobs read.

    ``table`` gives the input tables by name; ``dictionary`` is the variable dictionary with its input
    order.  Census facts and apportioned counts are wide: one row per area or catchment, one column
    per variable.
    """
    directory, outlines = table("postcode_directory"), table("outline_shapes")
    catalogue = table("view_catalogue")
    catchment = ["ga_location_id", "ga_city"]
    order = cache(lambda: C.variable_order(C.census_dictionary(dictionary)))
    report = cache(lambda: written(T.traffic_report(table("traffic_sessions"), catalogue), "traffic_report"))

    def facts(harmonize: Callable[..., DataFrame]) -> Callable[[], DataFrame]:
        return lambda: C.wide_facts(harmonize(table("census_lines"), dictionary, directory), order(), ["geo_id"])

    def apportioned(wide: DataFrame, crosswalk: DataFrame) -> DataFrame:
        return C.wide_facts(K.apportion_counts(C.unpivoted(wide, ["geo_id"]), crosswalk), order(), catchment)

    def segments(wide: DataFrame) -> DataFrame:
        return S.segment_areas(C.unpivoted(wide, ["geo_id"]))

    def benchmark(snapshot: DataFrame) -> DataFrame:
        rows = T.snapshot_rows(snapshot)
        return T.traffic_benchmark(rows, T.benchmark_panel(T.view_totals(rows, catalogue)))

    return [
        Dataset("area_hierarchy", (), lambda: C.area_hierarchy(directory)),
        Dataset("prepare_boundaries", (), lambda: B.prepare_boundaries(table("area_shapes"), outlines), ("layer", "geo_id")),
        Dataset("land_mask", (), lambda: B.land_mask(outlines)),
        Dataset("view_report_snapshot", (), lambda: T.view_report_snapshot(report(), catalogue), ("view_id",),
                lambda rows: T.check_snapshot(rows, report())),
        Dataset("traffic_benchmark", ("view_report_snapshot",), benchmark, ("latitude", "longitude")),
        Dataset("location_dimension", ("view_report_snapshot",), lambda snapshot: T.numbered_locations(
            T.snapshot_rows(snapshot).join(T.main_views(catalogue), "view_id", "left_semi")), ("ga_location_id",), _check_locations),
        Dataset("location_catchments", ("location_dimension", "prepare_boundaries"),
                lambda places, shapes: K.location_catchments(places, _layer(shapes, "coastline"))),
        Dataset("area_crosswalk", ("location_catchments", "prepare_boundaries"),
                lambda cells, shapes: K.area_crosswalk(cells, _layer(shapes, "lsoa")), ("geo_id", "ga_location_id"), _check_shares),
        Dataset("assign_regions", ("prepare_boundaries",), lambda shapes: B.assign_regions(_layer(shapes, "lsoa"), outlines)),
        Dataset("postcode_sector_polygons", ("land_mask",), lambda land: K.postcode_sector_polygons(
            K.sector_centroids(K.postcode_latlon(table("postcode_points"))), land), ("post_sector",)),
        Dataset("harmonize_census", (), facts(C.harmonize_census), ("geo_id",)),
        Dataset("apportion_counts", ("harmonize_census", "area_crosswalk"), apportioned, tuple(catchment)),
        Dataset("segment_areas", ("harmonize_census",), segments, ("geo_id",)),
        Dataset("harmonize_census_2021", (), facts(C.harmonize_census_2021), ("geo_id",)),
        Dataset("apportion_counts_2021", ("harmonize_census_2021", "area_crosswalk"), apportioned, tuple(catchment)),
        Dataset("segment_areas_2021", ("harmonize_census_2021",), segments, ("geo_id",)),
    ]
