"""Ready-to-run jobs: each reads the input tables from a folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per input table (``<name>.parquet``).  Outputs that a job
publishes are written under the run folder inside the shared
``spark.checkpoint.dir`` (see ``arealink.session.run_dir``).  Parameters are
the documented defaults; call the functions in ``arealink.plans`` directly to
change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealink.plans import census as C
from arealink.plans import traffic as T
from arealink.session import run_dir, shared_root, ship_package, written
from arealink.sources.tables import read_dictionary, read_table


def _census_inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "census_lines"),
        read_dictionary(spark, data_dir),
        read_table(spark, data_dir, "postcode_directory"),
    )


# ----------------------------------------------------------------------------- census

def census_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.sources.census_files import census_files
    return census_files(read_table(spark, data_dir, "census_lines")).drop("fields")


def census_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, _ = _census_inputs(spark, data_dir)
    return C.header_map(lines, C.census_dictionary(dictionary)).drop("table_code")


def census_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.census_dictionary(read_dictionary(spark, data_dir)).drop("_order")


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, _ = _census_inputs(spark, data_dir)
    return C.dictionary_coverage(lines, C.census_dictionary(dictionary))


def census_long_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, _ = _census_inputs(spark, data_dir)
    return C.long_facts(lines, C.census_dictionary(dictionary), "2011")


def harmonize_census(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    return C.harmonize_census(lines, dictionary, directory, run_dir(spark, "facts_lsoa_2011"))


def census_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published 2011 facts: one row per small area, one column per variable in dictionary order."""
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    path = run_dir(spark, "facts_lsoa_2011_wide")
    C.harmonize_census(lines, dictionary, directory, path)
    return spark.read.parquet(path)


def harmonize_census_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    return C.harmonize_census_2021(lines, dictionary, directory, run_dir(spark, "facts_lsoa_2021"))


def census_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    return C.duplicate_audit(C.merged_facts_2011(lines, C.census_dictionary(dictionary), directory))


def census_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    return C.null_report(C.merged_facts_2011(lines, C.census_dictionary(dictionary), directory))


def census_change(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    f11 = C.harmonize_census(lines, dictionary, directory)
    f21 = C.harmonize_census_2021(lines, dictionary, directory)
    return C.census_change(f11, f21)


def census_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    facts = C.harmonize_census(lines, dictionary, directory)
    return C.census_rollup(facts, directory, "msoa").unionByName(C.census_rollup(facts, directory, "lad"))


def area_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.area_hierarchy(read_table(spark, data_dir, "postcode_directory"), run_dir(spark, "lookup_areas"))


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hierarchy_conflicts(read_table(spark, data_dir, "postcode_directory"))


# ----------------------------------------------------------------------------- traffic

def _traffic(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "traffic_sessions"), read_table(spark, data_dir, "view_catalogue")


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    return T.traffic_report(sessions, catalogue)


def view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    return T.view_totals(T.traffic_report(sessions, catalogue), catalogue)


def _panel(sessions, catalogue):
    return T.benchmark_panel(T.view_totals(T.traffic_report(sessions, catalogue), catalogue))


def benchmark_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    return _panel(sessions, catalogue)


def traffic_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    report = T.traffic_report(sessions, catalogue)
    panel = T.benchmark_panel(T.view_totals(report, catalogue))
    return T.traffic_benchmark(report, panel, run_dir(spark, "traffic_benchmark"))


def benchmark_index(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    report = T.traffic_report(sessions, catalogue)
    panel = T.benchmark_panel(T.view_totals(report, catalogue))
    return T.benchmark_index(report, T.traffic_benchmark(report, panel))


def _busiest_main_view_city(sessions: DataFrame, catalogue: DataFrame) -> tuple[str, str]:
    """The first main view by id and its busiest UK city: the default demographic subject."""
    view = T.main_views(catalogue).orderBy("view_id").first()
    if view is None:
        view = catalogue.orderBy("view_id").first()
    rows = T.session_rows(sessions, T.DEFAULT_FROM, T.DEFAULT_TO, {"view_id": view["view_id"], "country": T.UK},
                          None, ["city", "sessions"])
    city = (
        rows.where(F.col("city") != T.NOT_SET).groupBy("city").agg(F.sum("sessions").alias("s"))
        .orderBy(F.desc("s"), "city").first()
    )
    return view["view_id"], (city["city"] if city else T.NOT_SET)


def city_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    view_id, city = _busiest_main_view_city(sessions, catalogue)
    return T.city_demographics(sessions, view_id, T.DEFAULT_FROM, T.DEFAULT_TO, city)


def demographic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    view_id, _ = _busiest_main_view_city(sessions, catalogue)
    return T.demographic_shares(sessions, view_id)


def demographic_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    return T.demographic_benchmark(sessions, _panel(sessions, catalogue))


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _locations(spark, data_dir).select("ga_location_id", "city", "latitude", "longitude")


def view_report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, catalogue = _traffic(spark, data_dir)
    return T.view_report_snapshot(T.traffic_report(sessions, catalogue), catalogue,
                                  run_dir(spark, "view_report_snapshot"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, _ = _traffic(spark, data_dir)
    return T.late_arrival_report(sessions)


# ----------------------------------------------------------------------------- boundaries

def _shapes(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "area_shapes"), read_table(spark, data_dir, "outline_shapes")


def _prepared_lsoa(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    area_shapes, outline = _shapes(spark, data_dir)
    return B.prepare_boundaries(area_shapes, outline, layers=("lsoa",)).where(F.col("layer") == "lsoa")


def prepare_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    area_shapes, outline = _shapes(spark, data_dir)
    return B.prepare_boundaries(area_shapes, outline, path=run_dir(spark, "shapes"))


def land_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    _, outline = _shapes(spark, data_dir)
    return B.land_mask(outline, path=run_dir(spark, "land_mask"))


def layer_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    return B.layer_validity_report(*_shapes(spark, data_dir))


def dissolve_to_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    small_areas = written(B.repaired_small_areas(read_table(spark, data_dir, "area_shapes")), "repaired_small_areas")
    directory = read_table(spark, data_dir, "postcode_directory")
    return B.dissolve_to_parent(small_areas, directory, "msoa").unionByName(
        B.dissolve_to_parent(small_areas, directory, "lad"))


def dissolve_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    small_areas = written(B.repaired_small_areas(read_table(spark, data_dir, "area_shapes")), "repaired_small_areas")
    directory = read_table(spark, data_dir, "postcode_directory")
    return B.dissolve_validity(small_areas, directory, "msoa").unionByName(B.dissolve_validity(small_areas, directory, "lad"))


def zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    return B.zone_areas(read_table(spark, data_dir, "area_shapes"))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    return B.zone_centroids(read_table(spark, data_dir, "area_shapes"))


def _region_lookup(spark: SparkSession, data_dir: str, path: str | None = None, csv_path: str | None = None):
    from arealink.plans import boundaries as B
    _, outline = _shapes(spark, data_dir)
    return B.assign_regions(_prepared_lsoa(spark, data_dir), outline, path, csv_path)


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _region_lookup(spark, data_dir, run_dir(spark, "lsoa_macro_match"), run_dir(spark, "lsoa_macro_match_csv"))


# ----------------------------------------------------------------------------- postcodes

def postcode_latlon(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    return K.postcode_latlon(read_table(spark, data_dir, "postcode_points"))


def postcode_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    return K.postcode_geography(read_table(spark, data_dir, "postcode_directory"))


def postcode_zone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    from arealink.plans import catchments as K
    repaired = written(B.repaired_small_areas(read_table(spark, data_dir, "area_shapes")), "repaired_small_areas")
    return K.postcode_zone_check(read_table(spark, data_dir, "postcode_points"),
                                 read_table(spark, data_dir, "postcode_directory"), repaired)


def postcode_sector_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    return K.sector_centroids(K.postcode_latlon(read_table(spark, data_dir, "postcode_points")))


def _sector_polygons(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    from arealink.plans import boundaries as B
    from arealink.plans import catchments as K
    _, outline = _shapes(spark, data_dir)
    cents = K.sector_centroids(K.postcode_latlon(read_table(spark, data_dir, "postcode_points")))
    return K.postcode_sector_polygons(cents, B.land_mask(outline), path)


def postcode_sector_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sector_polygons(spark, data_dir, run_dir(spark, "shapes_post_sectors"))


def _sector_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    return K.sector_crosswalk(_sector_polygons(spark, data_dir), _prepared_lsoa(spark, data_dir))


def sector_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sector_crosswalk(spark, data_dir)


# ----------------------------------------------------------------------------- catchments

def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table, written once for the job that asks and read back."""
    sessions, catalogue = _traffic(spark, data_dir)
    return T.location_dimension(sessions, catalogue, path=run_dir(spark, "unique_geo"))


def _catchments(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    from arealink.plans import boundaries as B
    from arealink.plans import catchments as K
    _, outline = _shapes(spark, data_dir)
    return K.location_catchments(_locations(spark, data_dir), B.coast_mask(outline), path)


def location_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catchments(spark, data_dir, run_dir(spark, "ga_voronoi")).select("ga_location_id", "city", "geometry")


def _area_crosswalk(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    from arealink.plans import catchments as K
    # Both layers are read several times; written once, they are computed once.
    zones = written(_prepared_lsoa(spark, data_dir), "prepared_lsoa")
    return K.area_crosswalk(_catchments(spark, data_dir, run_dir(spark, "ga_voronoi")), zones, path)


def area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _area_crosswalk(spark, data_dir, run_dir(spark, "lsoa_ga_lookup"))


def location_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    _, outline = _shapes(spark, data_dir)
    return K.location_regions(_locations(spark, data_dir), outline)


def traffic_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    sessions, catalogue = _traffic(spark, data_dir)
    _, outline = _shapes(spark, data_dir)
    locs = _locations(spark, data_dir)
    return K.traffic_by_region(sessions, catalogue, locs, K.location_regions(locs, outline))


def _facts_2011(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    return C.harmonize_census(lines, dictionary, directory)


def _catchment_facts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    from arealink.plans import catchments as K
    return K.apportion_counts(_facts_2011(spark, data_dir), _area_crosswalk(spark, data_dir), path)


def apportion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catchment_facts(spark, data_dir, run_dir(spark, "facts_ga_2011"))


def apportion_counts_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    facts = C.harmonize_census_2021(lines, dictionary, directory)
    return K.apportion_counts(facts, _area_crosswalk(spark, data_dir), run_dir(spark, "facts_ga_2021"))


def catchment_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    return K.catchment_residents(_catchment_facts(spark, data_dir, run_dir(spark, "facts_ga_2011")))


def catchment_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    sessions, catalogue = _traffic(spark, data_dir)
    return K.catchment_penetration(sessions, catalogue, _locations(spark, data_dir),
                                   _catchment_facts(spark, data_dir))


def apportion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    facts = _facts_2011(spark, data_dir)
    return K.apportion_accuracy(_locations(spark, data_dir), K.apportion_counts(facts, _area_crosswalk(spark, data_dir)), facts,
                                read_table(spark, data_dir, "postcode_directory"), postcode_latlon(spark, data_dir))


def _location_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    sessions, catalogue = _traffic(spark, data_dir)
    return written(K.location_sessions(sessions, catalogue, _locations(spark, data_dir)), "location_sessions")


def area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import audience as A
    return A.area_traffic(_location_sessions(spark, data_dir), area_crosswalk(spark, data_dir), _facts_2011(spark, data_dir))


def traffic_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import audience as A
    return A.traffic_drivers(_location_sessions(spark, data_dir), catchment_residents(spark, data_dir))


def traffic_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import audience as A
    mix = written(catchment_segment_mix(spark, data_dir), "catchment_segment_mix")
    return A.traffic_potential(_location_sessions(spark, data_dir), mix, _locations(spark, data_dir))


def facts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    return K.facts_by_region(_facts_2011(spark, data_dir), _region_lookup(spark, data_dir))


def facts_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    return K.facts_by_sector(_facts_2011(spark, data_dir), _sector_crosswalk(spark, data_dir))


# ----------------------------------------------------------------------------- segments

def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    return S.per_capita_rates(_facts_2011(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    return S.standardized_features(S.per_capita_rates(_facts_2011(spark, data_dir)))


def measure_quantile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    return S.measure_quantile_classes(_facts_2011(spark, data_dir))


def _first_district(directory: DataFrame, zones: DataFrame) -> str:
    """The smallest district code holding prepared zones: the default map subject."""
    pairs = C.child_parent_pairs(directory, "lsoa11cd", "ladcd")
    row = pairs.join(zones.select(F.col("geo_id").alias("_child")), "_child").agg(F.min("_parent")).first()
    return row[0]


def choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    directory = read_table(spark, data_dir, "postcode_directory")
    zones = _prepared_lsoa(spark, data_dir)
    return S.choropleth_table(zones, _facts_2011(spark, data_dir), directory, _first_district(directory, zones))


def _segments_2011(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    from arealink.plans import segments as S
    return S.segment_areas(_facts_2011(spark, data_dir), path=path)


def segment_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments_2011(spark, data_dir, run_dir(spark, "clusters_lsoa_2011"))


def label_segments(spark: SparkSession, data_dir: str, names: dict[int, str] | None = None) -> DataFrame:
    """The 2011 segmentation with named clusters; without names they are called Segment 1 to 12."""
    from arealink.plans import segments as S
    names = names or {k: f"Segment {k}" for k in range(1, 13)}
    table = spark.createDataFrame(list(names.items()), "cluster int, cluster_name string")
    return S.label_segments(segment_areas(spark, data_dir), table, run_dir(spark, "named_clusters_lsoa_2011"))


def segment_areas_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    facts = C.harmonize_census_2021(lines, dictionary, directory)
    return S.segment_areas(facts, path=run_dir(spark, "clusters_lsoa_2021"))


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    facts = C.harmonize_census(lines, dictionary, directory)
    later = C.harmonize_census_2021(lines, dictionary, directory)
    return S.segment_drift(S.segment_areas(facts, path=run_dir(spark, "clusters_lsoa_2011")), facts, later)


def segment_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import boundaries as B
    from arealink.plans import segments as S
    facts = _facts_2011(spark, data_dir)
    shapes = B.repaired_small_areas(read_table(spark, data_dir, "area_shapes"))
    return S.segment_patches(S.segment_areas(facts, path=run_dir(spark, "clusters_lsoa_2011")), facts, shapes, run_dir(spark, "segment_patches"))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    return S.cluster_sizes(_segments_2011(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    facts = _facts_2011(spark, data_dir)
    rates = S.per_capita_rates(facts)
    return S.cluster_profiles(S.segment_areas(facts), rates, S.standardized_features(rates))


def segment_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    return S.segment_map_layer(_prepared_lsoa(spark, data_dir), _segments_2011(spark, data_dir))


def catchment_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    facts = _facts_2011(spark, data_dir)
    return S.catchment_segment_mix(facts, S.segment_areas(facts), _area_crosswalk(spark, data_dir))


def segment_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import catchments as K
    from arealink.plans import segments as S
    sessions, catalogue = _traffic(spark, data_dir)
    mix = written(catchment_segment_mix(spark, data_dir), "catchment_segment_mix")
    return S.segment_traffic_index(K.location_sessions(sessions, catalogue, _locations(spark, data_dir)), mix)


def postcode_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.plans import segments as S
    return S.postcode_segments(read_table(spark, data_dir, "postcode_directory"), label_segments(spark, data_dir),
                               _region_lookup(spark, data_dir), run_dir(spark, "postcode_segments"))


def census_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of both censuses from the source files to the catchments."""
    from arealink.plans import catchments as K
    lines, dictionary, directory = _census_inputs(spark, data_dir)
    crosswalk = area_crosswalk(spark, data_dir)
    clean = C.census_dictionary(dictionary)
    totals = [
        C.control_totals(C.long_facts(lines, clean, str(vintage)), directory, facts, K.apportion_counts(facts, crosswalk), vintage)
        for vintage, facts in ((2011, C.harmonize_census(lines, dictionary, directory)), (2021, C.harmonize_census_2021(lines, dictionary, directory)))
    ]
    return totals[0].unionByName(totals[1])


# ----------------------------------------------------------------------------- publishing

def published_place(spark: SparkSession) -> str:
    """Where datasets are published unless a job names another place."""
    return f"{shared_root(spark)}/arealink/published"


def publish_datasets(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Rebuild all published datasets and list them with their rows.

    ``arealink.sources.store.read_dataset(spark, place, name)`` reads them.
    """
    from functools import partial

    from arealink.plans.publishing import published_datasets
    from arealink.sources.store import publish
    ship_package(spark)
    datasets = published_datasets(partial(read_table, spark, data_dir), read_dictionary(spark, data_dir))
    return publish(spark, place or published_place(spark), datasets)


# ----------------------------------------------------------------------------- incremental loads

def traffic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.streaming import traffic as ST
    work = run_dir(spark, "traffic_clean")
    return ST.traffic_ingest(read_table(spark, data_dir, "traffic_sessions"), f"{work}/clean", f"{work}/quarantine")


def _source(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def traffic_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.streaming import traffic as ST
    work = run_dir(spark, "traffic_stream")
    return ST.stream_ingest(spark, _source(data_dir, "traffic_sessions"), f"{work}/clean",
                            f"{work}/quarantine", f"{work}/checkpoint")


def daily_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.streaming import traffic as ST
    work = run_dir(spark, "daily_sessions")
    return ST.stream_daily_sessions(spark, _source(data_dir, "traffic_sessions"), work, f"{work}/checkpoint")


def traffic_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.streaming import traffic as ST
    work = run_dir(spark, "report_upsert")
    return ST.stream_report_upsert(spark, _source(data_dir, "traffic_sessions"), work, f"{work}/checkpoint")


def location_ids_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.streaming import traffic as ST
    work = run_dir(spark, "location_ids")
    return ST.stream_location_ids(spark, _source(data_dir, "traffic_sessions"),
                                  read_table(spark, data_dir, "view_catalogue"), work, f"{work}/checkpoint")


def census_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from arealink.streaming import census as SC
    work = run_dir(spark, "census_incremental")
    return SC.stream_census_load(spark, _source(data_dir, "census_lines"),
                                 C.census_dictionary(read_dictionary(spark, data_dir)),
                                 read_table(spark, data_dir, "postcode_directory"), work, f"{work}/checkpoint")
