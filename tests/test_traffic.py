"""Traffic jobs against reference SQL at sf0.01 and on hand-made rows (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arealink.plans import traffic as T
from arealink.sources.tables import read_table
from tests.conftest import duckdb_rows, normalise

TABLES = ["traffic_sessions", "view_catalogue"]


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return read_table(spark, sf001, "traffic_sessions"), read_table(spark, sf001, "view_catalogue")


def _same(df, sql, data_dir, digits=9):
    assert normalise(df.collect(), digits) == normalise(duckdb_rows(sql, data_dir, TABLES), digits)


def test_report_and_totals_match_sql(inputs, sf001):
    sessions, catalogue = inputs
    report = T.traffic_report(sessions, catalogue)
    _same(report, T.SESSIONS_BY_VIEW_AND_PLACE_SQL, sf001)
    _same(T.view_totals(report, catalogue), T.VIEW_TOTALS_SQL, sf001)
    _same(T.benchmark_panel(T.view_totals(report, catalogue)), T.BUSIEST_VIEW_PANEL_SQL, sf001)


def test_benchmark_matches_sql_with_a_non_empty_panel(inputs, sf001):
    sessions, catalogue = inputs
    report = T.traffic_report(sessions, catalogue)
    panel = T.benchmark_panel(T.view_totals(report, catalogue), min_rows=40)
    assert panel.count() > 0
    sql = T.COORDINATE_BENCHMARK_SQL.replace("n_rows >= 800", "n_rows >= 40")
    _same(T.traffic_benchmark(report, panel), sql, sf001)


def test_location_dimension_and_late_arrivals_match_sql(inputs, sf001):
    sessions, catalogue = inputs
    locs = T.location_dimension(sessions, catalogue).select("ga_location_id", "city", "latitude", "longitude")
    _same(locs, T.MAIN_VIEW_LOCATIONS_SQL, sf001)
    _same(T.late_arrival_report(sessions), T.LATE_ARRIVALS_SQL, sf001)


SCHEMA = ("row_id long, view_id string, ts timestamp, loaded_at timestamp, country string, city string, "
          "latitude string, longitude string, age_bracket string, gender string, sessions long")
DAY = dt.datetime(2021, 6, 1, 10)


def _rows(spark, specs):
    rows = []
    for i, (view, city, lat, lon, sessions, *demog) in enumerate(specs):
        age, gender = (demog + [None, None])[:2]
        rows.append((i, view, DAY, DAY, "United Kingdom", city, lat, lon, age, gender, sessions))
    return spark.createDataFrame(rows, SCHEMA)


def test_busiest_view_too_small_leaves_no_fallback(spark):
    totals = spark.createDataFrame(
        [("1", "w", 5000, 799), ("2", "w", 4000, 900), ("3", None, 10, 900)],
        "view_id string, website_url string, sessions long, n_rows long")
    got = T.benchmark_panel(totals).collect()
    assert [(r["view_id"], r["website_url"]) for r in got] == [("3", None)]


def test_benchmark_shares_keep_not_set_in_denominator(spark):
    report = spark.createDataFrame(
        [("1", "P", "50.1", "-6.1", 50), ("1", "Q", "50.2", "-6.2", 30), ("1", "(not set)", "0.0000", "0.0000", 20),
         ("2", "P", "50.1", "-6.1", 10)],
        "view_id string, city string, latitude string, longitude string, sessions long")
    panel = spark.createDataFrame([("1",), ("2",)], "view_id string")
    got = {(r["latitude"], r["longitude"]): r["sessions_pct"] for r in T.traffic_benchmark(report, panel).collect()}
    assert got == {(50.1, -6.1): pytest.approx(0.75), (50.2, -6.2): pytest.approx(0.3)}


def test_demographic_shares_use_city_total(spark):
    rows = _rows(spark, [("v", "Alpha", "50", "-6", 30, "18-24", "male"), ("v", "Alpha", "50", "-6", 20, "25-34", "female"),
                         ("v", "Alpha", "50", "-6", 50), ("v", "Beta", "51", "-6", 5, "65+", None)])
    got = {(r["city"], r["age_gender"]): (r["sessions"], r["demog_pct"]) for r in T.demographic_shares(rows, "v").collect()}
    assert got[("Alpha", "18-24_male")] == (100, pytest.approx(0.3))
    assert got[("Alpha", "25-34_female")] == (100, pytest.approx(0.2))
    assert got[("Alpha", "NA_NA")] == (100, pytest.approx(0.5))
    assert got[("Beta", "65+_NA")] == (5, pytest.approx(1.0))


def test_first_ten_cities_are_taken_before_not_set_is_removed(spark):
    specs = [("v", name, "50", "-6", 1) for name in ["(not set)"] + [f"City{i:02d}" for i in range(12)]]
    got = {r["city"] for r in T.demographic_shares(_rows(spark, specs), "v").collect()}
    assert got == {f"City{i:02d}" for i in range(9)}


def test_repeated_deliveries_count_once(spark):
    rows = _rows(spark, [("v", "Alpha", "50", "-6", 7)])
    doubled = rows.unionByName(rows)
    report = T.traffic_report(doubled, spark.createDataFrame([("v", "All Web Site Data")], "view_id string, view_name string"))
    assert [r["sessions"] for r in report.collect()] == [7]


def test_snapshot_round_trip(spark, scratch, inputs):
    sessions, catalogue = inputs
    report = T.traffic_report(sessions, catalogue)
    snap = T.view_report_snapshot(report, catalogue, f"{scratch}/snap")
    assert snap.count() == catalogue.count()
    flat = snap.select("view_id", F.inline("report"))
    assert normalise(flat.collect()) == normalise(report.collect())
    empty = snap.where(F.size("report") == 0).count()
    assert empty == catalogue.join(report.select("view_id").distinct(), "view_id", "left_anti").count()


def test_only_the_origin_is_dropped(spark):
    report = spark.createDataFrame(
        [("v", "a", "0", "0", 1), ("v", "b", "0", "1", 1), ("v", "c", "x", "0", 1), ("v", "d", "x", "1", 1)],
        "view_id string, city string, latitude string, longitude string, sessions long")
    kept = sorted(r["city"] for r in T._coordinate_shares(report).collect())
    assert kept == ["b", "d"]


def test_report_with_other_dimensions_and_filters(spark):
    rows = _rows(spark, [("v", "Alpha", "50", "-6", 3, "18-24", "male"), ("v", "Alpha", "50", "-6", 4, "18-24", "female"),
                         ("v", "Beta", "51", "-6", 5, "18-24", "male"), ("w", "Alpha", "50", "-6", 9, "18-24", "male")])
    catalogue = spark.createDataFrame([("v", "All Web Site Data"), ("w", "Other")], "view_id string, view_name string")
    got = T.traffic_report(rows, catalogue, date_from="2021-06-01", date_to="2021-06-01",
                           filters={"gender": "male"}, dimensions=["age_bracket"],
                           views=catalogue.where("view_id = 'v'"))
    assert [(r["view_id"], r["age_bracket"], r["sessions"]) for r in got.collect()] == [("v", "18-24", 8)]
    outside = T.traffic_report(rows, catalogue, date_from="2021-06-02", date_to="2021-06-30")
    assert outside.count() == 0


def test_index_against_the_benchmark(spark):
    report = spark.createDataFrame([("a", "X", "51", "-1", 30), ("a", "Y", "51.0", "-1.0", 10), ("a", "Z", "52", "0", 60), ("b", "X", "51", "-1", 1), ("b", "Q", "10", "10", 3)],
                                   "view_id string, city string, latitude string, longitude string, sessions long")
    benchmark = spark.createDataFrame([(51.0, -1.0, 0.5), (52.0, 0.0, 0.0)], "latitude double, longitude double, sessions_pct double")
    got = {(r["view_id"], r["latitude"]): (r["share"], r["benchmark_pct"], r["index"]) for r in T.benchmark_index(report, benchmark).collect()}
    assert got == {("a", 51.0): (pytest.approx(0.4), 0.5, pytest.approx(80)), ("a", 52.0): (pytest.approx(0.6), 0.0, None), ("b", 51.0): (0.25, 0.5, 50.0)}


def test_age_and_gender_mix_of_the_panel_and_of_a_city(spark):
    """Made-up sessions: row 1 was delivered twice, row 5 is from abroad, row 6 too late."""
    day, late = dt.datetime(2021, 6, 1, 12), dt.datetime(2023, 1, 15)
    uk = "United Kingdom"
    rows = [(1, "a", day, uk, "X", "18-24", "male", 10), (1, "a", day, uk, "X", "18-24", "male", 10), (2, "a", day, uk, "Y", None, "male", 30),
            (3, "b", day, uk, "X", "18-24", "male", 5), (4, "c", day, uk, "X", "18-24", "male", 99), (5, "a", day, "France", "X", "18-24", "male", 7), (6, "a", late, uk, "X", "18-24", "male", 8)]
    sessions = spark.createDataFrame(rows, "row_id long, view_id string, ts timestamp, country string, city string, age_bracket string, gender string, sessions long")
    panel = spark.createDataFrame([("a",), ("b",)], "view_id string")
    got = {tuple(r) for r in T.demographic_benchmark(sessions, panel).collect()}
    assert got == {("18-24_male", 0.625, 2), ("NA_male", 0.75, 1)}
    city = T.city_demographics(sessions, "a", T.DEFAULT_FROM, T.DEFAULT_TO, "X")
    assert {tuple(r) for r in city.collect()} == {("18-24_male", 17)}


def test_delivered_rows_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(T, "ROWS_PER_TASK", 100)
    delivered = spark.range(1000).select(F.col("id").alias("row_id"), (F.col("id") % 7).alias("sessions"))
    for times in (1, 3):
        table = delivered.crossJoin(spark.range(times).select(F.lit(0).alias("copy")))
        once = T.once_per_row(table, ["sessions"])
        assert once.rdd.getNumPartitions() == 10 * times
        assert once.count() == 1000 and once.select("row_id").distinct().count() == 1000
