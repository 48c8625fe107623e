"""Web-traffic reports, benchmark panel, benchmarks and the location dimension.

The session export is the largest table.  It may deliver a row more than
once (exact copies sharing ``row_id``), one view can carry a large share of
all rows, and a few places are far busier than the rest.  So every job

* filters first (date range as a timestamp range, country, view semi-join),
  which Spark pushes into the Parquet scan;
* removes repeated deliveries with a distinct over ``row_id`` and the
  columns it needs (copies are identical), in tasks of a bounded number of
  rows;
* aggregates with partial (map-side) sums, so hot views and places are
  combined before they are shuffled;
* joins per-view totals back instead of sorting a view's rows in one task.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealink.functions.numbers import to_number
from arealink.functions.text import unite
from arealink.operators.tables import dense_row_ids, share_of_group, top_per_group

DEFAULT_FROM = dt.date(2021, 1, 1)
DEFAULT_TO = dt.date(2022, 12, 31)
UK = "United Kingdom"
MAIN_VIEW_NAME = "All Web Site Data"
NOT_SET = "(not set)"
DEFAULT_DIMENSIONS = ("city", "latitude", "longitude")
#: Delivered rows that one task compares with each other, in some 200 MB of memory at most.
ROWS_PER_TASK = 500_000


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def in_date_range(ts: Column, date_from, date_to) -> Column:
    """UTC date of ``ts`` within [date_from, date_to], as a pushable timestamp range.

    The bounds are UTC instants, so the result does not depend on the session
    time zone.
    """
    utc = dt.timezone.utc
    lo = dt.datetime.combine(_as_date(date_from), dt.time(), tzinfo=utc)
    hi = dt.datetime.combine(_as_date(date_to) + dt.timedelta(days=1), dt.time(), tzinfo=utc)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def once_per_row(df: DataFrame, columns: Sequence[str], export: DataFrame | None = None) -> DataFrame:
    """``columns`` of each delivered row, a repeated delivery counted once.

    Copies of a row are identical, so a distinct over row_id and the needed
    columns removes them.  Nearly all rows differ, and a task has to remember
    each of them: rows are dealt out by row_id to as many tasks as the table
    needs.  ``export`` is the table that ``df`` was filtered from, which can be
    counted without reading its columns.
    """
    tasks = max(1, math.ceil((df if export is None else export).count() / ROWS_PER_TASK))
    return df.select("row_id", *[c for c in columns if c != "row_id"]).repartition(tasks, "row_id").distinct()


def session_rows(sessions: DataFrame, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
                 filters: Mapping[str, object] | None = None,
                 views: DataFrame | None = None,
                 columns: Sequence[str] = ("view_id", "city", "latitude", "longitude", "sessions")) -> DataFrame:
    """Session rows in a date range matching equality filters, each row_id once."""
    df = sessions.where(in_date_range(F.col("ts"), date_from, date_to))
    for col, value in (filters or {}).items():
        df = df.where(F.col(col) == F.lit(value))
    if views is not None:
        df = df.join(views.select("view_id").distinct(), "view_id", "left_semi")
    return once_per_row(df, columns, sessions)


def traffic_report(sessions: DataFrame, catalogue: DataFrame, date_from=DEFAULT_FROM,
                   date_to=DEFAULT_TO, filters: Mapping[str, object] | None = None,
                   dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
                   views: DataFrame | None = None) -> DataFrame:
    """Sessions per view and dimension values, with no row cap.

    ``filters`` defaults to country = United Kingdom; ``views`` to every
    catalogue view.  Dimension values are the raw strings and nulls form
    their own group.
    """
    if filters is None:
        filters = {"country": UK}
    chosen = catalogue if views is None else views
    rows = session_rows(sessions, date_from, date_to, filters, chosen, ["view_id", *dimensions, "sessions"])
    return rows.groupBy("view_id", *dimensions).agg(F.sum("sessions").alias("sessions"))


def view_totals(report: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogue view: total report sessions and report row count (0 and 0 if none)."""
    per_view = report.groupBy("view_id").agg(
        F.sum("sessions").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return catalogue.select("view_id", "website_url").join(per_view, "view_id", "left").select(
        "view_id", "website_url",
        F.coalesce("_s", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows"),
    )


def benchmark_panel(totals: DataFrame, min_rows: int = 800) -> DataFrame:
    """Each website's busiest view, kept only if its report has at least ``min_rows`` rows.

    Websites are compared exactly by URL; ties go to the smallest view id.
    A website whose busiest view is too small contributes nothing.
    """
    busiest = top_per_group(totals, ["website_url"], [F.desc("sessions"), F.asc("view_id")])
    return busiest.where(F.col("n_rows") >= min_rows).select("website_url", "view_id", "sessions", "n_rows")


def _coordinate_shares(report: DataFrame) -> DataFrame:
    """Report rows with their share of the view's total and parsed coordinates.

    The total includes (not set) rows; rows are kept only if at least one
    coordinate parses to a non-zero number.
    """
    shared = share_of_group(report, ["view_id"], "sessions", "share")
    parsed = shared.select(
        "view_id", "city", "share",
        to_number(F.col("latitude")).alias("latitude"),
        to_number(F.col("longitude")).alias("longitude"),
    )
    return parsed.where((F.col("latitude") != 0) | (F.col("longitude") != 0))


def traffic_benchmark(report: DataFrame, panel: DataFrame, path: str | None = None) -> DataFrame:
    """Mean share of a panel view's traffic at each coordinate (not renormalised)."""
    panel_rows = report.join(panel.select("view_id"), "view_id", "left_semi")
    out = _coordinate_shares(panel_rows).groupBy("latitude", "longitude").agg(
        F.avg("share").alias("sessions_pct"))
    if path:
        out.write.mode("overwrite").parquet(path)
        return out.sparkSession.read.parquet(path)
    return out


def benchmark_index(report: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each view's share at each coordinate against the benchmark, 100 meaning typical."""
    shares = _coordinate_shares(report).groupBy("view_id", "latitude", "longitude").agg(
        F.sum("share").alias("share"))
    b = benchmark.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                         F.col("sessions_pct").alias("benchmark_pct"))
    joined = shares.join(
        b, shares["latitude"].eqNullSafe(b["_lat"]) & shares["longitude"].eqNullSafe(b["_lon"]))
    return joined.select(
        "view_id", "latitude", "longitude", "share", "benchmark_pct",
        (F.lit(100.0) * F.try_divide(F.col("share"), F.col("benchmark_pct"))).alias("index"),
    )


def age_gender(age: Column, gender: Column) -> Column:
    """``<age>_<gender>`` with a missing part written NA."""
    return unite(age, gender)


def city_demographics(sessions: DataFrame, view_id: str, date_from, date_to, city: str) -> DataFrame:
    """Sessions by age bracket and gender for one city of one view (no country filter)."""
    rows = session_rows(sessions, date_from, date_to, {"view_id": view_id, "city": city}, None,
                        ["age_bracket", "gender", "sessions"])
    return rows.groupBy(age_gender(F.col("age_bracket"), F.col("gender")).alias("age_gender")).agg(
        F.sum("sessions").alias("sessions_demog"))


def demographic_shares(sessions: DataFrame, view_id: str, date_from=DEFAULT_FROM,
                       date_to=DEFAULT_TO, n_cities: int = 10) -> DataFrame:
    """Age/gender shares of city sessions for the first ``n_cities`` cities by name.

    The first cities are taken before (not set) is removed, so fewer may
    remain.  A city with no demographic rows gives one row of nulls.
    """
    uk = session_rows(sessions, date_from, date_to, {"view_id": view_id, "country": UK}, None, ["city", "sessions"])
    cities = (
        uk.groupBy("city").agg(F.sum("sessions").alias("sessions"))
        .orderBy(F.col("city").asc_nulls_last()).limit(n_cities)
        .where(F.col("city") != NOT_SET)
    )
    view_rows = session_rows(sessions, date_from, date_to, {"view_id": view_id}, None,
                             ["city", "age_bracket", "gender", "sessions"])
    demog = (
        view_rows.join(cities.select("city"), "city", "left_semi")
        .groupBy("city", age_gender(F.col("age_bracket"), F.col("gender")).alias("age_gender"))
        .agg(F.sum("sessions").alias("sessions_demog"))
    )
    return cities.join(demog, "city", "left").select(
        "city", "sessions", "age_gender", "sessions_demog",
        F.try_divide(F.col("sessions_demog").cast("double"), F.col("sessions").cast("double")).alias("demog_pct"),
    )


def demographic_benchmark(sessions: DataFrame, panel: DataFrame, date_from=DEFAULT_FROM,
                          date_to=DEFAULT_TO) -> DataFrame:
    """Mean age/gender share of UK sessions across the panel views."""
    rows = session_rows(sessions, date_from, date_to, {"country": UK}, panel,
                        ["view_id", "age_bracket", "gender", "sessions"])
    per_group = rows.groupBy("view_id", age_gender(F.col("age_bracket"), F.col("gender")).alias("age_gender")).agg(
        F.sum("sessions").alias("sessions"))
    shared = share_of_group(per_group, ["view_id"], "sessions", "share")
    return shared.groupBy("age_gender").agg(
        F.avg("share").alias("sessions_pct"), F.count(F.lit(1)).alias("n_views"))


def main_views(catalogue: DataFrame) -> DataFrame:
    """Views named exactly ``All Web Site Data``."""
    return catalogue.where(F.col("view_name") == MAIN_VIEW_NAME).select("view_id")


def main_view_traffic(sessions: DataFrame, catalogue: DataFrame, date_from=DEFAULT_FROM,
                      date_to=DEFAULT_TO) -> DataFrame:
    """Delivered UK rows of the main views in a date range, repeated deliveries included."""
    df = sessions.where(in_date_range(F.col("ts"), date_from, date_to) & (F.col("country") == UK))
    return df.join(main_views(catalogue).distinct(), "view_id", "left_semi")


def located_places(rows: DataFrame) -> DataFrame:
    """Distinct raw places of traffic rows, with parsed coordinates; those without any go."""
    triples = rows.select("city", "latitude", "longitude").distinct()
    parsed = triples.select(
        F.col("city"), F.col("latitude").alias("lat_raw"), F.col("longitude").alias("lon_raw"),
        to_number(F.col("latitude")).alias("latitude"),
        to_number(F.col("longitude")).alias("longitude"),
    )
    return parsed.where((F.col("latitude") != 0) | (F.col("longitude") != 0))


def numbered_locations(rows: DataFrame) -> DataFrame:
    """The located places of main-view traffic rows, numbered 1..n by their raw strings."""
    return dense_row_ids(located_places(rows), ["city", "lat_raw", "lon_raw"], "ga_location_id").select(
        F.col("ga_location_id").cast("long"), "city", "latitude", "longitude", "lat_raw", "lon_raw")


def location_dimension(sessions: DataFrame, catalogue: DataFrame, date_from=DEFAULT_FROM,
                       date_to=DEFAULT_TO, path: str | None = None) -> DataFrame:
    """Distinct located UK places of the main views, numbered 1..n by raw strings.

    The raw strings stay, for exact matching back to traffic.  De-duplicating delivered rows is not
    needed for a distinct set of places.
    """
    out = numbered_locations(main_view_traffic(sessions, catalogue, date_from, date_to))
    if path:
        out.write.mode("overwrite").parquet(path)
        out = out.sparkSession.read.parquet(path)
    return out


REPORT_ELEMENT = "struct<city:string,latitude:string,longitude:string,sessions:bigint>"


def view_report_snapshot(report: DataFrame, catalogue: DataFrame, path: str | None = None) -> DataFrame:
    """One nested row per catalogue view holding its sorted report rows.

    Rows are sorted by city, latitude, longitude (code point, nulls last); a
    view without rows gets an empty list.  When ``path`` is given the snapshot
    is written, read back and checked to flatten to exactly the report.
    """
    key = F.struct(
        F.col("city").isNull(), F.col("city"), F.col("latitude").isNull(), F.col("latitude"),
        F.col("longitude").isNull(), F.col("longitude"))
    row = F.struct("city", "latitude", "longitude", F.col("sessions").cast("long").alias("sessions"))
    nested = report.groupBy("view_id").agg(
        F.array_sort(F.collect_list(F.struct(key.alias("k"), row.alias("r")))).alias("_items"))
    nested = nested.select("view_id", F.transform("_items", lambda x: x["r"]).alias("report"))
    out = catalogue.select("view_id", "view_name", "website_url", "account_id", "account_name").join(
        nested, "view_id", "left")
    out = out.withColumn("report", F.coalesce("report", F.array().cast(f"array<{REPORT_ELEMENT}>")))
    if path:
        out.write.mode("overwrite").parquet(path)
        back = out.sparkSession.read.parquet(path)
        check_snapshot(back, report)
        return back
    return out


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """The report rows of a snapshot: (view_id, city, latitude, longitude, sessions)."""
    return snapshot.select("view_id", F.inline("report"))


def check_snapshot(snapshot: DataFrame, report: DataFrame) -> None:
    """Fail unless a saved snapshot flattens to exactly the report."""
    expected = report.select("view_id", "city", "latitude", "longitude", F.col("sessions").cast("long"))
    if _fingerprint(snapshot_rows(snapshot)) != _fingerprint(expected):
        raise ValueError("saved report snapshot does not flatten back to the report")


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal multisets of rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")).first()
    return (r["n"], r["h"])


def delay_hours(loaded_at: Column, ts: Column) -> Column:
    return (F.unix_micros(loaded_at) - F.unix_micros(ts)) / F.lit(3.6e9)


def late_arrival_report(sessions: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Rows, late rows and the largest delay per view and load day."""
    rows = once_per_row(sessions, ["view_id", "ts", "loaded_at"]).select(
        "view_id", utc_date("loaded_at").alias("load_day"),
        delay_hours(F.col("loaded_at"), F.col("ts")).alias("delay"))
    return rows.groupBy("view_id", "load_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > late_after_hours, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"),
    )


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; the tests compare the two.

_DECIMAL_SQL = r"'[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'"


def _parsed_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), {_DECIMAL_SQL}) THEN CAST(trim({col}) AS DOUBLE) END"


UK_REPORT_ROWS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM traffic_sessions)
WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
  AND country = 'United Kingdom'
"""

SESSIONS_BY_VIEW_AND_PLACE_SQL = f"""
SELECT view_id, city, latitude, longitude, CAST(sum(sessions) AS BIGINT) AS sessions
FROM ({UK_REPORT_ROWS_SQL}) r
WHERE view_id IN (SELECT view_id FROM view_catalogue)
GROUP BY ALL
"""

VIEW_TOTALS_SQL = f"""
SELECT c.view_id, c.website_url,
       CAST(coalesce(sum(r.sessions), 0) AS BIGINT) AS sessions,
       CAST(count(r.view_id) AS BIGINT) AS n_rows
FROM view_catalogue c LEFT JOIN ({SESSIONS_BY_VIEW_AND_PLACE_SQL}) r ON r.view_id = c.view_id
GROUP BY c.view_id, c.website_url
"""

BUSIEST_VIEW_PANEL_SQL = f"""
SELECT website_url, view_id, sessions, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY website_url ORDER BY sessions DESC, view_id) AS rn
  FROM ({VIEW_TOTALS_SQL})
) WHERE rn = 1 AND n_rows >= 800
"""

COORDINATE_BENCHMARK_SQL = f"""
WITH rep AS ({SESSIONS_BY_VIEW_AND_PLACE_SQL}),
tot AS (SELECT view_id, sum(sessions) AS total FROM rep GROUP BY view_id),
shares AS (
  SELECT {_parsed_sql('latitude')} AS lat, {_parsed_sql('longitude')} AS lon,
         CAST(r.sessions AS DOUBLE) / NULLIF(t.total, 0) AS share
  FROM rep r JOIN tot t USING (view_id)
  WHERE r.view_id IN (SELECT view_id FROM ({BUSIEST_VIEW_PANEL_SQL}))
)
SELECT lat AS latitude, lon AS longitude, avg(share) AS sessions_pct
FROM shares WHERE lat <> 0 OR lon <> 0 GROUP BY lat, lon
"""

MAIN_VIEW_LOCATIONS_SQL = f"""
WITH t AS (
  SELECT DISTINCT city, latitude, longitude FROM ({UK_REPORT_ROWS_SQL})
  WHERE view_id IN (SELECT view_id FROM view_catalogue WHERE view_name = 'All Web Site Data')
), p AS (
  SELECT city, latitude AS lat_raw, longitude AS lon_raw,
         {_parsed_sql('latitude')} AS lat, {_parsed_sql('longitude')} AS lon FROM t
), k AS (SELECT * FROM p WHERE lat <> 0 OR lon <> 0)
SELECT CAST(row_number() OVER (ORDER BY city NULLS LAST, lat_raw NULLS LAST, lon_raw NULLS LAST) AS BIGINT)
         AS ga_location_id,
       city, lat AS latitude, lon AS longitude
FROM k
"""

LATE_ARRIVALS_SQL = """
SELECT view_id, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(ts)) / 3.6e9 > 24) AS BIGINT) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(ts)) / 3.6e9) AS max_delay_hours
FROM (SELECT DISTINCT * FROM traffic_sessions)
GROUP BY ALL
"""

DAILY_SESSIONS_SQL = """
SELECT view_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM traffic_sessions)
GROUP BY ALL
"""

DAILY_LOCATION_REPORT_SQL = """
SELECT view_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, city, latitude, longitude,
       CAST(sum(sessions) AS BIGINT) AS sessions
FROM (SELECT DISTINCT * FROM traffic_sessions)
GROUP BY ALL
"""

CLEAN_SESSIONS_SQL = f"""
SELECT row_id, view_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       ts AT TIME ZONE 'UTC' AS ts, loaded_at AT TIME ZONE 'UTC' AS loaded_at, country, city,
       {_parsed_sql('latitude')} AS latitude, {_parsed_sql('longitude')} AS longitude,
       age_bracket, gender, sessions
FROM (SELECT DISTINCT * FROM traffic_sessions)
WHERE {_parsed_sql('latitude')} IS NOT NULL AND {_parsed_sql('longitude')} IS NOT NULL AND sessions >= 0
"""

FIRST_ARRIVAL_LOCATIONS_SQL = f"""
WITH t AS (
  SELECT city, latitude, longitude, min(loaded_at) AS first_seen FROM ({UK_REPORT_ROWS_SQL})
  WHERE view_id IN (SELECT view_id FROM view_catalogue WHERE view_name = 'All Web Site Data')
  GROUP BY ALL
), p AS (
  SELECT city, latitude AS lat_raw, longitude AS lon_raw, first_seen,
         {_parsed_sql('latitude')} AS lat, {_parsed_sql('longitude')} AS lon FROM t
), k AS (SELECT * FROM p WHERE lat <> 0 OR lon <> 0)
SELECT CAST(row_number() OVER (ORDER BY first_seen, city NULLS LAST, lat_raw NULLS LAST, lon_raw NULLS LAST)
            AS BIGINT) AS ga_location_id,
       city, lat AS latitude, lon AS longitude
FROM k
"""
