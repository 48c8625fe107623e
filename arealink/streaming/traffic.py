"""Incremental loads of the session export, batch and streaming.

The export arrives as files of rows in arrival order; a row may be delivered
again at any later time, and rows can be weeks late.  Every incremental job
here uses the same recipe, which makes each micro-batch idempotent:

1. parse and check the batch (coordinates must be decimals, sessions not
   negative; failures go to a quarantine table with the reason);
2. drop rows whose ``(day, row_id)`` is already in the stored table.  That
   table is partitioned by day and a copy always has the same day, so only the
   partitions of the batch's days are read;
3. append the new rows; a replayed batch finds its rows present and adds
   nothing, so a restart never loses or doubles a row;
4. derived tables (daily totals, the daily location report) are recomputed
   for every day the batch holds, also if all its rows were stored before, and
   those day partitions are replaced.  A stop between the two writes is so made
   good when the batch is replayed.

Progress lives in the stream checkpoint; the stored table is the durable
record of which rows have been counted.  Derived tables count every delivered
row: they keep a ledger of all rows, not the clean table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealink.functions.numbers import to_number
from arealink.operators.tables import dense_row_ids
from arealink.plans.traffic import MAIN_VIEW_NAME, UK, DEFAULT_FROM, DEFAULT_TO, in_date_range, utc_date
from arealink.sources.tables import SCHEMAS

CLEAN_COLUMNS = ["row_id", "view_id", "day", "ts", "loaded_at", "country", "city", "latitude",
                 "longitude", "age_bracket", "gender", "sessions"]


# ---------------------------------------------------------------------------- parsing

def with_checks(sessions: DataFrame) -> DataFrame:
    """Parsed coordinates, the UTC day, and the reason a row is rejected (or null)."""
    lat = to_number(F.col("latitude"))
    lon = to_number(F.col("longitude"))
    reason = (
        F.when(lat.isNull() | lon.isNull(), F.lit("unparsable_coordinates"))
        .when(F.col("sessions").isNull(), F.lit("missing_sessions"))
        .when(F.col("sessions") < 0, F.lit("negative_sessions"))
    )
    return sessions.select(
        "row_id", "view_id", utc_date("ts").alias("day"), "ts", "loaded_at", "country", "city",
        lat.alias("_lat"), lon.alias("_lon"), F.col("latitude").alias("_lat_raw"),
        F.col("longitude").alias("_lon_raw"), "age_bracket", "gender", "sessions", reason.alias("reason"))


def clean_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "row_id", "view_id", "day", "ts", "loaded_at", "country", "city",
        F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
        "age_bracket", "gender", "sessions")


def quarantine_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "row_id", "reason", "view_id", "ts", "loaded_at",
        F.col("_lat_raw").alias("latitude"), F.col("_lon_raw").alias("longitude"), "sessions")


def traffic_ingest(sessions: DataFrame, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Batch load: one clean row per row_id, partitioned by day; bad rows quarantined.

    Copies of a delivery are identical, so a distinct over the checked rows
    (a hash aggregate on a uniformly spread key) removes them.  The write is
    rebalanced by day: adaptive execution merges small days and splits busy
    ones at run time, so files are neither tiny nor huge and no sampling pass
    over the input is needed.  Overwriting makes a rerun (also after a stop
    part way) give the same table.
    """
    spark = sessions.sparkSession
    once = with_checks(sessions).distinct()
    by_day(clean_rows(once)).write.mode("overwrite").partitionBy("day").parquet(path)
    if quarantine_path:
        quarantine_rows(once).write.mode("overwrite").parquet(quarantine_path)
    return read_clean(spark, path)


CLEAN_SCHEMA = (
    "row_id bigint, view_id string, day date, ts timestamp, loaded_at timestamp, country string, "
    "city string, latitude double, longitude double, age_bracket string, gender string, sessions bigint")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean table (empty when nothing has been loaded yet)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------------------- streaming plumbing

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table with its declared schema.

    A folder is watched for new files; a single file is read through its
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_until_caught_up(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _days(batch: DataFrame) -> list:
    return [r["day"] for r in batch.select("day").distinct().collect()]


def append_new_rows(rows: DataFrame, path: str) -> list:
    """Store the rows whose (day, row_id) is not in the table yet; returns all days of ``rows``."""
    spark = rows.sparkSession
    rows = rows.persist()
    days = _days(rows)
    if days:
        fresh = rows
        if _exists(spark, path):
            have = spark.read.parquet(path).where(F.col("day").isin(days)).select("day", "row_id")
            fresh = rows.join(have, ["day", "row_id"], "left_anti")
        by_day(fresh).write.mode("append").partitionBy("day").parquet(path)
    rows.unpersist()
    return days


def append_new_clean_rows(batch: DataFrame, clean_path: str, quarantine_path: str | None) -> list:
    """Steps 1-3 of the recipe; returns the days of the batch's clean rows."""
    spark = batch.sparkSession
    checked = with_checks(batch).distinct().persist()
    days = append_new_rows(clean_rows(checked), clean_path)
    if quarantine_path:
        bad = quarantine_rows(checked)
        if _exists(spark, quarantine_path):
            bad = bad.join(spark.read.parquet(quarantine_path).select("row_id"), "row_id", "left_anti")
        bad.write.mode("append").parquet(quarantine_path)
    checked.unpersist()
    return days


def by_day(df: DataFrame) -> DataFrame:
    """Rebalance rows by day before a day-partitioned write.

    Without it every task would write one file per day it holds.  Adaptive
    execution sizes the partitions from the data: small days are merged and a
    busy day is split over several tasks.
    """
    return df.hint("rebalance", "day").sortWithinPartitions("day")


def replace_days(spark: SparkSession, derived: DataFrame, path: str) -> None:
    """Replace the day partitions present in ``derived`` (dynamic partition overwrite).

    The rows are materialised first, so the table being replaced is never
    also being read by the same write.
    """
    frozen = derived.checkpoint()
    (by_day(frozen).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def refresh_days(spark: SparkSession, days: list, stored: str, derive: Callable[[DataFrame], DataFrame], path: str) -> None:
    """Recompute a derived table for these days from the stored rows."""
    if days:
        replace_days(spark, derive(spark.read.parquet(stored).where(F.col("day").isin(days))), path)


# ---------------------------------------------------------------------------- jobs

def stream_ingest(spark: SparkSession, source: str, clean_path: str, quarantine_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous clean load of the export; ends equal to the batch load."""
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        append_new_clean_rows(batch, clean_path, quarantine_path)

    run_until_caught_up(read_stream(spark, source, "traffic_sessions", max_files_per_trigger), batch_fn, checkpoint)
    return read_clean(spark, clean_path)


def daily_sessions(clean: DataFrame) -> DataFrame:
    return clean.groupBy("view_id", "day").agg(
        F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("rows"))


def stream_daily_sessions(spark: SparkSession, source: str, work: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions and distinct rows per view and day, kept current as rows arrive.

    Every delivered row counts, also with coordinates or counts that the clean load sets aside.
    """
    ledger_path, daily_path = f"{work}/ledger", f"{work}/daily"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("row_id", "view_id", utc_date("ts").alias("day"), "sessions").distinct()
        refresh_days(spark, append_new_rows(rows, ledger_path), ledger_path, daily_sessions, daily_path)

    run_until_caught_up(read_stream(spark, source, "traffic_sessions", max_files_per_trigger), batch_fn, checkpoint)
    if not _exists(spark, daily_path):
        return spark.createDataFrame([], "view_id string, day date, sessions bigint, rows bigint")
    return spark.read.parquet(daily_path).select("view_id", "day", "sessions", "rows")


def daily_location_report(clean: DataFrame) -> DataFrame:
    return clean.groupBy("view_id", "day", "city", "_lat_raw", "_lon_raw").agg(
        F.sum("sessions").alias("sessions"))


def stream_report_upsert(spark: SparkSession, source: str, work: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily location report merged batch by batch: new keys inserted, existing keys increased.

    Every delivered row counts (no coordinate check), each row_id once; the
    ledger of counted rows is partitioned by day.
    """
    ledger_path, report_path = f"{work}/ledger", f"{work}/report"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("row_id", "view_id", utc_date("ts").alias("day"), "city",
                            F.col("latitude").alias("_lat_raw"), F.col("longitude").alias("_lon_raw"),
                            "sessions").distinct()
        refresh_days(spark, append_new_rows(rows, ledger_path), ledger_path, daily_location_report, report_path)

    run_until_caught_up(read_stream(spark, source, "traffic_sessions", max_files_per_trigger), batch_fn, checkpoint)
    if not _exists(spark, report_path):
        return spark.createDataFrame([], "view_id string, day date, city string, latitude string, "
                                         "longitude string, sessions bigint")
    return spark.read.parquet(report_path).select(
        "view_id", "day", "city", F.col("_lat_raw").alias("latitude"), F.col("_lon_raw").alias("longitude"),
        "sessions")


def stream_location_ids(spark: SparkSession, source: str, catalogue: DataFrame, work: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, date_from=DEFAULT_FROM,
                        date_to=DEFAULT_TO) -> DataFrame:
    """Location table grown batch by batch; a new place gets the next id, old ids never change.

    Within a batch, new places are numbered by their first arrival time, ties
    by raw city, latitude, longitude.  Each batch writes its own folder, so a
    replayed batch rewrites exactly what it wrote before.
    """
    table = f"{work}/locations"
    views = catalogue.where(F.col("view_name") == MAIN_VIEW_NAME).select("view_id").distinct()

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(in_date_range(F.col("ts"), date_from, date_to) & (F.col("country") == UK))
        rows = rows.join(views, "view_id", "left_semi")
        firsts = rows.groupBy("city", "latitude", "longitude").agg(F.min("loaded_at").alias("first_seen"))
        parsed = firsts.select(
            "city", F.col("latitude").alias("lat_raw"), F.col("longitude").alias("lon_raw"), "first_seen",
            to_number(F.col("latitude")).alias("latitude"), to_number(F.col("longitude")).alias("longitude"))
        kept = parsed.where((F.col("latitude") != 0) | (F.col("longitude") != 0))
        start = 0
        if _exists(spark, table):
            old = spark.read.parquet(table).where(F.col("batch_id") < batch_id)
            kept = kept.join(old.select("city", "lat_raw", "lon_raw"),
                             [kept["city"].eqNullSafe(old["city"]), kept["lat_raw"].eqNullSafe(old["lat_raw"]),
                              kept["lon_raw"].eqNullSafe(old["lon_raw"])], "left_anti")
            start = old.agg(F.max("ga_location_id")).first()[0] or 0
        numbered = dense_row_ids(kept, ["first_seen", "city", "lat_raw", "lon_raw"], "_n")
        out = numbered.select((F.col("_n") + F.lit(start)).cast("long").alias("ga_location_id"),
                              "city", "latitude", "longitude", "lat_raw", "lon_raw", "first_seen")
        out.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    run_until_caught_up(read_stream(spark, source, "traffic_sessions", max_files_per_trigger), batch_fn, checkpoint)
    if not _exists(spark, table):
        return spark.createDataFrame([], "ga_location_id bigint, city string, latitude double, longitude double")
    return spark.read.parquet(table).select("ga_location_id", "city", "latitude", "longitude")

