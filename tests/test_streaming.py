"""Incremental loads: batch boundaries and restarts must not change the result."""

import pytest
from pyspark.sql import functions as F

from arealink.plans import census as C
from arealink.plans import traffic as T
from arealink.sources.tables import read_dictionary, read_table
from arealink.streaming import census as SC
from arealink.streaming import traffic as ST
from tests.conftest import duckdb_rows, normalise


def _split(df, order_col, n, folder):
    """Write ``df`` as ``n`` files in ``order_col`` order, one folder per arrival."""
    ranked = df.withColumn("_part", F.ntile(n).over(__import__("pyspark").sql.Window.orderBy(order_col)))
    paths = []
    for i in range(1, n + 1):
        p = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(spark, parts, inbox, upto):
    """Move the first ``upto`` parts into the watched folder (copy via Spark)."""
    for i, p in enumerate(parts[:upto]):
        spark.read.parquet(p).coalesce(1).write.mode("overwrite").parquet(f"{inbox}/batch-{i:03d}")


@pytest.fixture(scope="module")
def sessions(spark, sf0001):
    return read_table(spark, sf0001, "traffic_sessions")


def test_stream_ingest_equals_batch_and_survives_restart(spark, sessions, sf0001, scratch):
    parts = _split(sessions, "loaded_at", 4, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    for i, p in enumerate(parts):
        spark.read.parquet(p).write.parquet(f"{inbox}/f{i:03d}.parquet")
    work = f"{scratch}/work"
    first = [f"{inbox}/f000.parquet", f"{inbox}/f001.parquet"]
    # first run sees two files, the restart sees all four
    staged = f"{scratch}/staged"
    for f in first:
        spark.read.parquet(f).write.parquet(f"{staged}/{f.rsplit('/', 1)[1]}")
    ST.stream_ingest(spark, staged, f"{work}/clean", f"{work}/q", f"{work}/ck", max_files_per_trigger=1)
    for f in (f"{inbox}/f002.parquet", f"{inbox}/f003.parquet"):
        spark.read.parquet(f).write.parquet(f"{staged}/{f.rsplit('/', 1)[1]}")
    out = ST.stream_ingest(spark, staged, f"{work}/clean", f"{work}/q", f"{work}/ck", max_files_per_trigger=1)
    expected = duckdb_rows(T.CLEAN_SESSIONS_SQL, sf0001, ["traffic_sessions"])
    got = out.select(*ST.CLEAN_COLUMNS).collect()
    assert len(got) == len({r["row_id"] for r in got})
    assert normalise([(r[0], r[1], r[2], r[6], r[7], r[8], r[11]) for r in got]) == \
        normalise([(r[0], r[1], r[2], r[6], r[7], r[8], r[11]) for r in expected])


def test_replayed_batch_adds_nothing(spark, sessions, scratch):
    batch = sessions.limit(200)
    path = f"{scratch}/clean"
    days = ST.append_new_clean_rows(batch, path, f"{scratch}/q")
    n1 = spark.read.parquet(path).count()
    assert n1 and days
    assert sorted(ST.append_new_clean_rows(batch, path, f"{scratch}/q")) == sorted(days)
    assert spark.read.parquet(path).count() == n1


@pytest.mark.parametrize("job", [ST.stream_daily_sessions, ST.stream_report_upsert])
def test_stop_between_the_two_writes(spark, sessions, scratch, monkeypatch, job):
    """Rows are stored, the derived table is not: the replayed batch must make it good."""
    inbox = f"{scratch}/inbox"
    sessions.limit(300).coalesce(1).write.parquet(inbox)
    whole = normalise(job(spark, inbox, f"{scratch}/a", f"{scratch}/a/ck").collect())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped"):
        broken.setattr(ST, "replace_days", stop)
        job(spark, inbox, f"{scratch}/b", f"{scratch}/b/ck")
    assert normalise(job(spark, inbox, f"{scratch}/b", f"{scratch}/b/ck").collect()) == whole and whole


def test_daily_totals_count_rows_that_fail_the_checks(spark, sessions, scratch):
    # Made up: one good row, one with a broken latitude, one with a negative count, one copy.
    row = sessions.first().asDict() | {"view_id": "9"}
    rows = [row | {"row_id": 1, "sessions": 5}, row | {"row_id": 2, "latitude": "north", "sessions": 7}, row | {"row_id": 3, "sessions": -2}]
    spark.createDataFrame([*rows, rows[0]], sessions.schema).coalesce(1).write.parquet(f"{scratch}/inbox")
    got = ST.stream_daily_sessions(spark, f"{scratch}/inbox", f"{scratch}/w", f"{scratch}/w/ck").collect()
    assert [(r["sessions"], r["rows"]) for r in got] == [(10, 3)]


def test_daily_and_upsert_streams_match_sql(spark, sessions, sf0001, scratch):
    parts = _split(sessions, "loaded_at", 3, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    for i, p in enumerate(parts):
        spark.read.parquet(p).write.parquet(f"{inbox}/f{i:03d}.parquet")
    daily = ST.stream_daily_sessions(spark, inbox, f"{scratch}/d", f"{scratch}/d/ck", max_files_per_trigger=1)
    assert normalise(daily.collect()) == normalise(duckdb_rows(T.DAILY_SESSIONS_SQL, sf0001, ["traffic_sessions"]))
    rep = ST.stream_report_upsert(spark, inbox, f"{scratch}/u", f"{scratch}/u/ck", max_files_per_trigger=1)
    assert normalise(rep.collect()) == normalise(duckdb_rows(T.DAILY_LOCATION_REPORT_SQL, sf0001, ["traffic_sessions"]))


def test_location_ids_are_stable_and_follow_first_arrival(spark, sessions, sf0001, scratch):
    catalogue = read_table(spark, sf0001, "view_catalogue")
    parts = _split(sessions, "loaded_at", 3, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    for i, p in enumerate(parts):
        spark.read.parquet(p).write.parquet(f"{inbox}/f{i:03d}.parquet")
    got = ST.stream_location_ids(spark, inbox, catalogue, f"{scratch}/l", f"{scratch}/l/ck", max_files_per_trigger=1)
    expected = duckdb_rows(T.FIRST_ARRIVAL_LOCATIONS_SQL, sf0001, ["traffic_sessions", "view_catalogue"])
    assert normalise(got.collect()) == normalise(expected)


def test_census_incremental_equals_full_load(spark, sf001, scratch):
    lines = read_table(spark, sf001, "census_lines")
    paths = [r["path"] for r in lines.select("path").distinct().orderBy("path").collect()]
    inbox = f"{scratch}/inbox"
    for i in range(0, len(paths), 5):
        lines.where(F.col("path").isin(paths[i:i + 5])).coalesce(1).write.parquet(f"{inbox}/f{i:03d}.parquet")
    dictionary = read_dictionary(spark, sf001)
    directory = read_table(spark, sf001, "postcode_directory")
    got = SC.stream_census_load(spark, inbox, C.census_dictionary(dictionary), directory, f"{scratch}/c",
                                f"{scratch}/c/ck", max_files_per_trigger=2)
    full = C.harmonize_census(lines, dictionary, directory)
    assert normalise(got.collect()) == normalise(full.collect())


def test_census_incremental_restart_matches_full_load(spark, sf001, scratch):
    lines = read_table(spark, sf001, "census_lines")
    paths = [r["path"] for r in lines.select("path").distinct().orderBy("path").collect()]
    inbox = f"{scratch}/inbox"
    chunks = [paths[i:i + 4] for i in range(0, len(paths), 4)]
    dictionary = C.census_dictionary(read_dictionary(spark, sf001))
    directory = read_table(spark, sf001, "postcode_directory")
    half = len(chunks) // 2
    for i, chunk in enumerate(chunks[:half]):
        lines.where(F.col("path").isin(chunk)).coalesce(1).write.parquet(f"{inbox}/f{i:03d}.parquet")
    SC.stream_census_load(spark, inbox, dictionary, directory, f"{scratch}/c", f"{scratch}/c/ck", check=False)
    for i, chunk in enumerate(chunks[half:], start=half):
        lines.where(F.col("path").isin(chunk)).coalesce(1).write.parquet(f"{inbox}/f{i:03d}.parquet")
    # a file delivered again after the restart must not be counted twice
    lines.where(F.col("path").isin(chunks[0])).coalesce(1).write.parquet(f"{inbox}/again.parquet")
    got = SC.stream_census_load(spark, inbox, dictionary, directory, f"{scratch}/c", f"{scratch}/c/ck")
    full = C.harmonize_census(lines, read_dictionary(spark, sf001), directory)
    assert normalise(got.collect()) == normalise(full.collect())
