"""Incremental census load: fold newly arrived files into the small-area facts.

Census lines arrive in batches of whole files.  Each batch parses only paths
not loaded before (a path never grows once seen) into typed cells and writes
them, and the list of its paths, under its own batch id; a replayed batch
rewrites exactly those partitions.  The fact buckets the batch touched are
then re-derived from the parsed cells only - England/Wales cells as they
are, Scottish output-area cells summed into small areas - so no file is ever
parsed twice and untouched areas are never rewritten.  The publishing checks
run on the merged table once everything has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealink.functions.numbers import strict_sum
from arealink.plans.census import (
    ENGLAND_WALES_PREFIX,
    SCOTLAND_PREFIX,
    check_facts,
    child_parent_pairs,
    long_facts,
)
from arealink.streaming.traffic import _exists, read_stream, run_until_caught_up


def merge_cells(cells: DataFrame) -> DataFrame:
    """Facts from parsed cells: (geo_id, name, value)."""
    ew = cells.where(~F.col("scottish")).select("geo_id", "name", "value")
    sc = cells.where(F.col("scottish")).groupBy("geo_id", "name").agg(strict_sum("value").alias("value"))
    return ew.unionByName(sc)


FACT_BUCKETS = 64


def _bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Replace only the partitions present in ``df``; the others are kept."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def stream_census_load(spark: SparkSession, source: str, dictionary_clean: DataFrame, directory: DataFrame,
                       work: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       check: bool = True, buckets: int = FACT_BUCKETS) -> DataFrame:
    """Load census files as they arrive; returns the merged facts (geo_id, name, value).

    Parsed cells and facts are both bucketed by a hash of the area code, so a
    batch rewrites only the fact buckets holding areas it touched, re-deriving
    them from the parsed cells of those buckets.
    """
    cells_path, facts_path, loaded_path = f"{work}/cells", f"{work}/facts", f"{work}/loaded"
    pairs = child_parent_pairs(directory, "oa11cd", "lsoa11cd")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("path", "line_no", "line")
        if _exists(spark, loaded_path):
            loaded = spark.read.parquet(loaded_path).where(F.col("batch_id") < batch_id).select("path")
            lines = lines.join(loaded, "path", "left_anti")
        lines = lines.dropDuplicates(["path", "line_no"]).persist()
        facts = long_facts(lines, dictionary_clean, "2011")
        ew = facts.where(F.col("path").startswith(ENGLAND_WALES_PREFIX)).select(
            "geo_id", "name", "value", F.lit(False).alias("scottish"))
        sc = facts.where(F.col("path").startswith(SCOTLAND_PREFIX))
        sc = sc.join(pairs, sc["geo_id"] == pairs["_child"]).select(
            F.col("_parent").alias("geo_id"), "name", "value", F.lit(True).alias("scottish"))
        cells = ew.unionByName(sc).withColumns(
            {"bucket": _bucket("geo_id", buckets), "batch_id": F.lit(batch_id)}).checkpoint()
        _overwrite_partitions(cells, cells_path, "bucket", "batch_id")
        lines.select("path").distinct().write.mode("overwrite").parquet(f"{loaded_path}/batch_id={batch_id}")
        lines.unpersist()
        touched = [r["bucket"] for r in cells.select("bucket").distinct().collect()]
        if touched:
            prior = spark.read.parquet(cells_path).where(
                F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id))
            merged = merge_cells(prior).withColumn("bucket", _bucket("geo_id", buckets)).checkpoint()
            _overwrite_partitions(merged, facts_path, "bucket")

    run_until_caught_up(read_stream(spark, source, "census_lines", max_files_per_trigger), batch_fn, checkpoint)
    if not _exists(spark, facts_path):
        return spark.createDataFrame([], "geo_id string, name string, value double")
    facts = spark.read.parquet(facts_path).select("geo_id", "name", "value")
    if check:
        check_facts(facts)
    return facts
