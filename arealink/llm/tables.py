"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arealink.session import ship_package, written

#: Words end at these characters: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


#: Rows in an Arrow batch; texts are long, and a batch is held whole by the JVM and the worker.
BATCH_ROWS = 2000


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers and keep this session's Arrow batches small."""
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(key))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """A name for a new column: as given, with underscores in front until no column has it."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name


#: Bound on the rows that ``rows_of`` and ``small`` broadcast.
SLOTS = 1 << 18


def small(df: DataFrame, name: str) -> DataFrame:
    """A table with a row per group, broadcast if it has at most ``SLOTS`` rows.

    Joined so, the rows of a large group stay where they are.
    """
    rows = written(df, name)
    return F.broadcast(rows) if rows.count() <= SLOTS else rows


def slot(id_col: str) -> Column:
    """One of ``SLOTS`` numbers for an id."""
    return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(SLOTS))


def rows_of(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is in ``ids`` (one column of the same name).

    The ids' slots, at most ``SLOTS`` numbers, are broadcast first, so that few of the other texts
    move in the exact join.
    """
    slots = F.broadcast(ids.select(slot(id_col).alias("_slot")).distinct())
    near = docs.withColumn("_slot", slot(id_col)).join(slots, "_slot", "left_semi").drop("_slot")
    return near.join(ids, id_col, "left_semi")


def rows_without(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is not in ``ids``; rows without an id stay."""
    slots = F.broadcast(ids.select(slot(id_col).alias("_slot")).distinct())
    placed = docs.withColumn("_slot", slot(id_col))
    near = placed.join(slots, "_slot", "left_semi").drop("_slot").join(ids, id_col, "left_anti")
    return placed.join(slots, "_slot", "left_anti").drop("_slot").select(*_names(docs)).union(near.select(*_names(docs)))


def _names(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]
