"""Table operators that are more than one Spark call.

* ``dense_row_ids`` numbers rows 1..n in a key order without pulling all rows
  into one partition: range-partition and sort once, materialise, count rows
  per partition (one number per partition reaches the driver), then add the
  partition offset to each row's position.
* ``order_statistics`` and ``quantile_breaks`` use it to read exact order
  statistics, so no group of values is ever gathered into one buffer.
* ``top_per_group`` and ``share_of_group`` are the window and aggregate forms
  of "busiest row per group" and "value over the group total".
* ``components`` groups ids that links join, directly or through others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealink.session import shared_root, written

def _sort_keys(order: Sequence[Column | str]) -> list[Column]:
    keys = []
    for c in order:
        keys.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return keys


def dense_row_ids(df: DataFrame, order: Sequence[Column | str], id_col: str = "row_id",
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (ties in input order are not defined).

    The sorted data is checkpointed so that the per-partition counts and the
    numbered rows come from the same materialised partitions.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _sort_keys(order)
    # Range partitioning samples its input in a job of its own; persisting the
    # input lets the sample and the sort share one computation of it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = source.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint()
    source.unpersist()
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, c in counts:
        offsets.append((pid, running))
        running += c
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(id_col, F.lit(None).cast("long")).limit(0)
    off_df = spark.createDataFrame(offsets, "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(off_df), "_pid")
        .withColumn(id_col, F.col("_off") + local + 1)
        .drop("_pid", "_mid", "_off")
    )


def order_statistics(values: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """The values at 1-based ``ranks`` of ``col`` sorted ascending (nulls excluded)."""
    wanted = sorted(set(int(r) for r in ranks))
    if not wanted:
        return {}
    numbered = dense_row_ids(values.select(col).where(F.col(col).isNotNull()), [col], "_rank")
    rows = numbered.where(F.col("_rank").isin(wanted)).collect()
    return {r["_rank"]: r[col] for r in rows}


def quantile_breaks(values: DataFrame, col: str, n_classes: int) -> list[float]:
    """Breaks at the k/n quantiles with linear interpolation between order statistics.

    The k-th break is the value at position 1 + (m - 1) * k / n of the m sorted
    non-null values, interpolated between its neighbours.
    """
    m = values.where(F.col(col).isNotNull()).count()
    if m == 0:
        return []
    positions = [1 + (m - 1) * k / n_classes for k in range(1, n_classes)]
    ranks = [r for p in positions for r in (math.floor(p), math.ceil(p))]
    stats = order_statistics(values, col, ranks)
    breaks = []
    for p in positions:
        lo, hi = math.floor(p), math.ceil(p)
        frac = p - lo
        breaks.append(stats[lo] + (stats[hi] - stats[lo]) * frac)
    return breaks


def classify(value: Column, breaks: Sequence[float]) -> Column:
    """Class 1 + number of breaks <= value; the top class holds the maximum."""
    arr = F.array(*[F.lit(float(b)) for b in breaks]) if breaks else F.array().cast("array<double>")
    return F.when(value.isNotNull(), (F.size(F.filter(arr, lambda b: b <= value)) + 1).cast("int"))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row of each group in ``order``; Spark plans it as a group limit."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def share_of_group(df: DataFrame, group: Sequence[str], value: str, out: str = "share",
                   total_out: str | None = None) -> DataFrame:
    """``value`` over its group's strict total (null when the total is 0 or null).

    The totals are a partial aggregate joined back, so a group holding a large
    share of the rows is never sorted inside one task.
    """
    totals = df.groupBy(*group).agg(
        F.when(F.count(value) == F.count(F.lit(1)), F.sum(value)).alias("_total")
    )
    joined = df.join(totals, [df[g].eqNullSafe(totals[g]) for g in group], "left")
    for g in group:
        joined = joined.drop(totals[g])
    res = joined.withColumn(out, F.try_divide(F.col(value).cast("double"), F.col("_total").cast("double")))
    if total_out:
        return res.withColumnRenamed("_total", total_out)
    return res.drop("_total")


def components(links: DataFrame) -> DataFrame:
    """Group linked ids: (id, component), the component being its smallest id.

    ``links`` holds pairs (a, b).  Each round hangs every id's larger and then its smaller
    neighbours on the smallest one it knows (alternating star contractions), so the number of
    rounds grows with the logarithm of the longest chain.  Groups are aggregated and joined, never
    gathered.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u <> v").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u"))
                                               .otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        after = written(small, "links")
        # Contracted: every id hangs on one root, and no root hangs on another id.
        roots = after.select(F.col("v").alias("u")).distinct()
        if after.join(roots, "u", "left_semi").isEmpty() and after.groupBy("u").count().where("count > 1").isEmpty():
            ids = after.select(F.col("u").alias("id"), F.col("v").alias("component"))
            return ids.union(roots.select(F.col("u"), F.col("u")))
        edges = after
