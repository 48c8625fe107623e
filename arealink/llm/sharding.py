"""Shards that all match the corpus mixture: proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked there.  Sorted by fractional rank
(rank over the source's rows) the sources interleave in proportion, so a cut of that order into
equal parts gives shards whose row counts differ by at most one, and in which a source misses its
share by fewer rows than there are sources.  Ranking and sorting work on ids and sources only; texts move
once, to their shard number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealink.llm.tables import free_name, small
from arealink.operators.tables import dense_row_ids

SEED = 23


def shard_rows(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """All rows and columns, plus ``shard`` (from 0) and ``slot`` (from 0 without gaps in a shard).

    A new column whose name is taken gets underscores in front (``free_name``).
    Rows without a source form a source of their own.  Rows that repeat an id count each; ids
    should tell most rows apart, as the places of one id and source are handed out together.
    """
    key = F.xxhash64(id_col, source_col)
    rows = docs.select(key.alias("_key"), F.col(source_col).alias("_source"))
    mixed = F.xxhash64(F.lit(seed), "_key")
    ranked = dense_row_ids(rows, [F.col("_source").asc_nulls_last(), mixed, F.col("_key")], "_row")
    firsts = small(ranked.groupBy(F.col("_source").alias("_s")).agg((F.min("_row") - 1).alias("_before"), F.count(F.lit(1)).alias("_n")), "sources")
    phase = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / (1 << 20)  # else small sources bunch together
    shares = (ranked.join(firsts, F.col("_source").eqNullSafe(F.col("_s")))
              .select("_key", F.xxhash64(F.lit(seed), "_source").alias("_tie"), ((F.col("_row") - F.col("_before") - phase) / F.col("_n")).alias("_share")))
    ordered = dense_row_ids(shares, [F.col("_share"), F.col("_tie"), F.col("_key")], "_row").select("_key", (F.col("_row") - 1).alias("_at"))
    total = max(ordered.count(), 1)
    # Shard k starts at the first place whose share of the total reaches k.
    shard = F.floor(F.col("_at") * shards / total).cast("int")
    begin = F.ceil(F.col("_shard") * total / shards)
    places = (ordered.withColumn("_shard", shard)
              .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct(F.col("_shard"), (F.col("_at") - begin).cast("long").alias("_slot")))).alias("_places")))
    # Rows of one id and source take its places in an order that their other columns decide.
    plain = [f"`{f.name}`" for f in docs.schema if "map<" not in f.dataType.simpleString()]
    numbered = docs.select(F.struct("*").alias("row"), key.alias("_key"), F.xxhash64(*plain).alias("_tie"))
    numbered = numbered.withColumn("_nth", F.row_number().over(Window.partitionBy("_key").orderBy("_tie")))
    placed = numbered.join(places, "_key").withColumn("_place", F.element_at("_places", F.col("_nth")))
    return placed.select("row.*", F.col("_place._shard").alias(free_name(docs, "shard")), F.col("_place._slot").alias(free_name(docs, "slot")))
