"""Exact duplicates by merging sorted digest runs in a tree.

Every document belongs to a run.  In each round, ``fan_in`` runs exchange parts: the digest's place
decides one more digit of the run number, the document's own run the digits that are left.  What
meets is sorted by digest and merged, and each digest goes on as one row with its best document
and its count.  After the last round every digest is in one run only.  A text with very many copies
is therefore merged at every level and never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealink.session import written


SPACES = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, ""), 256)


def merged_runs(rows: DataFrame, fan_in: int = 8, rounds: int = 2) -> DataFrame:
    """One row per digest: its best document and its number of documents.

    ``rows`` has id, n_chars and digest (binary).  The longest text is best, then the smallest id.
    """
    runs = fan_in ** rounds
    place = F.pmod(F.xxhash64("digest"), F.lit(runs))
    level = rows.select("digest", F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"), F.lit(1).cast("long").alias("group_size"),
                        F.struct((-F.col("n_chars")).alias("rank"), F.isnull("id").alias("no_id"), F.col("id")).alias("best"))
    for step in range(1, rounds + 1):
        own = fan_in ** (rounds - step)
        level = (level.withColumn("run", place - place % own + F.col("run") % own)
                 .groupBy("run", "digest").agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    return level.select("digest", F.col("best.id").alias("keep_id"), (-F.col("best.rank")).alias("keep_chars"), "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal but for white space, and choose the one that stays.

    Returns (id, keep_id, group_size, kept, text_sha256) per row.  The longest original text stays,
    then the smallest id; a row without an id stays only if no copy has one.  Null texts count as
    empty.  Rows that repeat both the id and the length of the text that stays are all kept.
    """
    text = F.col(text_col)
    rows = written(docs.select(F.col(id_col).alias("id"), F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
                               F.unhex(text_digest(text)).alias("digest")), "digests")
    out = rows.join(merged_runs(rows), "digest")
    return out.select(F.col("id").alias(id_col), "keep_id", "group_size",
                      (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))).alias("kept"),
                      F.lower(F.hex("digest")).alias("text_sha256"))
