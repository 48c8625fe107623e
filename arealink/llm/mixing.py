"""Mix sources to target weights by repeating documents.

A source's repetition rate is its target over its size.  Each document is taken floor(rate) times,
and once more with a probability equal to the fraction.  That draw is seeded by a hash and made in
order of size: a document gets its extra copy where the running sum of the fractions passes a whole
number, starting from a hash of the source.  Every document so has exactly the right probability, and
long and short ones get their share, which keeps a source nearer to its target than separate draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealink.llm.tables import WORD, small
from arealink.operators.tables import dense_row_ids
from arealink.session import written

SEED = 11


def word_count(text: Column) -> Column:
    """Words of the text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float, cap: float) -> list[float]:
    """Share ``total`` by weight, none above ``cap`` times its size.

    What lies above a cap is shared again among the others by weight, until no target is above.
    """
    targets = [0.0] * len(sizes)
    free = [i for i, n in enumerate(sizes) if n > 0 and weights[i] > 0]
    left = min(total, cap * sum(sizes[i] for i in free))
    while free:
        unit = left / sum(weights[i] for i in free)
        over = [i for i in free if unit * weights[i] >= cap * sizes[i]]
        if not over:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in over:
            targets[i] = cap * sizes[i]
            left -= targets[i]
        free = [i for i in free if i not in set(over)]
    return targets


def mixing_plan(docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: float = 2.0,
                id_col: str = "doc_id", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """How often each document is taken: (id, source, size, source_size, target, copies).

    Sources in code-point order, null last, take the weights in turn.  Rows that share an id and a
    source are one document.  One row per source comes to the driver.
    """
    units = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
                    .groupBy("id", "source").agg(F.sum("size").alias("size")), "sizes")
    sources = sorted(units.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect(), key=lambda r: (r[0] is None, r[0]))
    sizes = [r[1] for r in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), cap)
    before, rows = 0, []
    for r, target in zip(sources, targets, strict=True):
        rows.append((r[0], r[1], target, before))
        before += r[2]
    plan = small(docs.sparkSession.createDataFrame(rows, "_source string, source_size long, target double, before long"), "targets")
    ranked = dense_row_ids(units, [F.col("source").asc_nulls_last(), F.col("size").desc(), F.xxhash64(F.lit(seed), "id"), F.col("id")], "row")
    joined = ranked.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part, place = rate - F.floor(rate), F.col("row") - F.col("before")
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    extra = F.floor(start + part * place) - F.floor(start + part * (place - 1))
    return joined.select("id", "source", "size", "source_size", "target", (F.floor(rate) + extra).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", **plan) -> DataFrame:
    """The mixed corpus: every row as often as ``mixing_plan`` takes its document, columns unchanged."""
    copies = mixing_plan(docs, size, id_col=id_col, source_col=source_col, **plan).where("copies > 0").select("id", "source", "copies")
    # The caller's columns travel as one, so that they may have any names.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, source_col).alias("key"))
    keyed = copies.select(F.xxhash64("id", "source").alias("key"), "id", "source", "copies")
    same = F.col(f"row.{id_col}").eqNullSafe(F.col("id")) & F.col(f"row.{source_col}").eqNullSafe(F.col("source"))
    return rows.join(keyed, "key").where(same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
