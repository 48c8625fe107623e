"""Show how document filters interact: what each removes, alone and after the others, in every order.

Each filter leaves a sorted posting list of the ids that fail it, kept per part of the corpus and cut
into blocks of neighbouring ids.  What a filter removes after others is its list without the union of
theirs.  Unions merge sorted runs, differences look the shorter list's ids up in the longer one, and
the sizes add up over all blocks.  Orders that begin with the same filters share these sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealink.llm.tables import prepare_workers
from arealink.llm.words import tidy
from arealink.session import written

#: Lists beside those of the filters: all ids, those judged good, those judged toxic.
EXTRA = ("all", "good", "toxic")


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: A few words, B repeated words, C capitals, D symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _judged(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str) -> DataFrame:
    """One row per id: its part and a boolean per list.

    The first document of each text, the labels and the documents meet by id, so that a text with very
    many copies is never gathered.
    """
    rows = written(docs.where("id is not null").select(
        "id", F.coalesce("part", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        *(c.alias(name) for name, c in filters.items())), "filtered")
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    marks = labels.select("id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    every = rows.drop("digest").unionByName(firsts, True).unionByName(marks, True)
    lists = every.groupBy("id").agg(F.min("part").alias("part"), *(F.max(name).alias(name) for name in (*filters, "first", "good", "toxic")))
    return lists.where("part is not null").select("part", "id", *filters, F.isnull("first").alias(copies), F.lit(True).alias("all"),
                                                  *(F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")))


def posting_lists(judged: DataFrame, lists: list[str]) -> DataFrame:
    """Sorted ids per list, in blocks: (part, <one array per list>).

    Blocks of a part hold ranges of ids that do not overlap.  ``judged`` has part, id and a boolean
    per list, and no id twice.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).dictionary_encode()
            part = rows.indices.to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            ids = batch.column(1)
            columns = [batch.column(0).take(pa.array(edges[:-1], pa.int64()))] if len(part) else []
            for flags in batch.columns[2:] if columns else []:
                at = np.flatnonzero(flags.to_numpy(zero_copy_only=False))
                columns.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(at, edges), pa.int32()), ids.take(pa.array(at))))
            if columns:
                yield pa.record_batch(columns, names=["part", *lists])

    id_type = judged.schema["id"].dataType.simpleString()
    ordered = judged.select("part", "id", *lists).repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    return ordered.mapInArrow(tidy(cut), ", ".join(["part string", *(f"`{name}` array<{id_type}>" for name in lists)]))


def _union(*runs: np.ndarray) -> np.ndarray:
    """Sorted runs merged (a stable sort gallops through runs it finds), each id once."""
    ids = np.concatenate(runs)
    ids.sort(kind="stable")
    return ids[np.r_[True, ids[1:] != ids[:-1]]] if len(ids) else ids


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many ids two sorted lists share."""
    short, long = sorted((a, b), key=len)
    at = np.searchsorted(long, short)
    return int((long[np.minimum(at, len(long) - 1)] == short).sum()) if len(short) else 0


def removals(lists: DataFrame, filters: list[str]) -> DataFrame:
    """Sizes per part, set of filters already applied (a bit mask) and next filter.

    (part, gone, filter, remaining, failing, removed, good_lost, toxic_lost): documents that remain before
    the filter, those that fail it, and those it removes, of which some are good or toxic.
    """
    names = ["gone", "filter", "remaining", "failing", "removed", "good_lost", "toxic_lost"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                held = [np.asarray(c[row].values) for c in batch.columns[1:]]
                fails, (whole, good, toxic) = held[:len(filters)], held[len(filters):]
                unions = [whole[:0]]
                for gone in range(1, 1 << len(filters)):
                    last = gone.bit_length() - 1
                    unions.append(_union(unions[gone ^ (1 << last)], fails[last]))
                marked = [[_shared(u, m) for u in unions] for m in (good, toxic)]
                for gone, union in enumerate(unions):
                    for f in range(len(filters)):
                        both = gone | 1 << f
                        if both != gone:
                            out.append((row, gone, f, len(whole) - len(union), len(fails[f]), len(unions[both]) - len(union), *(m[both] - m[gone] for m in marked)))
            if out:
                row, *sizes = np.array(out, np.int64).T
                yield pa.record_batch([batch.column(0).take(pa.array(row)), *map(pa.array, sizes)], names=["part", *names])

    sizes = lists.select("part", *filters, *EXTRA).mapInArrow(tidy(count), ", ".join(["part string", *(f"{n} long" for n in names)]))
    return sizes.groupBy("part", "gone", "filter").agg(*(F.sum(n).alias(n) for n in names[2:]))


def filter_audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E", id_col: str = "doc_id",
                 text_col: str = "text", part_col: str = "lang", label_id_col: str = "doc_id") -> DataFrame:
    """What every filter removes in every order of filters, per part of the corpus.

    ``filters`` are conditions on the column ``text`` under which a document fails (``text_filters`` if
    not given); the filter named by ``copies`` joins them and fails documents whose text stands under
    a smaller id too.  One row per part, filter_order and step, counting documents: kept after the step,
    removed by it, redundant (failing it but removed before), unique_fails (failing nothing else),
    good_lost and toxic_lost (removed here, with quality or toxic 1 in ``labels``), and shapley (removed by
    the step's filter, summed over all orders).

    Null texts count as empty, a null part as the part ''.  Rows without an id are left out.  Rows that
    repeat an id are one document of the smallest part: it fails the text filters if one row does, and
    ``copies`` if none of its texts is new.  An empty table gives no rows.
    """
    prepare_workers(docs.sparkSession)
    filters = text_filters(F.col("text")) if filters is None else filters
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(part_col).alias("part"))
    labels = labels.select(F.col(label_id_col).alias("id"), "quality", "toxic").where("id is not null")
    names = [*filters, copies]
    judged = written(_judged(docs, labels, filters, copies), "judged")
    lists = written(posting_lists(judged, [*names, *EXTRA]), "posting-lists")
    sizes = written(removals(lists, names), "removals")

    count, every = len(names), (1 << len(names)) - 1
    # So many orders have these filters before and the others after.
    orders = F.element_at(F.array(*(F.lit(factorial(n) * factorial(count - 1 - n)) for n in range(count))), F.bit_count("gone") + 1)
    alone = F.col("gone") + F.pow(F.lit(2), "filter") == every
    overall = sizes.groupBy("part", "filter").agg(F.sum(F.when(alone, F.col("removed")).otherwise(0)).alias("unique_fails"),
                                                  F.sum(F.col("removed") * orders).alias("shapley"))
    steps = [("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), f)
             for order in permutations(range(count)) for step, f in enumerate(order)]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, gone long, filter long")
    return (sizes.join(overall, ["part", "filter"]).join(F.broadcast(steps), ["gone", "filter"])
            .select("part", "filter_order", "step", (F.col("remaining") - F.col("removed")).alias("kept"), "removed",
                    (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley"))
