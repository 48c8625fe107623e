"""Rank all documents for a set of search texts by scanning them, without an index.

The terms of all search texts go into one Aho-Corasick automaton.  Each has a space as guard on
both sides, so it is found only as a whole term of a document whose separators became spaces.  One
pass over the documents counts the terms; a second one scores the counts and keeps the best per task.

Search texts are taken in blocks whose size is checked, so that an automaton always fits a worker.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealink.llm.tables import prepare_workers
from arealink.llm.words import text_slices, tidy
from arealink.session import written

#: Bytes of search text in one automaton.
BLOCK_BYTES = 32_000_000
#: Scores a worker holds at once.
CELLS = 2_000_000
_SPACE = 32
#: Digits, letters (A-Z as a-z) and every byte above ASCII stay; all else separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else _SPACE for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class Queries(NamedTuple):
    """A block of search texts: their distinct terms, and which item asks for which term how often."""

    terms: list[bytes]
    items: list
    item_of: np.ndarray
    term_of: np.ndarray
    times: np.ndarray


def _queries(rows: list[tuple]) -> Queries:
    number: dict[bytes, int] = {}
    asked = [(i, number.setdefault(t, len(number)), n) for i, (_, text) in enumerate(rows) for t, n in Counter(terms(text)).items()]
    item_of, term_of, times = np.array(sorted(asked, key=lambda a: a[1]), np.int64).reshape(-1, 3).T
    return Queries(list(number), [r[0] for r in rows], item_of, term_of, times)


def _automaton(found: list[bytes]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(found):
        automaton.add_word(f" {term.decode('latin-1')} ", i)
    if found:
        automaton.make_automaton()
    return automaton


def _counted(docs: DataFrame, wanted: list[bytes]) -> DataFrame:
    """(id, n, term, tf): a document's number of terms, and how often it holds each wanted one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(wanted)
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                texts = [(t.as_py() or "").encode().translate(_TERM_BYTES) for t in part.column(1)]
                ends = np.cumsum([0] + [len(t) + 1 for t in texts])
                joined = b" " + b" ".join(texts) + b" "
                space = np.frombuffer(joined, np.uint8) == _SPACE
                first = np.flatnonzero(space[:-1] & ~space[1:])
                n = np.diff(np.searchsorted(first, ends))
                hits = np.array(list(automaton.iter(joined.decode("latin-1"))) if wanted else [], np.int64).reshape(-1, 2)
                # A match ends on its closing guard, which belongs to the text before it.
                doc = np.searchsorted(ends, hits[:, 0] - 1, "right") - 1
                pair, tf = np.unique(doc * max(len(wanted), 1) + hits[:, 1], return_counts=True)
                offsets = np.searchsorted(pair, np.arange(len(texts) + 1) * max(len(wanted), 1))
                yield pa.record_batch([
                    part.column(0), pa.array(n, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pair % max(len(wanted), 1), pa.int32())),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tf, pa.int64()))], names=["id", "n", "term", "tf"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(tidy(scan), f"id {id_type}, n long, term array<int>, tf array<long>")


def _best(rows: pa.Table, k: int) -> pa.Table:
    """The first k rows of each item by score, then id."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _scored(counts: DataFrame, queries: Queries, weight: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """(item, id, score): the best k documents of each task for each item."""
    first = np.searchsorted(queries.term_of, np.arange(len(weight) + 1))
    worth = weight[queries.term_of] * queries.times
    items = len(queries.items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        step = max(1, CELLS // items)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                sizes = part.column(2).value_lengths().to_numpy()
                term, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                m = 25 + 75 * part.column(1).to_numpy() * documents // length
                doc = np.repeat(np.arange(part.num_rows), sizes)
                share = 1_000_000_000 * tf // (1000 * tf + 8 * m[doc])
                table = np.zeros(part.num_rows * items, np.int64)
                # Runs of matches that together ask for a bounded number of items.
                asked = first[term + 1] - first[term]
                cuts = np.flatnonzero(np.diff(np.cumsum(asked) // CELLS, prepend=0))
                for a, b in zip([0, *cuts], [*cuts, len(term)]):
                    n = asked[a:b]
                    use = np.repeat(first[term[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    np.add.at(table, np.repeat(doc[a:b], n) * items + queries.item_of[use], worth[use] * np.repeat(share[a:b], n))
                table = table.reshape(part.num_rows, items)
                least = np.partition(table, -k, axis=0)[-k] if len(table) > k else 0
                row, item = np.nonzero((table >= least) & (table > 0))
                found = pa.table({"item": pa.array(item, pa.int32()), "id": part.column(0).take(pa.array(row)), "score": table[row, item]})
                best = _best(found if best is None else pa.concat_tables([best, found]), k)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    id_type = counts.schema["id"].dataType.simpleString()
    return counts.where("id is not null and size(term) > 0").mapInArrow(tidy(score), f"item int, id {id_type}, score long")


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The search texts in blocks of about ``BLOCK_BYTES``."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            yield sorted(map(tuple, rows), key=repr)


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The k best documents for each search text: (item, rank, id, score), ranks from 1.

    A document's score sums, over the item's terms with repeats, the term's weight (rarer is more)
    times its share, which grows with its occurrences and shrinks with the document's length.  All
    scores are whole numbers; equal ones go by id.  Items without a matching document give no row.

    Null texts have no terms.  Documents without an id count in the statistics and are never returned;
    repeated rows are documents of their own.  Items that repeat a row count once, and items without
    an id are left out; different texts of one item id are one item.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = (items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null").distinct()
             .groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text")))
    item_type = items.schema["item_id"].dataType.simpleString()
    names = f"item int, item_id {item_type}"
    found = None
    for rows in _blocks(items):
        queries = _queries(rows)
        counts = written(_counted(docs, queries.terms), "term-counts")
        documents, length = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holders = np.zeros(len(queries.terms), np.int64)
        for term, n in counts.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        best = _scored(counts, queries, weight, documents, length or 1, k)
        named = docs.sparkSession.createDataFrame(list(enumerate(queries.items)), names)
        block = best.join(F.broadcast(named), "item").select("item_id", "id", "score")
        found = block if found is None else found.union(block)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, id {docs.schema['id'].dataType.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
