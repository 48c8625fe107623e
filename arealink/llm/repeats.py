"""Remove long passages that an earlier document already has.

The corpus is read as a De Bruijn graph over words: every window of ``window`` consecutive words is
an edge between its first and its last ``window - 1`` words.  An edge is repeated where a document
with a smaller id holds the same words.

1. In each document, neighbouring edges that share their smallest short word sequence (minimizer)
   form one path piece.  Equal windows have equal minimizers, so all occurrences of an edge meet
   when pieces are dealt out by minimizer.  Edges already seen in a smaller document of the same
   slice are settled there, so a passage that many documents share sends few rows.
2. Where pieces meet, each edge finds its first occurrence.  Neighbouring repeated edges whose
   first occurrences are neighbours too compact into one unbranched stretch that carries the
   coordinates of its source.
3. A join by document brings the stretches back to the texts, where they grow together and their
   words are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealink.llm.tables import prepare_workers, slot
from arealink.llm.words import mix, sequence_hashes, text_slices, tidy, word_hashes
from arealink.session import written

#: Words of a minimizer, and bytes that tell apart windows with the same minimizer.
ANCHOR_WORDS = 4
CHECK_BYTES = 6

_PIECES = "anchor long, doc long, start int, windows int, checks binary, source long, source_start int"
_STRETCHES = "doc long, start int, windows int, source long, source_start int"


def _repeated(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each edge its first occurrence, and whether that lies in a smaller document."""
    order = np.lexsort((at, doc, key))
    new = np.ones(len(order), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first, doc[first] < doc


def _stretches(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> list[np.ndarray]:
    """Join edges that are neighbours in their document and in their source."""
    order = np.lexsort((at, doc))
    doc, at, source, source_at = doc[order], at[order], source[order], source_at[order]
    cut = np.ones(len(doc) + 1, bool)
    cut[1:-1] = ((doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1) | (source[1:] != source[:-1])
                 | (source_at[1:] != source_at[:-1] + 1))
    edge = np.flatnonzero(cut)
    s = edge[:-1]
    return [doc[s], at[s].astype(np.int32), np.diff(edge).astype(np.int32), source[s], source_at[s].astype(np.int32)]


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _path_pieces(ids: np.ndarray, texts: pa.Array, window: int) -> Iterator[pa.RecordBatch]:
    words, first = word_hashes(texts)
    edges = sequence_hashes(words, window)
    if not len(edges):
        return
    lowest = sequence_hashes(words, min(ANCHOR_WORDS, window))
    span = len(lowest) - len(edges) + 1
    width = 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    row = np.repeat(np.arange(len(ids)), np.diff(first))[:len(edges)]
    at = np.flatnonzero(np.arange(len(edges)) + window <= first[row + 1])
    if not len(at):
        return
    row, anchor, key = row[at], lowest[at], edges[at]
    doc, place = ids[row], at - first[row]
    source, known = _repeated(key, doc, place)
    if known.any():
        d, s, n, sd, ss = _stretches(doc[known], place[known], doc[source[known]], place[source[known]])
        yield pa.record_batch([mix(d.view(np.uint64)).view(np.int64), d, s, n, _binary(np.zeros(0, np.uint8), np.zeros(len(d), int)), sd, ss],
                              names=["anchor", "doc", "start", "windows", "checks", "source", "source_start"])
    left = ~known
    row, anchor, key, doc, place = row[left], anchor[left], key[left], doc[left], place[left]
    if len(row):
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1) | (anchor[1:] != anchor[:-1])
        edge = np.flatnonzero(new)
        s, n = edge[:-1], np.diff(edge).astype(np.int32)
        checks = np.ascontiguousarray(key.view(np.uint8).reshape(-1, 8)[:, :CHECK_BYTES]).reshape(-1)
        none = pa.nulls(len(s), pa.int64())
        yield pa.record_batch([anchor[s].view(np.int64), doc[s], place[s].astype(np.int32), n,
                               _binary(checks, n * CHECK_BYTES), none, none.cast(pa.int32())],
                              names=["anchor", "doc", "start", "windows", "checks", "source", "source_start"])


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compact the repeated edges of each minimizer.

    Rows come sorted by (minimizer, document, start).  Of a minimizer that goes on in the next
    batch only the first occurrence of each edge is kept, so its documents are never gathered.
    """
    names = ["doc", "start", "windows", "source", "source_start"]
    held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for batch in batches:
        settled = batch.column("source").is_valid()
        if settled.true_count:
            yield pa.record_batch([c.filter(settled) for c in (batch.column(n) for n in names)], names=names)
            batch = batch.filter(pc.invert(settled))
        if not batch.num_rows:
            continue
        anchor, doc, start, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "doc", "start", "windows"))
        _, offsets, data = batch.column("checks").buffers()
        where = np.frombuffer(offsets, np.int32)[batch.column("checks").offset:][:batch.num_rows + 1]
        wide = np.zeros((int(n.sum()), 8), np.uint8)
        wide[:, :CHECK_BYTES] = np.frombuffer(data, np.uint8)[where[0]:where[-1]].reshape(-1, CHECK_BYTES)
        inner = np.arange(len(wide)) - np.repeat(np.cumsum(n) - n, n)
        fresh = [np.repeat(anchor, n), wide.view(np.uint64).reshape(-1), np.repeat(doc, n), np.repeat(start, n) + inner]
        old = len(held[0])
        anchors, checks, docs, at = (np.concatenate(x) for x in zip(held, fresh, strict=True))
        key = mix(anchors.view(np.uint64)) ^ mix(checks + np.uint64(1))
        first, repeated = _repeated(key, docs, at)
        keep = (first == np.arange(len(first))) & (anchors == anchor[-1])
        held = [anchors[keep], checks[keep], docs[keep], at[keep]]
        repeated[:old] = False
        if repeated.any():
            yield pa.record_batch(_stretches(docs[repeated], at[repeated], docs[first[repeated]], at[first[repeated]]), names=names)


def repeated_stretches(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of windows that a document with a smaller id holds too.

    One row per stretch: doc, start (word position), windows (its length in windows; it covers
    ``windows + window - 1`` words), source and source_start (the first occurrence).  Texts that are
    null or shorter than a window, and rows without an id, have none.
    """
    prepare_workers(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in text_slices(batch.column(1)):
                yield from _path_pieces(ids[a:b], batch.column(1).slice(a, b - a), window)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(id_col).isNotNull())
    met = rows.mapInArrow(tidy(pieces), _PIECES).repartition("anchor").sortWithinPartitions("anchor", "doc", "start")
    return met.mapInArrow(tidy(_first_occurrences), _STRETCHES)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch.column("_text")):
            part = batch.slice(a, b - a)
            texts, counts, removed = [], [], []
            for text, spans in zip(part.column("_text").cast(pa.binary()).to_pylist(), part.column("_spans").to_pylist(), strict=True):
                words = (text or b"").split()  # of bytes: at exactly the six separators
                kept, end = words, 0
                if spans:
                    kept = []
                    for span in sorted((s["start"], s["start"] + s["windows"] + window - 1) for s in spans):
                        kept += words[end:max(end, span[0])]
                        end = max(end, span[1])
                    kept += words[end:]
                texts.append(b" ".join(kept))
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            out = [c for n, c in zip(part.schema.names, part.columns, strict=True) if n not in ("_text", "_spans")]
            names = [n for n in part.schema.names if n not in ("_text", "_spans")]
            yield pa.record_batch([*out, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  names=[*names, "kept_text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every word covered by a window that a document with a smaller id holds too.

    Returns (id, kept_text, n_words, n_removed) per row; kept words are joined by one space.  A
    null text counts as empty.  Windows are judged on the input.  Repeated rows of one id have the
    same cuts; rows that share an id are one document, whose own repeats stay.  Rows without an id
    are never cut.
    """
    found = written(repeated_stretches(docs, window, id_col, text_col), "repeats")
    spans = found.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "windows")).alias("_spans"))
    # At most SLOTS numbers: texts of other documents need not move.
    slots = F.broadcast(found.select(slot("doc").alias("_slot")).distinct())
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), slot(id_col).alias("_slot"))
    hit = rows.join(slots, "_slot", "left_semi").drop("_slot")
    hit = hit.join(spans, F.col(id_col) == F.col("_doc"), "left").drop("_doc")
    calm = rows.join(slots, "_slot", "left_anti").drop("_slot").withColumn("_spans", F.lit(None).cast(hit.schema["_spans"].dataType))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, kept_text string, n_words long, n_removed long"
    return hit.union(calm).mapInArrow(tidy(lambda batches: _cut(batches, window)), schema)
