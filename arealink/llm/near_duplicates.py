"""Near-duplicate documents by MinHash bands, odd sketches and full sets of word shingles.

1. Each text becomes its set of distinct shingles, a MinHash sample per hash function, the bands
   made of those samples, and an odd sketch: every sample flips one bit, so that the bits in which
   two sketches differ count the samples they do not share.
2. Texts with equal sets collapse into one representative.
3. In each band bucket every member is paired with two leaders of the bucket.  Pairs whose sketches
   are near enough are confirmed on the full sets, which links most of a group with few pairs.
4. In buckets that still hold more than one component, documents with a near sketch in another
   component stay open.  An open document can be linked only if enough of its shingles occur in
   another one; in a large group of copies with edits of their own this settles most.  What is left
   is compared on the full sets, and only links that join two components are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealink.llm.tables import prepare_workers, rows_of
from arealink.llm.words import mix, sequence_hashes, text_slices, tidy, word_hashes
from arealink.operators.tables import components
from arealink.session import written

#: MinHash samples, samples per band and bands.  A pair at similarity 0.85 shares no band with a
#: probability of (1 - 0.85 ** 4) ** 24, two in a hundred million.
SAMPLES, BAND_ROWS, BANDS = 128, 4, 24
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
#: How far a sketch's estimate may lie under the threshold before a pair is given up: over five
#: standard errors of 128 samples at 0.85.
MARGIN = 0.18
#: Members of a bucket, and shingles of its members, that a task compares with as many others.
#: Larger buckets are cut into blocks, and each pair of blocks is a task's work of its own.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1 << 15, 1 << 22

_RANDOM = np.random.Generator(np.random.PCG64(77))
_FACTORS = _RANDOM.integers(1, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SALTS = _RANDOM.integers(1, 2**63, SAMPLES, dtype=np.uint64)
_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
_FEATURES = "id long, n_shingles long, set_a long, set_b long, bands array<long>, " + ", ".join(f"{s} long" for s in _SKETCH)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's shingles start.

    A text with fewer words than a shingle has its whole word sequence as its one shingle.
    """
    words, first = word_hashes(texts, lower=True)
    count = np.diff(first)
    full = np.maximum(count - size + 1, 0)
    row = np.repeat(np.arange(len(texts)), full)
    at = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full) + np.repeat(first[:-1], full)
    hashes = sequence_hashes(words, size)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = [sequence_hashes(words[first[i]:first[i + 1]], int(count[i]))[0] ^ np.uint64(count[i]) for i in short]
        row, hashes = np.concatenate([row, short]), np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    row, hashes = row[new], hashes[new]
    return hashes, np.searchsorted(row, np.arange(len(texts) + 1))


def _features(ids: np.ndarray, texts: pa.Array, size: int) -> pa.RecordBatch:
    hashes, first = shingle_sets(texts, size)
    count = np.diff(first)
    some = np.flatnonzero(count)
    starts = first[some]
    samples = np.zeros((SAMPLES, len(ids)), np.uint64)
    sums = np.zeros((2, len(ids)), np.uint64)
    if len(some):
        narrow = (hashes >> np.uint64(32)).astype(np.uint32)
        for i in range(SAMPLES):
            samples[i, some] = np.minimum.reduceat(narrow * _FACTORS[i], starts)
        sums[0, some] = np.add.reduceat(hashes, starts)
        sums[1, some] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
    marked = mix(samples ^ _SALTS[:, None])
    sketch = np.zeros((SKETCH_WORDS, len(ids)), np.uint64)
    for row in marked:
        bit = row % np.uint64(SKETCH_BITS)
        sketch[(bit >> np.uint64(6)).astype(int), np.arange(len(ids))] ^= np.uint64(1) << (bit & np.uint64(63))
    bands = np.array([mix(marked[i * BAND_ROWS:(i + 1) * BAND_ROWS].sum(axis=0, dtype=np.uint64)) for i in range(BANDS)], np.uint64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(ids) * BANDS + 1, BANDS), pa.int32()), pa.array(bands.T.reshape(-1).view(np.int64)))
    return pa.record_batch([ids, count.astype(np.int64), sums[0].view(np.int64), sums[1].view(np.int64), lists, *sketch.view(np.int64)],
                           names=["id", "n_shingles", "set_a", "set_b", "bands", *_SKETCH])


def _similarity(a: str, b: str) -> Column:
    """Estimated share of equal MinHash samples from two odd sketches."""
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH), F.lit(0))
    # Past half of the bits the sketches tell only that the sets are far apart.
    return F.when(apart * 2 < SKETCH_BITS, 1 + SKETCH_BITS / (4 * SAMPLES) * F.log(1 - 2 * apart / SKETCH_BITS)).otherwise(0.0)


def _near_pairs(table: pa.Table, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows from different components whose sketches are near, a square at a time.

    The table holds one block of a bucket, compared with itself, or two, compared with each other.
    """
    group, block = table.column("component").to_numpy(), table.column("block").to_numpy()
    sketch = np.stack([table.column(s).to_numpy() for s in _SKETCH], axis=1).view(np.uint64)
    most = SKETCH_BITS / 2 * (1 - np.exp((least - 1) * 4 * SAMPLES / SKETCH_BITS))
    rows, others = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    itself = block.min() == block.max()
    side = 1024
    for i in range(0, len(rows), side):
        for j in range(i if itself else 0, len(others), side):
            a, b = rows[i:i + side], others[j:j + side]
            apart = np.zeros((len(a), len(b)), np.uint16)
            for w in range(SKETCH_WORDS):
                apart += np.bitwise_count(sketch[a, None, w] ^ sketch[None, b, w])
            x, y = np.nonzero((apart <= most) & (group[a, None] != group[None, b]))
            order = np.argsort(apart[x, y], kind="stable")
            yield a[x[order]], b[y[order]]


def _open(table: pa.Table, least: float) -> pa.Table:
    """The documents that are near one of another component."""
    near = np.zeros(table.num_rows, bool)
    for x, y in _near_pairs(table, least):
        near[x] = near[y] = True
    return table.select(["id"]).filter(pa.array(near))


def _joining_links(table: pa.Table, least: float, percent: int) -> pa.Table:
    """Confirmed links that join components; links within a component are skipped."""
    ids = table.column("id").to_numpy()
    shingles = table.column("shingles").combine_chunks()
    root = {c: c for c in table.column("component").to_pylist()}
    group = table.column("component").to_pylist()

    def find(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    links = []
    for rows, others in _near_pairs(table, least):
        for x, y in zip(rows.tolist(), others.tolist(), strict=True):
            a, b = find(group[x]), find(group[y])
            if a == b:
                continue
            u, v = shingles[x].values.to_numpy(), shingles[y].values.to_numpy()
            shared = len(np.intersect1d(u, v, assume_unique=True))
            if shared * 100 >= percent * (len(u) + len(v) - shared):
                root[a] = b
                links.append((ids[x], ids[y]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The shingle sets of the documents in ``ids``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in text_slices(batch.column(1)):
                hashes, first = shingle_sets(batch.column(1).slice(i, j - i), size)
                yield pa.record_batch([batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))],
                                      names=["id", "shingles"])

    return written(rows_of(docs, ids, "id").mapInArrow(tidy(sets), "id long, shingles array<long>"), "shingles")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share enough."""
    full = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), size)
    both = (pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared * 100 >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _supported(full: DataFrame, percent: int) -> DataFrame:
    """The sets of which enough shingles occur in another set too; others are linked with none."""
    alone = (full.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("other"))
             .where("id = other").groupBy("id").agg(F.count(F.lit(1)).alias("alone")))
    shared = F.size("shingles") - F.coalesce("alone", F.lit(0))
    return full.join(alone, "id", "left").where(shared * 100 >= percent * F.size("shingles")).select("id", "shingles")


def _mixed(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """The buckets that hold more than one component, laid out in pairs of blocks.

    A block weighs about ``most``.  Any two members of a bucket meet in one pair of blocks, so the
    comparisons of a large bucket are spread over tasks of bounded size.
    """
    groups = members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
    placed = (members.join(groups.where("x < y").select("band", "blocks"), "band")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns (id, n_shingles, component_id, kept) per row.  The component is the smallest id that
    links lead to; its document is kept.  A-Z count as a-z.  Texts that are null or hold no word
    have an empty set and stand alone.  Rows without an id are left out; an id that repeats gives
    a result for each of its rows.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in text_slices(batch.column(1)):
                yield _features(ids[a:b], batch.column(1).slice(a, b - a), shingle_words)

    rows = written(texts.mapInArrow(tidy(features), _FEATURES), "features")
    same = ["set_a", "set_b", "n_shingles"]
    classes = written(rows.where("n_shingles > 0").groupBy(*same)
                      .agg(F.min("id").alias("id"), F.struct(*[F.first(c).alias(c) for c in ("bands", *_SKETCH)]).alias("f"))
                      .select("id", *same, "f.*"), "classes")
    sketch = F.struct(*_SKETCH)
    least = percent / 100 - MARGIN
    buckets = classes.select("id", F.explode("bands").alias("band"))
    leaders = (buckets.groupBy("band").agg(F.min("id").alias("low"), F.min_by("id", F.xxhash64("id", "band")).alias("any"), F.max("id").alias("high"))
               .where("low < high").drop("high"))
    buckets = written(buckets.join(leaders, "band"), "buckets")
    stars = (buckets.select("id", F.explode(F.array("low", "any")).alias("to")).where("id <> to")
             .select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct())
    near = (stars.join(classes.select(F.col("id").alias("a"), sketch.alias("x")), "a")
            .join(classes.select(F.col("id").alias("b"), sketch.alias("y")), "b")
            .where(_similarity("x", "y") >= least).select("a", "b"))
    links = written(_confirmed(written(near, "pairs"), texts, shingle_words, percent), "confirmed")

    known = components(links)
    placed = classes.select("id", *_SKETCH).join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = written(buckets.select("id", "band").join(placed, "id"), "members")
    near = written(_mixed(members, F.lit(1), BLOCK_MEMBERS).groupBy("band", "low", "high").applyInArrow(lambda table: _open(table, least), "id long").distinct(), "open")
    full = written(_supported(_full_sets(texts, near, shingle_words), percent), "supported")
    left = members.join(full.select("id", F.size("shingles").alias("weight")), "id")
    rest = _mixed(left, F.col("weight"), BLOCK_SHINGLES).join(full, "id")
    links = links.union(rest.groupBy("band", "low", "high").applyInArrow(lambda table: _joining_links(table, least, percent), "a long, b long"))

    final = components(links).withColumnRenamed("id", "rep")
    groups = (classes.select(*same, F.col("id").alias("rep")).join(final, "rep", "left")
              .select(*same, F.coalesce("component", "rep").alias("component_id")))
    out = rows.select("id", *same).join(groups, same, "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
