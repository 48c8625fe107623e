"""Words and word-sequence hashes of whole texts, as NumPy arrays over Arrow batches.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  These are single bytes in UTF-8, so texts are cut as bytes.  A batch is
worked through in slices of a few megabytes, which bounds a worker's memory whatever the batch
size; a text longer than a slice gets a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SEED = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODE = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]
_PLACE = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


Batches = Iterator[pa.RecordBatch]


def tidy(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The same work on a partition's batches, after which the worker gives freed memory back.

    Python workers stay for later stages; what they hold counts against the executor's memory.
    """
    def run(batches: Batches) -> Batches:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (each input keeps an output of its own)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of one row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset of each text; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and where each text's words start (one more entry than texts).

    ``lower`` hashes A-Z like a-z.
    """
    raw, at = text_bytes(column)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    space = _IS_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    edge[1:] |= space
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:-1] |= space
    ends = np.flatnonzero(~space & edge[1:]) + 1
    first_word = np.searchsorted(starts, at)
    hashes = np.empty(len(starts), np.uint64)
    code = _LOWER_CODE if lower else _BYTE_CODE
    # Blocks of whole words keep the prefix sums small for very long texts.
    done = 0
    while done < len(starts):
        origin = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, origin + SLICE_BYTES, "right")))
        s, e = starts[done:stop] - origin, ends[done:stop] - origin
        up, down = _powers(int(e[-1]) + 1)
        sums = np.zeros(int(e[-1]) + 1, np.uint64)
        np.cumsum(code[raw[origin:origin + e[-1]]] * up[:-1], out=sums[1:])
        hashes[done:stop] = mix((sums[e] - sums[s]) * down[s])
        done = stop
    return hashes, first_word


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by the position of its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += words[i:i + n] * _PLACE[i]
    return mix(total)
