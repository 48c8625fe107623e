"""Identify languages by cross-parsing.

For each language a suffix automaton holds a sample of labelled text.  A text is read as a chain of
phrases, each the longest one that occurs in the sample; a language whose sample explains the text
needs few phrases.  A phrase costs the bits it takes to point into the sample, so that samples of
different length compare fairly, and those that spell out the letter at which it breaks off, so that
a tiny sample does not make phrases almost free.  The cheapest language wins.

The automaton's transitions form a table in which a phrase that cannot go on starts the next one,
so whole batches of texts step through it together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealink.llm.tables import free_name, prepare_workers
from arealink.llm.words import text_slices, tidy

#: Sample: this many labelled documents per language, up to this many letters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 100, 250
#: Texts are parsed in lanes of this many characters; a lane costs a phrase at most.
LANE = 256
UNDETERMINED = "und"
#: Characters with a symbol of their own; the rest share one.
ALPHABET = 60


def _normal(text: str) -> np.ndarray:
    """Code points of the lower-cased text, runs of anything but letters as one space."""
    lowered = text.lower()
    points = np.frombuffer(lowered.encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter(points)
    points = np.where(letter, points, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return points[keep] if len(points) else points


_LETTERS = np.array([chr(i).isalpha() for i in range(0x10000)])


def _is_letter(points: np.ndarray) -> np.ndarray:
    low = np.minimum(points, 0xFFFF)
    return _LETTERS[low] | (points > 0xFFFF)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p != -1:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


def parse_table(sample: np.ndarray, symbols: int) -> np.ndarray:
    """Twice the next state, plus one where the symbol starts a new phrase.

    Rows are states, and the last column is a filler that stays in its state.
    """
    steps = suffix_automaton(sample.tolist())
    table = np.empty((len(steps), symbols + 1), np.int32)
    start = np.zeros(symbols, np.int32)
    for c, to in steps[0].items():
        start[c] = to
    table[:, :symbols] = 2 * start + 1
    for state, row in enumerate(steps):
        for c, to in row.items():
            table[state, c] = 2 * to
    table[:, symbols] = 2 * np.arange(len(steps))
    return table


class Parser:
    """Counts the phrases of texts against each language's sample."""

    def __init__(self, samples: Mapping[str, list[str]]):
        self.languages = sorted(samples)
        points = {k: np.concatenate([_normal(t + " ") for t in samples[k]]) for k in self.languages}
        seen, often = np.unique(np.concatenate([*points.values(), np.array([32], np.uint32)]), return_counts=True)
        self.alphabet = np.sort(seen[np.argsort(-often, kind="stable")[:ALPHABET]])
        self.symbols = len(self.alphabet) + 1
        self.tables = [parse_table(self._coded(points[k], last=False), self.symbols).reshape(-1) for k in self.languages]
        self.bits = np.array([np.log2(len(points[k]) + 2) for k in self.languages]) + np.log2(self.symbols)

    def _coded(self, points: np.ndarray, last: bool = True) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        known = self.alphabet[at] == points
        return np.where(known, at, self.symbols - 1) if last else at[known]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases by text and language."""
        coded = [self._coded(_normal(t)) for t in texts]
        lanes = np.array([-(-len(c) // LANE) for c in coded])
        grid = np.full((int(lanes.sum()), LANE), self.symbols, np.int32)
        at = 0
        for c, n in zip(coded, lanes, strict=True):
            grid[at:at + n].reshape(-1)[:len(c)] = c
            at += n
        steps = np.ascontiguousarray(grid.T)
        out = np.zeros((len(texts), len(self.tables)))
        owner = np.repeat(np.arange(len(texts)), lanes)
        for k, table in enumerate(self.tables):
            state, count = np.zeros(len(grid), np.int32), np.ones(len(grid), np.int32)
            for column in steps:
                to = table[state * (self.symbols + 1) + column]
                count += to & 1
                state = to >> 1
            out[:, k] = np.bincount(owner, count, len(texts))
        return out


def labelled_sample(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", order: Column | None = None) -> dict[str, list[str]]:
    """The beginnings of ``SAMPLE_DOCS`` labelled texts per language, chosen by ``order``."""
    first = Window.partitionBy(lang_col).orderBy(order if order is not None else F.xxhash64(text_col), text_col)
    rows = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
            .select(F.col(lang_col).alias(lang_col), F.substring(text_col, 1, 2 * SAMPLE_CHARS).alias(text_col))
            .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= SAMPLE_DOCS))
    out: dict[str, list[str]] = {}
    for r in rows.orderBy(lang_col, "_n").collect():
        out.setdefault(r[lang_col], []).append(r[text_col][:SAMPLE_CHARS])
    return out


def identify_language(docs: DataFrame, samples: Mapping[str, list[str]], text_col: str = "text") -> DataFrame:
    """All rows and columns, plus ``lang_pred`` and ``score`` (0 to 1, the winner's share of belief).

    A new column whose name is taken gets underscores in front (``free_name``).
    Whole texts are parsed.  A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no sample.  Of equally cheap languages the first by code point wins.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Parser(samples) if samples else None)
    lang_col, score_col = free_name(docs, "lang_pred"), free_name(docs, "score")
    at = docs.columns.index(text_col)

    def judge(texts: pa.Array) -> tuple[list[str], np.ndarray]:
        parser = shared.value
        plain = [t or "" for t in texts.to_pylist()]
        if parser is None:
            return [UNDETERMINED] * len(plain), np.zeros(len(plain))
        cost = parser.phrases(plain) * parser.bits
        best = cost.argmin(axis=1)
        share = 1 / np.exp2(np.clip(cost.min(axis=1, keepdims=True) - cost, -60, 0)).sum(axis=1)
        letters = np.array([any(map(str.isalpha, t)) for t in plain], bool)
        return [parser.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters, strict=True)], np.where(letters, share, 0.0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(at)):
                part = batch.slice(a, b - a)
                lang, score = judge(part.column(at))
                yield pa.record_batch([*part.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                      names=[*part.schema.names, lang_col, score_col])

    added = T.StructType().add(lang_col, "string").add(score_col, "double")
    return docs.mapInArrow(tidy(predict), T.StructType([*docs.schema.fields, *added.fields]))
