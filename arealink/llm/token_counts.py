"""Count the pieces a unigram tokenizer would make, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic programming over the
word's characters carries only the best score and its number of pieces.  Ties go as in unigram
tokenizers that extend paths from left to right and replace a path only by a better one: of equal
scores the longest last piece stays, and an unknown character comes after all pieces.

A text is cut before every run of spaces, which stays whole with the word after it, as pieces may
hold several spaces.  The count is the sum over these parts, and a part met before is looked up.  A
vocabulary with pieces that reach from a word into the next space has its texts counted uncut.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealink.llm.tables import prepare_workers
from arealink.llm.words import tidy

SPACE = "▁"
#: A run of spaces with the word after it.
PART = re.compile(f"{SPACE}+[^{SPACE}]*")
UNKNOWN_PENALTY = 10.0
#: What merge-ranked models give pieces that were set by hand instead of a rank.
UNRANKED = -1e9
#: Parts a worker remembers before it starts afresh.
REMEMBERED = 400_000


class Vocabulary(NamedTuple):
    """Pieces with log-probabilities; an unknown character becomes its UTF-8 bytes if ``bytes``."""

    pieces: tuple[tuple[str, float], ...]
    bytes: bool


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model file.

    A unigram model has log-probabilities.  A merge-ranked model has only ranks, and none for pieces
    set by hand; the piece at position r then weighs as Zipf's law has it, log(1 / (r + 2)).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    ranked = all(s in (-r, UNRANKED) for r, s in enumerate(scores))
    pieces = tuple((model.id_to_piece(i), -math.log(r + 2) if ranked else scores[r]) for r, i in enumerate(ids))
    return Vocabulary(pieces, sum(map(model.is_byte, range(model.get_piece_size()))) == 256)


class PieceCounts(dict):
    """Pieces per part of a text, its spaces written as ``SPACE``, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.bytes = vocabulary.bytes
        self.apart = not any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary.pieces)

    def __missing__(self, text: str) -> int:
        count = self.count(text)
        if len(self) >= REMEMBERED:
            self.clear()
        self[text] = count
        return count

    def count(self, text: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.found.iter(text):
            ends[end].append(match)
        best, count = [0.0], [0]
        for end, matches in enumerate(ends):
            top, pieces = -math.inf, 0
            for length, score in matches:  # longest first
                score += best[end + 1 - length]
                if score > top:
                    top, pieces = score, count[end + 1 - length] + 1
            if not matches or matches[-1][0] > 1:
                score = best[end] + self.unknown
                if score > top:
                    top, pieces = score, count[end] + (len(text[end].encode()) if self.bytes else 1)
            best.append(top)
            count.append(pieces)
        return count[-1]

    def of_text(self, text: str) -> int:
        """Pieces of a whole text, which gets a space in front if it has none."""
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        if text[0] != SPACE:
            text = SPACE + text
        return sum(map(self.__getitem__, PART.findall(text))) if self.apart else self.count(text)


_COUNTERS: dict[int, PieceCounts] = {}


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: (id, n_tokens).  Null and empty texts have none.

    Words and line breaks are taken as they are; nothing is normalised.  Rows keep their number.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        counter = _COUNTERS.get(key) or _COUNTERS.setdefault(key, PieceCounts(shared.value))
        for batch in batches:
            tokens = [counter.of_text(t.as_py() or "") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(tokens, pa.int64())], names=[id_col, "n_tokens"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(tidy(count), f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long")
