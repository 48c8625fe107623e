"""Ranked search against a plain scan of every document for every item."""

import math
import random
import re

import pytest

from arealink.llm import lexical_search
from arealink.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k=10):
    found = lambda t: [w.translate(LOWER) for w in TERM.findall(t or "")]
    held = [(i, found(t)) for i, t in docs]
    n_docs, length = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item, text in items:
        scores = []
        for i, words in held:
            m = 25 + 75 * len(words) * n_docs // max(length, 1)
            score = 0
            for t in found(text):
                df = sum(t in w for _, w in held)
                tf = words.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["a", "ab", "b", "Ébc", "ébc", "x1", "É", "naïve", "日本", "zz", *(f"w{i}" for i in range(40))]
    mark = [" ", "\n", "-", "_", "\x7f", ", ", " ", "'"]
    docs = [(i, "".join(rng.choice(words) + rng.choice(mark) for _ in range(rng.randint(0, 40)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, " -- "), (103, "a"), (104, "A"), (105, "w1 " * 20_000 + "zz"), (103, "a"), (None, "a ab b")]
    items = [(1, "A b, AB ab"), (2, "zz"), (3, "nothing-like it"), (4, None), (5, "w1 w2 w3 w1 日本 É"), (6, "ébc naïve zz")]
    return docs, items


@pytest.mark.parametrize("block", [lexical_search.BLOCK_BYTES, 20])
def test_ranks_match_a_plain_scan(spark, texts, monkeypatch, block):
    """In one automaton and in several."""
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    docs, items = texts
    table = spark.createDataFrame([(i, t, 1, 2.0) for i, t in docs], "doc_id long, text string, item_id int, score double").repartition(3)
    asked = spark.createDataFrame([*items, items[0], (None, "a")], "item_id int, text string")
    assert sorted(map(tuple, search(table, asked).collect())) == plain_search(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = docs.select(docs.doc_id.alias("item_id"), "text")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []


def test_text_ids(spark):
    docs = spark.createDataFrame([("b", "cat"), ("a", "cat"), ("c", "dog"), ("d", "dog"), ("e", "cow")], "doc_id string, text string")
    items = spark.createDataFrame([("q", "cat")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in search(docs, items).orderBy("rank").collect()] == [(1, "a"), (2, "b")]
