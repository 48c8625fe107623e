"""Repeated passages, exact copies and near-duplicates against plain Python on rows made up here."""

import hashlib
import random
import re

import pytest

from arealink.llm import near_duplicates as near
from arealink.llm.exact_duplicates import exact_duplicates
from arealink.llm.near_duplicates import near_duplicates
from arealink.llm.repeats import remove_repeats, repeated_stretches

SCHEMA = "doc_id long, text string, source string, start int, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, schema=SCHEMA):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 0, "x") for i, t in texts], schema).repartition(3)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = text(40), text(150).split(" ")
    out = [(100, None), (101, ""), (102, " \t\n "), (103, "one"), (104, "ONE"), (105, "two\x0bthree"), (106, text(12)), (107, text(13))]
    out += [(i, text(rng.randint(5, 60)) + "\n" + shared + " tail " + text(20)) for i in range(1, 20)]
    for i in range(20, 60):
        edited = list(base)
        for _ in range(i % 6):
            edited[rng.randrange(150)] = f"own{i}"
        out.append((i, (" " if i % 2 else "  ").join(edited)))
    out += [(200, out[9][1]), (201, out[9][1].upper()), (202, shared), (203, text(30_000)), (204, (shared + " ") * 3)]
    return out


def test_repeats_match_a_plain_search(spark, corpus):
    first, want = {}, {}
    for i, t in sorted(corpus):
        words = WORD.findall(t or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) != i:
                gone.update(range(k, k + 13))
        want[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    got = {r[0]: tuple(r[1:]) for r in remove_repeats(table(spark, corpus)).collect()}
    assert got == want
    assert sum(w[2] for w in want.values()) > 1000


def test_stretches_name_their_source(spark, corpus):
    words = {i: WORD.findall(t or "") for i, t in corpus}
    found = repeated_stretches(table(spark, corpus)).collect()
    assert found
    for r in found:
        n = r.windows + 12
        assert r.source < r.doc
        assert words[r.doc][r.start:r.start + n] == words[r.source][r.source_start:r.source_start + n]


def test_repeats_keep_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(20)))
    got = remove_repeats(table(spark, [(None, text), (1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in got) == [(False, 1, 0), (False, 1, 0), (False, 2, 20), (True, 0, 0)]


def test_exact_copies(spark, corpus):
    rows = [*corpus, (300, "a b"), (301, "ab "), (302, "a  b"), (303, "AB")]
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    want = {}
    for i in plain:
        group = [(-len(t or ""), j) for j, t in rows if plain[j] == plain[i]]
        want[i] = (min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(plain[i].encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(table(spark, rows)).collect()} == want
    assert want[300][0] == 302


@pytest.mark.parametrize("members, shingles", [(near.BLOCK_MEMBERS, near.BLOCK_SHINGLES), (7, 600)])
def test_near_duplicates_match_all_pairs(spark, corpus, monkeypatch, members, shingles):
    """Whether a bucket is compared as a whole or in blocks."""
    monkeypatch.setattr(near, "BLOCK_MEMBERS", members)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", shingles)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in corpus:
        words = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along all links
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group) and _ > 4:
            break
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(table(spark, corpus), percent=85).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert sum(group[i] != i for i in group) > 10


@pytest.mark.parametrize("operator", [remove_repeats, exact_duplicates, near_duplicates])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).collect() == []
