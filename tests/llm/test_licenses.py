"""License notices against a plain search on texts made up here."""

import random
import re

import pytest

from arealink.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, id string, words int, label string"


def scanned(spark, texts):
    return {r[0]: r for r in scan_licenses(spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA).repartition(3)).collect()}


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    pool = ["mit", "MIT", "license", "License", "apache", "general", "public", "GENERAL", "é", "x1"]
    texts = [(i, "".join(rng.choice(pool) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randint(0, 60)))) for i in range(150)]
    texts += [(200, None), (201, ""), (202, "--"), (203, "mit"), (204, "MIT License " * 3_000), (205, "permit license mit licenses"), (206, "K mitİ license")]
    got = scanned(spark, texts)
    assert len(got) == len(texts)
    for i, text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        places = [(k, label) for phrase, label in PHRASES for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        begins = [k for k, _ in places]
        assert tuple(got[i][1:6]) == (len(words), len(places), min(begins, default=None), max(begins, default=None),
                                      ",".join(sorted({label for _, label in places}))), text
        assert set(got[i].base_labels.split(",")) - {""} <= set(got[i].labels.split(","))


@pytest.mark.parametrize("label, notice", [n for n in NOTICES if len(n[1].split()) > 15])
def test_edited_notices_are_found(spark, label, notice):
    words = notice.split()
    edited = words[:6] + ["really"] + words[6:12] + words[13:]
    third = " ".join(words[:len(words) // 3])
    got = scanned(spark, [(1, "intro text " + " ".join(edited) + " and more"), (2, notice.upper()), (3, third), (4, " ".join(sorted(words)))])
    assert label in got[1].labels.split(",") and label in got[2].labels.split(",")
    assert 0.8 < got[1].score <= 1 and got[2].score == 1
    assert got[3].labels == got[4].labels == ""


def test_repeated_rows_and_ids(spark):
    docs = spark.createDataFrame([(1, "mit license"), (1, "mit license"), (1, "x"), (None, "apache license"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_base, r.labels) for r in scan_licenses(docs).collect())
    assert got == [(0, 0, 0, ""), (0, 2, 1, "apache"), (1, 1, 0, ""), (1, 2, 1, "mit"), (1, 2, 1, "mit")]


def test_empty_table(spark):
    assert scanned(spark, []) == {}
