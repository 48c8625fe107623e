"""Filter interactions against filters applied one after another to every document."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from arealink.llm.filter_audit import filter_audit

SCHEMA = "doc_id long, text string, lang string, part int, id string, good double"
LABELS = "doc_id long, quality int, toxic int"


def failing(docs):
    """The ids that fail each filter."""
    first = {}
    for i, t, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(t or "", i)
    out = {f: set() for f in "ABCDE"}
    for i, t, _ in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                  "D": bool(re.search("[#$%&*|]", t)), "E": first[t] != i}
        for f, fails in checks.items():
            if fails:
                out[f].add(i)
    return out


def applied_in_turn(docs, labels):
    fails = failing(docs)
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    out = {}
    for part in {p or "" for _, _, p in docs}:
        ids = {i for i, _, p in docs if (p or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = left & fails[f]
                left -= gone
                total[f] += len(gone)
                alone = ids & fails[f] - set().union(*(fails[g] for g in "ABCDE" if g != f))
                out[part, "".join(order), step] = [len(left), len(gone), len(ids & fails[f]) - len(gone), len(alone), len(gone & good), len(gone & toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_matches_filters_applied_in_turn(spark):
    rng = random.Random(11)
    pool = [f"w{i}" for i in range(400)] + ["É", "日本 x", "CAPS", "50%"]
    docs = [(1, None, "en"), (2, "", None), (3, " \t", "fr"), (4, "", "en"), (5, "a\x0bb", ""), (6, "A" * 5_000, "de")]
    for i in range(10, 260):
        words = rng.choices(pool[:400] if i % 3 else pool, k=rng.choice([20, 199, 200, 201, 450]))
        words = words[:40] * (len(words) // 40 + 1) if i % 5 == 0 else words
        docs.append((i, rng.choice(docs)[1] if i % 4 == 0 else rng.choice([" ", "\n", "  "]).join(words), rng.choice(["en", "en", "fr", None])))
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)]
    table = spark.createDataFrame([(*d, 7, "x", 0.5) for d in docs], SCHEMA).repartition(5)
    got = filter_audit(table, spark.createDataFrame(labels, LABELS)).collect()
    want = applied_in_turn(docs, labels)
    assert len(got) == len(want)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want
    assert all(any(w[i] for w in want.values()) for i in range(7))


def test_repeated_rows_null_ids_and_own_filters(spark):
    docs = spark.createDataFrame([(1, "ab", "en"), (1, "ab", "en"), (2, "ab", "en"), (None, "ab", "en"), (3, "c", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 1), (None, 1, 1), (99, 1, 1)], LABELS)
    got = filter_audit(docs, labels, {"short": F.length("text") < 2}, copies="copy").collect()
    assert {(r.filter_order, r.step): (r.kept, r.removed, r.good_lost, r.toxic_lost) for r in got} == {
        ("shortcopy", 1): (2, 1, 0, 0), ("shortcopy", 2): (1, 1, 1, 1), ("copyshort", 1): (2, 1, 1, 1), ("copyshort", 2): (1, 1, 0, 0)}


def test_empty_table(spark):
    assert filter_audit(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).collect() == []
