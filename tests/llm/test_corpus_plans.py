"""Source mix, shards and benchmark leaks on rows made up here."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arealink.llm.decontamination import NAME, benchmark_leaks, plain_words, remove_leaks, template
from arealink.llm.mixing import capped_targets, mix_sources, mixing_plan, word_count
from arealink.llm.sharding import shard_rows
from corpus_pipeline import known_language, run

DOCS = "doc_id long, text string, source string, size int, shard string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, "x") for i, t, s in rows], DOCS).repartition(3)


def test_targets_are_shared_again_above_the_cap():
    assert capped_targets([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    assert capped_targets([10, 0], [1, 1], 1000, 2) == [20, 0]
    assert capped_targets([], [], 0, 2) == []


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * i % 50), "ab"[i % 2] if i % 10 else None) for i in range(400)] + [(900, None, "c"), (901, " ", "c")]
    docs = documents(spark, rows)
    plan = mixing_plan(docs, word_count(F.col("text"))).collect()
    sizes = Counter()
    for i, t, s in rows:
        sizes[s] += len((t or "").split())
    targets = dict(zip(["a", "b", "c", None], capped_targets([sizes[s] for s in ["a", "b", "c", None]], [3, 1, 2, 3], 1.5 * sum(sizes.values()), 2), strict=True))
    taken = Counter()
    for r in plan:
        taken[r.source] += r["size"] * r.copies
        assert r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 2
    assert all(abs(taken[s] - targets[s]) <= 50 for s in targets)  # the longest has 50 words
    mixed = mix_sources(docs, word_count(F.col("text")))
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {r.id: r.copies for r in plan if r.copies}
    assert mix_sources(docs.limit(0), word_count(F.col("text"))).collect() == []


def test_extra_copies_have_the_right_probability(spark):
    """Made-up documents of very different size, drawn with many seeds."""
    docs = documents(spark, [(1, "w " * 100, "a"), (2, "w " * 10, "a"), (3, "w", "a"), (4, "w " * 333, "b")]).coalesce(1)
    runs = [mixing_plan(docs, word_count(F.col("text")), weights=(1, 2), share=0.5, seed=seed).where("source = 'a'").collect() for seed in range(40)]
    part = runs[0][0]["target"] / 111
    assert 0.5 < part < 0.8
    for i in (1, 2, 3):
        assert abs(sum(r.copies for run in runs for r in run if r.id == i) / 40 - part) < 0.25


def test_the_pipeline_leaves_other_columns_alone(spark, scratch):
    """Columns named like the operators' own, and a map, which has no hash."""
    text = lambda i: " ".join(f"{w}{chr(97 + i % 26)}{chr(97 + i // 26)}" for w in ["alpha", "beta", "gamma", "delta", "eta", "theta", "kappa"] * 2)
    rows = [(i, text(i), "en", f"s{i % 2}", 0.5 + i, f"mine{i}", 100 + i, 7, {"k": i}) for i in range(40)] + [(90, None, None, None, 1.0, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, score double, lang_pred string, shard int, slot int, extra map<string,int>"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, text(3)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = run(spark, scratch)
    assert got.columns == [*(c.split()[0] for c in schema.split(", ")), "_shard", "_slot"]
    kept = {r.doc_id: tuple(r)[:9] for r in got.collect()}
    assert set(kept) <= set(range(40)) - {3} and len(kept) > 30
    assert all(kept[i] == rows[i] for i in kept)


def test_shards_match_the_mixture(spark):
    rows = [(i, str(i), "big" if i % 3 else f"s{i % 5}") for i in range(500)] + [(7, "7", None)] * 12
    got = shard_rows(documents(spark, rows).drop("shard"), shards=7).collect()
    assert sorted((r.doc_id, r.text, r.source) for r in got if r.source) == sorted(rows[:500])
    assert len(got) == 512
    slots = {k: sorted(r.slot for r in got if r.shard == k) for k in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(r.source for r in got).items():
        held = Counter(r.shard for r in got if r.source == source)
        assert all(abs(held[k] - n / 7) < 2 + 7 * n / 512 for k in range(7))  # seven sources
    assert shard_rows(documents(spark, []).drop("shard")).collect() == []


QUESTION = "A farmer named Anna sells 12 apples and 30 pears for 5 km of travel, then asks Anna how many apples remain at home."


def test_leaks_with_other_numbers_and_names(spark):
    pad = "words that stand before the question without any meaning at all . "
    rows = [(1, pad + QUESTION + " " + pad), (2, ""),
            (3, pad + QUESTION.replace("Anna", "Oskar").replace("12", "1,700").replace("km", "miles")),
            (4, pad + QUESTION.replace("Anna", "Oskar", 1)), (5, pad * 3), (6, None), (None, QUESTION)]
    docs = documents(spark, [(i, t, "s") for i, t in rows])
    items = spark.createDataFrame([(70, QUESTION), (71, None), (72, "too short"), (70, QUESTION)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(1, 70), (3, 70), (4, 70)}  # in 4 only one of two equal names was changed
    assert sorted((r.doc_id or 0) for r in remove_leaks(docs, items).collect()) == [0, 2, 5, 6]
    assert benchmark_leaks(docs.limit(0), items).collect() == []
    assert benchmark_leaks(docs, items.limit(0)).collect() == []


def test_slots_decide_only_where_words_are_few(spark):
    item = "a baker mixes 2 cups of flour with 2 cups of water and then bakes the dough until it is brown"
    rows = [(1, item.replace("2", "3", 1).replace("2", "5")), (2, "so a baker mixes 2 cups of flour with 2 cups of water and 9 more"),
            (3, "so 3 9 3 ran 1 far 2 4 and 5 up 8 on"), (4, "so 3 9 4 ran 1 far 2 2 and 5 up 8 on")]  # mostly numbers
    items = spark.createDataFrame([(1, item), (2, "2 4 2 ran 5 far 7 8 and 6 up 1 on")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents(spark, [(i, t, "s") for i, t in rows]), items).collect()}
    assert found == {(1, 1), (2, 1), (3, 2)}


def test_short_leaks_at_every_position(spark):
    items = [(1, "What is the capital of France"), (2, "Who wrote the book"), (3, "Name one river that runs through the old town"), (4, "12")]
    rows = [(10 * k + i, "well " * k + text + " they asked 12 times") for k in range(7) for i, text in items[:3]]
    found = benchmark_leaks(documents(spark, [(i, t, "s") for i, t in rows]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i % 10) for i, _ in rows}


def test_few_words_count_only_alone_and_numbers_as_written(spark):
    items = [(1, "rivers"), (2, "48 + 26 = 74 and 12 * 3 = 36"), (3, "About 42"), (4, "and so on 3 4 5 6")]
    rows = [(1, "The rivers run. Many rivers do"), (2, "They asked. Rivers! Nobody knew"), (3, "well well 48 + 26 = 74 and 12 * 3 = 36 well"),
            (4, "well well 48 + 27 = 75 and 12 * 4 = 48 well"), (5, "Answer\nabout 42\nnext"), (6, "about 43. It was about 42 km"), (7, "x and so on 3 4 5 6"), (8, "3 4 5 7 and so 5 4 3 6")]
    found = benchmark_leaks(documents(spark, [(i, t, "s") for i, t in rows]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (3, 2), (5, 3), (7, 4)}


def test_leaks_match_a_search_at_every_place(spark):
    """Against all alignments of every made-up document with every item."""
    rng = random.Random(8)
    words = ["tree", "stone", "river", "warm", "cold", "runs", "by", "and", "the", "Anna", "Oskar", "12", "7", "3.5", "km"]
    sentence = lambda n: "so " + " ".join(rng.choice(words) for _ in range(n))
    items = [(i, sentence(rng.randint(3, 25))) for i in range(25)]
    rows = []
    for i in range(120):
        inner = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 1, 2, 4])):
            inner[rng.randrange(len(inner))] = rng.choice(words)
        rows.append((i, " ".join([sentence(rng.randint(0, 15)), *inner[rng.choice([0, 0, 3]):], sentence(rng.randint(1, 15))])))
    cut = lambda pairs: {r[0]: (r[1], r[2]) for r in spark.createDataFrame(pairs, "i long, t string").select("i", template(F.col("t")), plain_words(F.col("t"))).collect()}
    docs, plain_items, inside = cut(rows), cut(items), cut([(i, "a " + t) for i, t in items])
    slot = lambda w: w >= NAME

    def holds(part):
        same = [p for p in part if p[0] == p[1]]
        firm = [p for p in same if not slot(p[1]) or p[2] == p[3]]
        pairs = {p[2:] for p in same if slot(p[1])}
        return 2 * len(firm) >= len(same) or len(pairs) == len({v for v, _ in pairs}) == len({w for _, w in pairs})

    def windows(y, w):
        """(begin, end, as written) of the windows by which an item is found."""
        n = min(6, len(y))
        for k in range(len(y) - n + 1):
            slots = [j for j in range(k, k + n) if slot(y[j])]
            yield (slots[0], min(slots[0] + 6, len(y)), True) if 2 * len(slots) > n else (k, k + n, False)

    want = set()
    for d, (x, v) in docs.items():
        for i, (first, w) in plain_items.items():
            for y in (first, inside[i][0][1:]):
                for shift in range(-len(y), len(x)):
                    at = lambda words, a, b: words[shift + a:shift + b] if shift + a >= 0 else None
                    if not any(at(v, a, b) == w[a:b] and slot(x[shift + a]) if written else at(x, a, b) == y[a:b] for a, b, written in windows(y, w)):
                        continue
                    part = [(x[shift + k], y[k], v[shift + k], w[k]) for k in range(len(y)) if 0 <= shift + k < len(x)]
                    run, same = min(len(y), 11), sum(p[0] == p[1] for p in part)
                    stretches = [part[k:k + run] for k in range(len(part) - run + 1)]
                    if (same >= len(y) // 2 + 1 and holds(part)) or any(all(p[0] == p[1] for p in s) and holds(s) for s in stretches):
                        want.add((d, i))
    found = benchmark_leaks(documents(spark, [(i, t, "s") for i, t in rows]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and 60 < len(want) < 2000


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "и", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 4]
    assert known_language(spark, docs, "").columns == docs.columns
