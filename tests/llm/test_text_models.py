"""Language ID, URL filter, token counts and chat format on rows made up here."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arealink.llm.chat_format import format_conversations, format_turns, parse, read_back
from arealink.llm.language_id import identify_language, labelled_sample
from arealink.llm.token_counts import PieceCounts, Vocabulary, count_tokens, load_vocabulary
from arealink.llm.url_filter import ORDER, context_counts, filter_urls, url_text

RULES = (("good.org/", "allow"), ("bad.org/", "block"), ("bad.org/fine/", "allow"))


def test_language_on_held_out_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    samples = labelled_sample(docs.where("doc_id % 2 = 0"))
    got = identify_language(docs.where("doc_id % 2 = 1"), samples)
    assert got.where("lang_pred = lang").count() >= 0.98 * got.count()
    assert got.where("score < 0 or score > 1").isEmpty()


def test_a_tiny_sample_takes_no_other_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    samples = labelled_sample(docs.where("doc_id % 2 = 0")) | {"xa": ["a"], "xx": ["ok"]}
    got = identify_language(docs.where("doc_id % 2 = 1"), samples)
    assert got.where("lang_pred = lang").count() >= 0.98 * got.count()


def test_language_of_odd_texts(spark):
    rows = [(None, 1), ("", 2), ("12 + 3!", 3), ("der", 4), ("и" * 9, 5), ("der die das " * 20_000, 6)]
    docs = spark.createDataFrame(rows, "text string, score int")
    samples = {"de": ["der die das und nicht"], "en": ["the of and that not"]}
    named = identify_language(docs, samples)
    assert [r.score for r in named.collect()] == [1, 2, 3, 4, 5, 6] and "_score" in named.columns
    got = [r.lang_pred for r in named.collect()]
    assert got[:4] == ["und", "und", "und", "de"] and got[4] in samples and got[5] == "de"
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}


def test_url_rules_and_model(spark):
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(8))
    urls = [f"http://www.good.org/{word('abcd')}" for _ in range(200)] + [f"http://BAD.org/{word('wxyz')}?a" for _ in range(200)]
    urls += ["https://a.bad.org/fine/x#y", "http://xbad.org/dcba", "http://new.net/zyxwzyxw", "http://new.net/abcdabcd", None, "no scheme", "http://good.org"]
    got = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).orderBy("page_id").collect()
    assert {(r.rule, r.verdict) for r in got[:400]} == {("good.org/", "allow"), ("bad.org/", "block")}
    assert tuple(got[400][1:5]) == ("a.bad.org", "/fine/x", "bad.org/fine/", "allow")
    assert [r.rule for r in got[401:]] == [None] * 6
    assert [r.verdict for r in got[402:404]] == ["block", "allow"]
    assert [(r.host, r.path) for r in got[404:]] == [("", ""), ("", ""), ("good.org", "")]


def test_url_scores_match_plain_models(spark):
    """Against models counted in Python on made-up URLs; numbers and queries count, and contexts grow with the URLs."""
    rng = random.Random(4)
    urls = [f"http://{rng.choice(['good', 'bad', 'new'])}.org/{rng.choice(['a', 'é', 'x/y'])}{rng.randrange(900)}?id={rng.randrange(50)}" for _ in range(300)]
    urls += urls[:5] + ["http://new.org/p1?x=casino", "http://new.org/p7?id=3", "http://new.org/" + "ab" * 2_000, None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.score for r in filter_urls(pages, RULES).collect()}
    text = lambda u: u.split("://")[1]
    digest = spark.createDataFrame([(text(u),) for u in set(filter(None, urls))], "t string").select("t", F.xxhash64(F.unhex(F.md5("t"))).alias("h"))
    held = {r.t for r in digest.collect() if r.h % 5 == 0}
    counts = {"good": Counter(), "bad": Counter()}
    for u in set(filter(None, urls)):
        side = text(u).split(".")[0]
        if side in counts and text(u) not in held:
            padded = "\0" * ORDER + text(u)
            counts[side].update((padded[i - n:i], padded[i]) for i in range(ORDER, len(padded)) for n in range(ORDER + 1))
    seen = {side: {} for side in counts}
    for side, pairs in counts.items():
        for (context, letter), n in pairs.items():
            seen[side].setdefault(context, {})[letter] = n

    def likely(side, padded, i):
        p = 1 / 256
        for n in range(ORDER + 1):
            after = seen[side].get(padded[i - n:i])
            if after:
                p = (after.get(padded[i], 0) + len(after) * p) / (sum(after.values()) + len(after))
        return math.log(p)

    for i, u in enumerate(urls):
        padded = "\0" * ORDER + (text(u) if u else "")
        want = [likely("good", padded, k) - likely("bad", padded, k) for k in range(ORDER, len(padded))]
        assert got[i] == pytest.approx(sum(want) / max(len(want), 1), abs=1e-9)
    assert got[305] != got[306]
    judged = pages.where("url is not null").select(url_text(F.col("url")).alias("text"), F.lit(True).alias("good"))
    assert context_counts(judged.limit(60)).count() * 2 < context_counts(judged).count()


def test_url_filter_without_judged_urls(spark):
    got = filter_urls(spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string"), RULES).collect()
    assert [r.verdict for r in got] == ["allow"]
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []


def unigram(vocabulary):
    """The same vocabulary in a library that makes the tokens."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    pieces = [("<unk>", 0.0), *vocabulary.pieces] + [(f"<0x{b:02X}>", -1000.0) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False),
        pre_tokenizers.Split(Regex("▁+[^▁]*"), "isolated")])
    return tokenizer


def test_counts_equal_a_tokenizer(spark, sf0001):
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(150).collect()]
    texts += ["", " ", "  two  spaces ", "def f(x):\n        return x", "a" + " " * 37 + "b   ", "line\nbreak", "数 und 字", "x" * 5000]
    want = [len(unigram_ids.ids) for unigram_ids in unigram(vocabulary).encode_batch(texts)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()}
    assert got == {**dict(enumerate(want)), -1: 0}


def test_frequent_words_are_one_piece():
    pieces = PieceCounts(load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert [pieces.of_text(w) for w in ("government", "the", "because", "people")] == [1, 1, 1, 1]


def test_runs_of_spaces_are_pieces():
    pieces = PieceCounts(Vocabulary((("▁", -1.0), ("▁▁▁▁", -1.0), ("a", -1.0), ("▁a", -1.0)), False))
    assert [pieces.of_text(t) for t in ("", " ", "a", "a    ", "a     a")] == [0, 1, 1, 2, 3]
    reaching = PieceCounts(Vocabulary((("▁", -1.0), ("a", -1.0), ("▁a▁a", -1.0)), False))
    assert reaching.of_text("a a") == 1


def test_ties_go_to_the_longest_last_piece():
    # a|bb and ab|b are equally good, and one of them is found first.
    pieces = PieceCounts(Vocabulary((("▁", 0.0), ("a", -1.0), ("bb", -1.0), ("ab", -1.0), ("b", -1.0), ("b▁", -9.0)), False))
    assert pieces.of_text("abb") == 3
    assert pieces.of_text("é") == 2


def test_conversations_read_back():
    # Made up: texts full of control strings, some of them escaped already.
    bits = ["[INST]", "[\\INST]", "[\\\\INST]", "</s>", "<s>", "<<SYS>>", "<", "[", "\\", "ok", "[ROLE]", "[/ROLE]", "[END]", "\n", ""]
    rng = random.Random(9)
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", "", "to[/ROLE]ol"]), "".join(rng.choices(bits, k=rng.randrange(6)))) for _ in range(4)]
        assert [t[:2] for t in parse(format_turns(turns))] == turns
    assert format_turns([("user", "plain [text]")]) == "[INST]plain [text][/INST]"


def test_loss_mask_and_order(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok é"), (1, 0, "user", None), (1, 2, None, "x"), (2, 0, "assistant", "b"), (2, 0, "assistant", "b"), (3, None, "system", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("assistant", "</s>[INST] ok é"), ("", "x")]
    assert (got[1].loss_text, got[2].loss_text, got[3].loss_text) == ("</s>[INST] ok é", "bb", "")
    assert format_conversations(turns.limit(0)).collect() == []
