"""Judge URLs by host and path rules, and by the character statistics of the URLs that rules judged.

Two variable-order Markov models, one of the URLs that rules allow and one of those they block, give
every character a probability after up to ``ORDER`` characters before it; contexts fall back on
shorter ones as far as they are rare (Witten-Bell smoothing).  A URL's score is its log-likelihood
difference per character.  A fifth of the judged URLs is held out of the counts and sets the score at
which a URL is allowed.

The models are tables with a row per context, which grow with the URLs.  URLs share most of their
short windows, so each distinct window is scored once, by a join with its contexts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealink.llm.tables import SLOTS
from arealink.session import written

#: Characters that a context may have.
ORDER = 5
#: Scores are clipped to this range and counted in steps of 1/100 to set the threshold.
CLIP = 10
#: Stands before a URL's first character.
_START = "\0" * ORDER
#: What a character that no model has seen counts for: one of so many.
_CHARACTERS = 256.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none fits.

    A rule is (``host/path``, verdict).  It fits its host and all subdomains where the URL's path
    starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def url_text(url: Column) -> Column:
    """All that follows ``://``, the host in lower case; what the models read."""
    return F.concat(url_host(url), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit("")))


def _windows(urls: DataFrame) -> DataFrame:
    """Every character of ``text`` with those before it, ``ORDER`` + 1 in all: other columns and ``window``."""
    letters = F.regexp_extract_all(F.concat(F.lit(_START), "text"), F.lit("(?s)."), F.lit(0))
    others = [c for c in urls.columns if c != "text"]
    return (urls.where("text <> ''").select(*others, letters.alias("letters"))
            .select(*others, F.explode(F.transform(F.sequence(F.lit(1), F.size("letters") - ORDER), lambda i: F.slice("letters", i, ORDER + 1))).alias("letters"))
            .select(*others, F.array_join("letters", "").alias("window")))


def _contexts(window: Column) -> Column:
    """(context, letter) of a window, from no context to the longest."""
    return F.array(*(F.struct(F.substr(window, F.lit(ORDER + 1 - n), F.lit(n)).alias("context"), F.substr(window, F.lit(ORDER + 1), F.lit(1)).alias("letter"))
                     for n in range(ORDER + 1)))


def context_counts(judged: DataFrame) -> DataFrame:
    """How often letters follow each context in allowed and in blocked URLs: (context, n, next).

    ``judged`` has text and good.  ``next`` maps a letter to its two counts.
    """
    good = F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    letters = (_windows(judged).groupBy("window").agg(*good).select("good", "bad", F.inline(_contexts(F.col("window"))))
               .groupBy("context", "letter").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    return letters.groupBy("context").agg(F.sum(F.col("good") + F.col("bad")).alias("n"),
                                          F.map_from_entries(F.collect_list(F.struct("letter", F.struct("good", "bad")))).alias("next"))


def _join_frequent(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join with a written table that has a row per key and its frequency ``n``.

    Fewer than ``SLOTS`` keys make up more than that part of all occurrences.  They are broadcast, so that
    their many rows stay where they are.
    """
    limit = (table.agg(F.sum("n")).first()[0] or 0) / SLOTS
    frequent = F.broadcast(table.where(F.col("n") > limit).drop("n"))
    rest = rows.join(frequent.select(key), key, "left_anti").join(table.where(F.col("n") <= limit).drop("n"), key)
    return rows.join(frequent, key).unionByName(rest)


def _window_scores(windows: DataFrame, model: DataFrame) -> DataFrame:
    """Log-likelihood difference of every distinct window's last character: (window, n, score)."""
    looked_up = windows.select("window", "n", F.inline(_contexts(F.col("window"))))
    found = _join_frequent(looked_up, model, "context")
    of = lambda side: F.struct(F.coalesce(F.try_element_at("next", F.col("letter"))[side], F.lit(0)).alias("n"),
                               F.aggregate(F.map_values("next"), F.lit(0).cast("long"), lambda total, c: total + c[side]).alias("total"),
                               F.size(F.filter(F.map_values("next"), lambda c: c[side] > 0)).alias("kinds"))
    steps = found.groupBy("window", "n").agg(F.sort_array(F.collect_list(F.struct(F.length("context").alias("order"), of("good").alias("good"), of("bad").alias("bad")))).alias("steps"))

    def likely(side: str) -> Column:
        smoothed = lambda p, s: F.when(s[side]["total"] > 0, (s[side]["n"] + s[side]["kinds"] * p) / (s[side]["total"] + s[side]["kinds"])).otherwise(p)
        return F.aggregate("steps", F.lit(1 / _CHARACTERS), smoothed)

    return steps.select("window", "n", (F.log(likely("good")) - F.log(likely("bad"))).alias("score"))


def threshold(held_out: DataFrame) -> float:
    """The score that tells allowed from blocked URLs best, both kinds weighing the same.

    ``held_out`` has score and good.  Of equally good scores the middle one is taken.  With one kind
    missing nothing can be told, and every URL passes.
    """
    step = F.round(F.greatest(F.lit(-CLIP), F.least(F.lit(CLIP), F.col("score"))) * 100).cast("int")
    counts = np.zeros((2, 2 * CLIP * 100 + 2))
    for r in held_out.groupBy(step.alias("step"), "good").count().collect():
        counts[int(r["good"]), r["step"] + CLIP * 100] = r["count"]
    if not counts.sum(axis=1).all():
        return -np.inf
    counts /= counts.sum(axis=1, keepdims=True)
    # Right at step i: blocked URLs below it, allowed ones from it on.
    right = np.concatenate([[0], np.cumsum(counts[0])[:-1]]) + 1 - np.concatenate([[0], np.cumsum(counts[1])[:-1]])
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((best[0] + best[-1]) / 200 - CLIP)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every URL: (id, host, path, rule, verdict, score).

    The longest fitting rule decides; where none fits, a score at or above the threshold allows.  Scores
    look at the whole URL after ``://``, with its query.  A null URL, or one without ``://``, has an empty
    host and path, which no rule fits; its score is 0.  If no rule judged any URL, every score is 0.
    """
    url = F.col(url_col)
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    urls = (pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), url_text(url).alias("text"))
            .select("id", "host", "path", "text", rule.alias("rule"), verdict.alias("ruled"), F.unhex(F.md5(F.col("text"))).alias("key")))

    texts = written(urls.groupBy("key").agg(F.first("text").alias("text"), F.first("ruled").alias("ruled"), F.count(F.lit(1)).alias("n")), "urls")
    held = F.pmod(F.xxhash64("key"), F.lit(5)) == 0
    judged = texts.where("ruled is not null").select("text", (F.col("ruled") == "allow").alias("good"), held.alias("held"))
    model = written(context_counts(judged.where("not held").drop("held")), "url_contexts")
    letters = _windows(texts.select("key", "text"))
    windows = written(letters.groupBy("window").agg(F.count(F.lit(1)).alias("n")), "url_windows")
    scores = written(_window_scores(windows, model), "window_scores")
    scored = _join_frequent(letters, scores, "window").groupBy("key").agg(F.avg("score").alias("score"))
    scored = written(texts.select("key", "n", "ruled", held.alias("held")).join(scored, "key", "left").na.fill(0.0, ["score"]), "url_scores")

    limit = threshold(scored.where("held and ruled is not null").select("score", (F.col("ruled") == "allow").alias("good")))
    by_score = F.when(F.col("score") >= limit, F.lit("allow")).otherwise(F.lit("block"))
    rows = _join_frequent(urls.drop("text"), scored.select("key", "n", "score"), "key")
    return rows.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", by_score).alias("verdict"), "score")
