"""Find license notices in documents, word for word or edited.

Every run of ``GRAM`` words in a document and in the license notices is hashed; a notice that is
shorter is one run.  The two meet in a join.  A match at word p of a document and word q of a notice
votes for the diagonal p - q: a notice that stands unchanged puts all votes on one diagonal, an
inserted or missing word moves the rest to a neighbouring one.  Neighbouring diagonals of a long
notice are merged, and what they cover is compared with the document's own words.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealink.llm.tables import rows_of
from arealink.session import written

#: Words in a hashed run.
GRAM = 3

#: Short phrases that name a license, and the label of each.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Notices by which authors put a text under a license.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "licensed under a Creative Commons Attribution"),
    ("cc-by", "licensed under CC BY"),
    ("cc0", "Creative Commons Zero"),
    ("reserved", "All rights reserved"),
)


def license_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, A-Z as a-z; null gives none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def templates(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """The texts to look for: (template, label, phrase, words).  A phrase counts only as it stands."""
    rows = [(label, True, text) for text, label in phrases] + [(label, False, text) for label, text in notices]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "template int, label string, phrase boolean, text string")
    return table.select("template", "label", "phrase", license_words(F.col("text")).alias("words")).where("size(words) > 0")


def _runs(words: Column, lengths: list[int]) -> Column:
    """For every word, hashes of the runs of these lengths that start there."""
    return F.transform(words, lambda word, i: F.array(*(F.xxhash64(F.lit(n), word, *(F.get(words, i + k) for k in range(1, n))) for n in lengths)))


def diagonals(docs: DataFrame, wanted: DataFrame, drift: int = 8) -> DataFrame:
    """Places where a template may stand: (id, text_key, template, lines).

    ``lines`` holds the diagonals of one place, each with the first and last template word that voted
    for it.  Diagonals of a notice are one place if each is at most ``drift`` words from the next.
    """
    length = F.least(F.size("words"), F.lit(GRAM))
    grams = (wanted.select("template", "phrase", "words", length.alias("n")).withColumn("hashes", _runs(F.col("words"), list(range(1, GRAM + 1))))
             .select("template", "phrase", "n", F.size("words").alias("size"), F.posexplode("hashes").alias("at", "hashes"))
             .where("at + n <= size").select("template", "phrase", "at", "n", F.element_at("hashes", F.col("n")).alias("hash")))
    lengths = [r["n"] for r in grams.select("n").distinct().orderBy("n").collect()]
    runs = (docs.select("id", F.xxhash64("text").alias("text_key"), license_words(F.col("text")).alias("words"))
            .select("id", "text_key", F.posexplode(_runs(F.col("words"), lengths)).alias("begin", "hashes"))
            .select("id", "text_key", "begin", F.explode("hashes").alias("hash")))
    votes = (runs.join(F.broadcast(grams), "hash").groupBy("id", "text_key", "template", "phrase", (F.col("begin") - F.col("at")).alias("diagonal"))
             .agg(F.min("at").alias("first"), F.max(F.col("at") + F.col("n") - 1).alias("last")))
    by_diagonal = Window.partitionBy("id", "text_key", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(by_diagonal) > drift)
    return (votes.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(by_diagonal))
            .groupBy("id", "text_key", "template", "place").agg(F.collect_list(F.struct("diagonal", "first", "last")).alias("lines")))


def license_spans(docs: DataFrame, wanted: DataFrame, share: float = 0.6, drift: int = 8) -> DataFrame:
    """Verified places of licenses: (id, text_key, label, phrase, begin, end, share).

    ``docs`` has id and text, ``wanted`` is a table like ``templates`` gives.  Words begin to end of the
    document hold this share of the template's words in place.  Phrases must stand whole, notices to
    the given ``share``.  ``text_key`` tells rows apart that share an id.
    """
    places = diagonals(docs, wanted, drift).join(F.broadcast(wanted), "template")
    places = written(places.groupBy("id", "text_key").agg(F.collect_list(F.struct("label", "phrase", "words", "lines")).alias("places")), "license-places")
    known = rows_of(docs.where("id is not null"), places.select("id").distinct(), "id").union(docs.where("id is null"))
    texts = known.withColumn("text_key", F.xxhash64("text")).dropDuplicates(["id", "text_key"]).select("id", "text_key", license_words(F.col("text")).alias("found"))
    same = F.col("texts.id").eqNullSafe(F.col("places.id")) & (F.col("texts.text_key") == F.col("places.text_key"))
    texts = texts.alias("texts").join(places.alias("places"), same).select("texts.id", "texts.text_key", "found", "places")

    def agreeing(place: Column) -> Column:
        """(template word, document word) numbers that hold the same word."""
        line = lambda d: F.transform(F.sequence(d["first"], d["last"]), lambda at: F.struct(at.alias("at"), (at + d["diagonal"]).alias("word")))
        pairs = F.flatten(F.transform(place["lines"], line))
        return F.filter(pairs, lambda p: F.get(place["words"], p["at"]) == F.get(F.col("found"), p["word"]))

    checked = (texts.select("id", "text_key", F.explode(F.transform("places", lambda p: F.struct(
        p["label"].alias("label"), p["phrase"].alias("phrase"), F.size(p["words"]).alias("size"), agreeing(p).alias("pairs")))).alias("p"))
        .select("id", "text_key", "p.label", "p.phrase", F.array_min("p.pairs.word").alias("begin"), F.array_max("p.pairs.word").alias("end"),
                (F.size(F.array_distinct("p.pairs.at")) / F.col("p.size")).alias("share")))
    return checked.where(F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(share))


def scan_licenses(docs: DataFrame, wanted: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """What every document says about its license, one row per document.

    (id, n_words, n_base, first_word, last_word, base_labels, labels, score): the number of places where
    a phrase stands, where the first and the last of them begin (words count from 0), the labels of
    the phrases, those of phrases and notices, and the largest share of any of them that was found.

    Null and empty texts have no words and no labels.  Rows keep their number; those that repeat an id
    are judged by their own text.  Rows without an id are scanned too.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = license_spans(docs, templates(docs.sparkSession) if wanted is None else wanted, **rules)
    begin = F.when(F.col("phrase"), F.col("begin"))
    joined = lambda label: F.concat_ws(",", F.sort_array(F.collect_set(label)))
    found = written(spans.groupBy(F.col("id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.count(begin).alias("n_base"), F.min(begin).alias("first_word"), F.max(begin).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score")), "licenses")
    sizes = docs.select("id", F.xxhash64("text").alias("text_key"), F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    rows = sizes.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    return rows.select(F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                       F.col("first_word").cast("long"), F.col("last_word").cast("long"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                       F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
