"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names (capitalised words inside a sentence) and units after a
number give way to typed placeholders, and case and punctuation go.  Every template window of the
benchmark and of the documents is hashed, and so are windows as written that begin with a placeholder, which
find questions made of little but numbers.  A join of the hashes gives candidates, placed word
against word, and a candidate counts if enough words agree in place.  Where most of these are
placeholders, they must also be filled consistently: equal values in the question stay equal,
different ones stay different.

Items of a few words are parts of ordinary sentences.  They count only where they stand alone, between
the ends of sentences or lines.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealink.llm.tables import SLOTS, rows_of, rows_without, small
from arealink.session import written

# Private-use characters, which texts do not hold.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
UNITS = "mm|cm|m|km|in|ft|yd|mi|miles?|met(?:er|re)s?|g|mg|kg|lbs?|oz|tons?|ml|l|lit(?:er|re)s?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|years?|dollars?|euros?|cents?|pounds?|percent"

#: Items of up to this many words must stand alone.
SHORT = 3

_NUMBER = r"\p{Nd}+(?:[.,]\p{Nd}+)*"
_NAME = r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+(?![\p{L}\p{M}])"
_SLOT = f"[{NAME}-{UNIT}]"
_WORD = rf"[\p{{L}}\p{{M}}]+|{_SLOT}"


def template(text: Column) -> Column:
    """The words of a text as a template; null gives null."""
    text = F.regexp_replace(text, _NAME, NAME)
    text = F.regexp_replace(text, rf"(?<=\p{{Nd}}\s?)(?i:{UNITS})(?![\p{{L}}\p{{M}}])", UNIT)
    text = F.regexp_replace(text, _NUMBER, NUMBER)
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def plain_words(text: Column) -> Column:
    """The words that ``template`` stands for, one for one, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_NUMBER}|{_WORD}"), F.lit(0))


def _windows(words: Column, plain: Column, lengths: list[int], written_lengths: list[int]) -> Column:
    """Hashed windows: (begin, hash).

    Windows of template words begin at every word, those of words as written at every placeholder.
    """
    def each(places: Column, of: Column, n: int, as_written: bool) -> Column:
        return F.transform(places, lambda i: F.struct(i.alias("begin"), _hashed(of, i, F.lit(n), as_written).alias("hash")))

    places = F.sequence(F.lit(0), F.size(words) - 1)
    slots = F.filter(places, lambda i: F.get(words, i) >= NAME)
    windows = [each(places, words, n, False) for n in lengths] + [each(slots, plain, n, True) for n in written_lengths]
    return F.when(F.size(words) > 0, F.concat(*windows))


def _hashed(words: Column, begin: Column, n: Column, as_written: bool = False) -> Column:
    return F.xxhash64(F.lit(as_written), n, F.slice(words, begin + 1, n))


def _marks(items: DataFrame, window: int) -> DataFrame:
    """The windows by which items are found: (form, size, at, n, as_written, hash).

    A window of template words with too few real ones gives way to the words as written from its first
    placeholder on.
    """
    whole = F.least(F.size("words"), F.lit(window))

    def mark(i: Column) -> Column:
        slots = F.transform(F.slice("words", i + 1, whole), lambda w: w >= NAME)
        few = F.size(F.filter(slots, lambda slot: slot)) * 2 > whole
        at = F.when(few, i + F.array_position(slots, True) - 1).otherwise(i).cast("int")
        n = F.when(few, F.least(F.size("words") - at, F.lit(window))).otherwise(whole)
        return F.struct(at.alias("at"), n.alias("n"), few.alias("as_written"),
                        F.when(few, _hashed(F.col("plain"), at, n, True)).otherwise(_hashed(F.col("words"), at, n)).alias("hash"))

    return items.select("form", F.size("words").alias("size"), F.inline(F.transform(F.sequence(F.lit(0), F.size("words") - whole), mark))).distinct()


def _marked(windows: DataFrame, marks: DataFrame) -> DataFrame:
    """Windows joined with the benchmark's by hash; few of the others are moved."""
    if marks.count() <= SLOTS:
        return windows.join(F.broadcast(marks), "hash")
    part = F.pmod("hash", F.lit(16 * SLOTS)).alias("part")
    near = windows.select("*", part).join(F.broadcast(marks.select(part).distinct()), "part", "left_semi").drop("part")
    return near.join(marks, "hash")


def _agreement(doc: Column, item: Column) -> Column:
    """Words in place that agree: their longest run and their number."""
    state = F.struct(F.lit(0).alias("run"), F.lit(0).alias("longest"), F.lit(0).alias("same"))

    def add(s: Column, equal: Column) -> Column:
        run = F.when(equal, s["run"] + 1).otherwise(0)
        return F.struct(run.alias("run"), F.greatest(s["longest"], run).alias("longest"), (s["same"] + equal.cast("int")).alias("same"))

    return F.aggregate(F.zip_with(doc, item, lambda x, y: F.coalesce(x == y, F.lit(False))), state, add)


def _consistent(slots: Column) -> Column:
    """Whether values v of a document and w of an item stand for each other one to one."""
    kinds = lambda f: F.size(F.array_distinct(F.transform(slots, f)))
    both = kinds(lambda s: F.struct(s["v"], s["w"]))
    return (both == kinds(lambda s: s["v"])) & (both == kinds(lambda s: s["w"]))


def _holds(words: Column) -> Column:
    """Whether the agreeing words are mostly equal as written, or else their slots consistent."""
    same = F.filter(words, lambda s: s["same"])
    firm = F.filter(same, lambda s: ~s["slot"] | (s["v"] == s["w"]))
    return (F.size(firm) * 2 >= F.size(same)) | _consistent(F.filter(same, lambda s: s["slot"]))


def _alone(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Documents in which a short item is a whole sentence or line: (id, item_id, item_words)."""
    spans = F.transform(F.split("body", r"[.!?\r\n]+"), plain_words)
    said = texts.select("id", F.explode(F.filter(spans, lambda words: F.size(words).between(1, SHORT))).alias("plain"))
    return said.join(small(items, "short_items"), "plain").select("id", "item_id", F.size("plain").alias("item_words"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 6, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: (id, item_id, run, same_words, item_words).

    A leak has a run of ``2 * window - 1`` template words in common, or the whole item if that is
    shorter, or agrees in more than half of the item's words.  If at least half of the agreeing words
    are equal as written, the slots may say anything.  Places are found by ``window`` template words in a
    row of which half are real words, or else by the words as written from the first placeholder on.  An item of up to ``SHORT`` words
    must be a sentence or line of its own, as written.  Null texts and rows without an id give nothing;
    repeated rows give one result.
    """
    # An item's first word looks like a name where it is quoted inside a sentence.
    first, inside = template(F.col("item_text")), template(F.concat(F.lit("a "), F.col("item_text")))
    forms = F.array_distinct(F.array(first, F.slice(inside, 2, F.greatest(F.size(inside), F.lit(0)))))
    items = written(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text")).where("item_id is not null and item_text is not null").distinct()
                    .select("item_id", plain_words(F.col("item_text")).alias("plain"), F.explode(forms).alias("words"))
                    .where("size(words) > 0").withColumn("form", F.xxhash64("item_id", "words", "plain")), "benchmark")
    short = F.size("words") <= SHORT
    marks = written(_marks(items.where(~short), window), "marks")
    sizes = marks.groupBy("as_written").agg(F.sort_array(F.collect_set("n")).alias("n")).collect()
    lengths = {r["as_written"]: r["n"] for r in sizes} or {False: [window]}

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("id is not null")
    windows = (texts.select("id", template(F.col("body")).alias("words"), plain_words(F.col("body")).alias("plain"))
               .select("id", F.inline(_windows(F.col("words"), F.col("plain"), lengths.get(False, []), lengths.get(True, [])))))
    places = _marked(windows, marks).select("id", "form", "size", (F.col("begin") - F.col("at")).alias("shift")).distinct()
    # A document meets all its places in one row and goes on as the words that lie there.
    places = written(places.groupBy("id").agg(F.collect_list(F.struct("form", "size", "shift")).alias("places")), "places")
    found = rows_of(texts, places.select("id"), "id").distinct().join(places, "id")
    found = found.select("id", template(F.col("body")).alias("words"), plain_words(F.col("body")).alias("plain"), "places")
    begin = lambda p: F.greatest(p["shift"], F.lit(0))
    within = lambda words, p: F.slice(words, begin(p) + 1, p["size"] + F.least(p["shift"], F.lit(0)))
    pairs = found.select("id", F.inline(F.transform("places", lambda p: F.struct(
        p["form"].alias("form"), F.greatest(-p["shift"], F.lit(0)).alias("skip"), within(F.col("words"), p).alias("x"), within(F.col("plain"), p).alias("v")))))
    pairs = pairs.join(items.select("form", "item_id", F.col("words").alias("item"), F.col("plain").alias("item_plain")), "form")
    part = lambda c: F.slice(c, F.col("skip") + 1, F.size("x"))
    pairs = pairs.select("id", "item_id", F.size("item").alias("item_words"), "x", part("item").alias("y"), "v", part("item_plain").alias("w"))
    words = F.transform(F.arrays_zip("x", "y", "v", "w"), lambda s: F.struct(
        F.coalesce(s["x"] == s["y"], F.lit(False)).alias("same"), s["y"].rlike(_SLOT).alias("slot"), s["v"].alias("v"), s["w"].alias("w")))
    run, half = F.least(F.col("item_words"), F.lit(2 * window - 1)), F.floor(F.col("item_words") / 2).cast("int") + 1
    stretches = F.transform(F.sequence(F.lit(1), F.size("words") - run + 1), lambda i: F.slice("words", i, run))
    in_a_row = F.exists(stretches, lambda part: F.forall(part, lambda s: s["same"]) & _holds(part))
    judged = (pairs.select("id", "item_id", "item_words", words.alias("words"), _agreement(F.col("x"), F.col("y")).alias("a"))
              .where(F.when((F.col("a.same") >= half) & _holds(F.col("words")), True).when(F.col("a.longest") >= run, in_a_row))
              .select("id", "item_id", F.col("a.longest").alias("run"), F.col("a.same").alias("same"), "item_words"))
    short_items = items.where(short).select("item_id", "plain").distinct()
    if not short_items.isEmpty():
        judged = judged.union(_alone(texts, short_items).select("id", "item_id", "item_words", "item_words", "item_words"))
    return judged.groupBy(F.col("id").alias(id_col), "item_id").agg(
        F.max("run").alias("run"), F.max("same").alias("same_words"), F.max("item_words").alias("item_words"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **leaks) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    found = written(benchmark_leaks(docs, benchmark, id_col=id_col, **leaks).select(id_col).distinct(), "leaks")
    return rows_without(docs, found, id_col)
