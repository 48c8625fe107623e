"""The corpus operators over a folder of tables, with production parameters.

Every function takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` whole and returns the
operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arealink.llm.decontamination import benchmark_leaks
from arealink.llm.exact_duplicates import exact_duplicates
from arealink.llm.filter_audit import filter_audit
from arealink.llm.language_id import identify_language, labelled_sample
from arealink.llm.lexical_search import search
from arealink.llm.licenses import scan_licenses
from arealink.llm.mixing import mixing_plan, word_count
from arealink.llm.near_duplicates import near_duplicates
from arealink.llm.repeats import remove_repeats
from arealink.llm.sharding import shard_rows
from arealink.llm.tables import read_table
from arealink.llm.token_counts import count_tokens, load_vocabulary
from arealink.llm.url_filter import filter_urls

#: Hosts and paths whose pages are always taken or left out.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
PIECES = "piece_bpe_32k.model"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word windows that earlier documents have."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram tokens of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), load_vocabulary(os.path.join(folder, PIECES)))


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    plan = mixing_plan(read_table(spark, data_dir, "documents"), word_count(F.col("text")))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts that each match the corpus mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, shards=16).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                              F.lit(None).cast("int").alias("grown_shard"), "source")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, chosen by id, that language models never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    samples = labelled_sample(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text", held_out().alias("held_out")), samples).drop("text")


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, also with changed numbers, names or units."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    return filter_audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
