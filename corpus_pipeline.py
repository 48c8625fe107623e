"""A training corpus from raw documents, stage by stage.

Documents in a language that cannot be told go; of near-duplicates one stays; documents that hold
benchmark questions go; sources are mixed to their target weights; the mix is dealt into shards.
Each stage works on what the one before it kept and is written before the next one starts.

Other columns of the documents pass through unchanged, whatever their names.  Documents without a text
go in the first stage; rows that repeat an id are kept or dropped together where ids decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealink.llm.decontamination import remove_leaks
from arealink.llm.language_id import UNDETERMINED, identify_language, labelled_sample
from arealink.llm.mixing import mix_sources, word_count
from arealink.llm.near_duplicates import near_duplicates
from arealink.llm.sharding import shard_rows
from arealink.llm.tables import free_name, read_table, rows_without
from arealink.session import written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; without any labels to learn from, all that have a letter."""
    samples = labelled_sample(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang = free_name(docs, "lang_pred")
    return identify_language(docs, samples).where(F.col(lang) != UNDETERMINED).select(*(F.col(f"`{c}`") for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    extra = written(near_duplicates(docs, percent=80).where("not kept").select("doc_id"), "near-duplicates")
    return rows_without(docs, extra, "doc_id")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the sources have their target weights."""
    return mix_sources(docs, word_count(F.col("text")))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with a shard and a slot for each row."""
    return shard_rows(docs, shards=16)


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
