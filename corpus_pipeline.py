"""Prepare a training corpus: identify languages, drop near duplicates and benchmark passages, mix sources, shard.

Each stage takes the documents that the one before kept and returns what it keeps, with the columns
of ``documents``; the last adds each document's shard and its place there, in training order. Every stage
is written as Parquet in the cluster's shared folder and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import documents, stored
from skiff.llm.decontaminate import find_overlaps
from skiff.llm.jaccard_join import near_duplicates
from skiff.llm.language import UNKNOWN, identify_languages, learn_profiles
from skiff.llm.mixing import mixed_documents
from skiff.llm.sharding import shard_documents, stored_order
from skiff.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language that could be identified: one that has something in common with a profile."""
    found = identify_languages(docs, learn_profiles(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id. Documents without an id all stay."""
    first = stored(near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").count(), "first-of-group")
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    if first.where("count > 1").limit(1).count():  # rows that repeat an id
        kept = kept.dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return find_overlaps(docs, read_table(spark, tables_dir, "benchmark")).where("n_hit = 0").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training stream: documents of each source up to its target, in training order; one taken twice has two rows."""
    return mixed_documents(docs).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All rows of a stored table, with their shard and their place in it; places follow the order of the table."""
    return shard_documents(docs, order=stored_order())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
