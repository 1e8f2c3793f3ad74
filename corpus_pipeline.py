"""Preparing a corpus for training, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next begins, so a lost executor costs one stage at most.
The last stage returns the packed training sequences.

Documents are told apart by ``doc_id``: rows that share an id stay or go
together, and rows without one are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontaminate, exact, language, packing, simhash
from linkrank.session import checkpoint_root, fresh_dir
from linkrank.sources.tables import read_table

#: Up to this many ids to drop are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose ``doc_id`` is not in ``dropped``."""
    checkpoint_root(docs.sparkSession)
    ids = dropped.select("doc_id").distinct().checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a single letter."""
    found = language.identify_language(docs, *language.learn_profiles(docs))
    return without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the smallest id."""
    return without(docs, exact.exact_duplicates(docs).where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of nearly equal documents keep the one with the smallest id."""
    groups = simhash.near_duplicates(docs, words=4, max_bits=4)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without(docs, decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
