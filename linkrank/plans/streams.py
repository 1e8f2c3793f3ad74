"""Incremental jobs: stream arriving shard files, merge new shards.

These jobs keep the starting rank state (and the ingest's counters) up to
date as crawl shards arrive, instead of re-reading the whole crawl. They
work in a ``work`` folder on shared storage::

    <work>/state        graph state table
    <work>/counts       per-batch rows of a running count
    <work>/checkpoint   the stream's progress (offsets and commits)

Run again with the same ``work`` folder after a stop, a job resumes where
its checkpoint ends; with new shard files in the landing folder, it adds
just those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import fresh_dir
from linkrank.sources.tables import read_table
from linkrank.streaming.ingest import SHARD_KEYS, error_count_stream, \
    ingest_stream, latest_rows, outcome_counts_stream, shard_stream
from linkrank.streaming.table import GraphStateTable

COUNT_SCHEMA = ("segment_id BIGINT, shard INT, records BIGINT, kept BIGINT, "
                "dropped BIGINT, errors BIGINT")


def stream_rank_state(spark: SparkSession, landing: str, work: str,
                      files_per_batch: int | None = None) -> GraphStateTable:
    """Ingest every shard file that has arrived under ``landing``.

    Returns the state table; its :meth:`~GraphStateTable.rank_state` is the
    starting rank state and :meth:`~GraphStateTable.error_records` the
    running error counter.
    """
    table = GraphStateTable(spark, f"{work}/state")
    ingest_stream(shard_stream(spark, landing, files_per_batch), table,
                  f"{work}/checkpoint")
    return table


def stream_shard_outcomes(spark: SparkSession, landing: str, work: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Per (segment_id, shard): records, kept, dropped and errors so far."""
    outcome_counts_stream(shard_stream(spark, landing, files_per_batch),
                          f"{work}/counts", f"{work}/checkpoint")
    return latest_rows(spark, f"{work}/counts", SHARD_KEYS, COUNT_SCHEMA)


def stream_errors(spark: SparkSession, landing: str, work: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """One row: records that failed to parse so far."""
    error_count_stream(shard_stream(spark, landing, files_per_batch),
                       f"{work}/counts", f"{work}/checkpoint")
    counts = latest_rows(spark, f"{work}/counts", [],
                         "error_records BIGINT")
    # Before the first batch there is no row; the count is then zero.
    return counts.unionByName(spark.createDataFrame(
        [(0,)], "error_records BIGINT")).agg(
        F.max("error_records").alias("error_records"))


def merge_shards(records: DataFrame, table: GraphStateTable) -> bool:
    """Upsert the shards of ``records`` that the table has not merged yet."""
    return table.upsert(records, skip_known_shards=True)


def merge_shards_into_adjacency(spark: SparkSession, folder: str,
                                first_new_shard: int = 1) -> DataFrame:
    """Build the state from shards below ``first_new_shard``, then merge
    the shards from ``first_new_shard`` on into it.

    A merge writes only the counts of its own shards, and merging the same
    shards again adds nothing.
    """
    records = read_table(spark, folder, "crawl_records")
    table = GraphStateTable(spark, fresh_dir(spark, "merge-shards") + "/state")
    merge_shards(records.filter(F.col("shard") < first_new_shard), table)
    merge_shards(records.filter(F.col("shard") >= first_new_shard), table)
    return table.rank_state()
