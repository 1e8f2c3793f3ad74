"""Incremental ingest of crawl shard files with Structured Streaming.

Shard files land in a folder (``segment_id=.../shard=...`` sub-folders, one
or more Parquet files each) and are read as a file stream, a bounded size or
number of files per micro-batch. Progress lives in the stream's checkpoint folder,
so a restarted query resumes after the last committed batch; every sink
below is idempotent per batch id, so a batch replayed after a stop neither
repeats nor loses rows.

* :func:`ingest_stream` upserts each batch into a
  :class:`~linkrank.streaming.table.GraphStateTable` (the starting rank
  state), the batch's error records included.
* :func:`outcome_counts_stream` and :func:`error_count_stream` keep running
  counts with Spark's stateful aggregation; each batch writes the groups it
  changed, and the latest row per group is the current count.

Lateness never discards anything here: every count is a plain sum, so rows
that arrive late are added like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.parse import DROP, ERROR, KEEP, classify_records, \
    last_key_wins
from linkrank.session import finished_folders, write_once
from linkrank.streaming.table import GraphStateTable

RECORD_SCHEMA = "url STRING, json STRING, segment_id BIGINT, shard INT"
SHARD_KEYS = ["segment_id", "shard"]

#: Size of the files that one micro-batch takes, unless their number is given.
BATCH_BYTES = 512 * 2 ** 20


def shard_stream(spark: SparkSession, landing: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Crawl records of the shard files arriving under ``landing``.

    Every micro-batch has fixed costs. So by default it takes as many files as have
    arrived, up to ``BATCH_BYTES``, and a backlog of small files needs few batches.
    """
    stream = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch is None:
        return stream.option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing)
    if files_per_batch < 1:
        raise ValueError("files_per_batch must be at least 1")
    return stream.option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _run(writer, spark: SparkSession, checkpoint: str,
         until_idle: bool = True):
    """Start a stream; parsing keeps the last of repeated JSON keys."""
    writer = writer.option("checkpointLocation", checkpoint)
    if until_idle:
        writer = writer.trigger(availableNow=True)
    last_key_wins(spark)
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def ingest_stream(records: DataFrame, table: GraphStateTable, checkpoint: str,
                  until_idle: bool = True):
    """Upsert every micro-batch of ``records`` into ``table``.

    The batch id is the update's tag, so a batch replayed after a stop is
    skipped by the table. With ``until_idle`` the stream processes
    what has arrived and stops; otherwise the running query is returned.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, tag=f"batch-{batch_id:012d}")

    return _run(records.writeStream.foreachBatch(upsert), table.spark,
                checkpoint, until_idle)


def _batch_sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("batch_id", F.lit(batch_id)), out,
                   f"batch-{batch_id:012d}")
    return write


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str],
                schema: str) -> DataFrame:
    """The last written row of every group across all finished batches."""
    keys = list(keys)
    paths = finished_folders(spark, out, "batch-")
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    values = [c for c in rows.columns if c not in keys + ["batch_id"]]
    if not keys:
        return rows.orderBy(F.col("batch_id").desc()).limit(1).select(*values)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id")
                                     .alias("_v"))
    return latest.select(*keys, "_v.*")


def outcome_counts_stream(records: DataFrame, out: str, checkpoint: str,
                          keys: Sequence[str] = SHARD_KEYS,
                          until_idle: bool = True):
    """Running records, kept, dropped and error counts per ``keys`` group."""
    o = F.col("outcome")
    counts = classify_records(records).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(o == KEEP).alias("kept"),
        F.count_if(o == DROP).alias("dropped"),
        F.count_if(o == ERROR).alias("errors"))
    writer = counts.writeStream.outputMode("update") \
        .foreachBatch(_batch_sink(out))
    return _run(writer, records.sparkSession, checkpoint, until_idle)


def error_count_stream(records: DataFrame, out: str, checkpoint: str,
                       until_idle: bool = True):
    """Running count of records that fail to parse."""
    counts = classify_records(records).agg(
        F.count_if(F.col("outcome") == ERROR).alias("error_records"))
    writer = counts.writeStream.outputMode("update") \
        .foreachBatch(_batch_sink(out))
    return _run(writer, records.sparkSession, checkpoint, until_idle)
