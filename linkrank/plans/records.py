"""Record-level jobs over crawl records: validation, errors and repeats.

Every job here is one scan of ``crawl_records`` plus at most one aggregate.
The JSON is parsed once per row, inside the scan stage; aggregates combine
on the map side, so the hub URL that holds a tenth of all rows is reduced
to one partial row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.parse import DROP, ERROR, KEEP, classify_records, \
    error_records, kept_captures
from linkrank.session import fresh_dir, path_exists
from linkrank.sources.tables import read_table

RECORD_COLUMNS = ["url", "json", "segment_id", "shard"]

# Segment read by default when shards are selected by number: the first
# segment of the crawl the tables describe.
DEFAULT_SEGMENT = 1736100000001


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_records")


def parse_crawl_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Typed columns of every record: disposition, content type, raw hrefs."""
    return classify_records(_records(spark, folder)).select(
        "url", "outcome", "disposition", "content_type", "hrefs")


def classify_crawl_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with the ingest's verdict: keep, drop or error."""
    return classify_records(_records(spark, folder)).select(
        *RECORD_COLUMNS, "outcome")


def html_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Kept records with their cleaned out-links, one row per record."""
    return kept_captures(_records(spark, folder)).select(
        "url", "segment_id", "shard", "links",
        F.size("links").alias("n_links"))


def crawl_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of records the ingest cannot read."""
    return classify_records(_records(spark, folder)).agg(
        F.count_if(F.col("outcome") == ERROR).alias("error_records"))


def quarantine_errors(records: DataFrame, path: str) -> DataFrame:
    """Write every erring record, whole, to ``path`` and read it back.

    The quarantine is a plain Parquet table with the record's own columns,
    so it can be inspected or fed back into the ingest once fixed.
    """
    spark = records.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"quarantine already exists: {path}")
    error_records(records).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_crawl_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside every erring record in a fresh quarantine table."""
    path = fresh_dir(spark, "quarantine-crawl") + "/records"
    return quarantine_errors(
        _records(spark, folder).select(*RECORD_COLUMNS), path)


def _outcome_counts(classified: DataFrame, keys: list[str]) -> DataFrame:
    o = F.col("outcome")
    return classified.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(o == KEEP).alias("kept"),
        F.count_if(o == DROP).alias("dropped"),
        F.count_if(o == ERROR).alias("errors"),
        F.count_distinct(F.when(o == KEEP, F.col("url"))).alias("pages"))


def crawl_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: records kept, dropped and errored, and pages kept.

    Segments missing from ``crawl_segments`` are reported with a null label.
    The aggregate is joined to the segment list after it has shrunk to one
    row per segment.
    """
    counts = _outcome_counts(
        classify_records(_records(spark, folder)), ["segment_id"])
    labels = read_table(spark, folder, "crawl_segments") \
        .select("segment_id", "label")
    return counts.join(labels, "segment_id", "left").select(
        "segment_id", "label", "records", "kept", "dropped", "errors", "pages")


def capture_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: rows, kept rows, repeated rows and segments seen.

    Rows are first grouped by their exact content so each distinct record is
    classified once; the JSON text itself is represented in that grouping
    by its SHA-256 digest and length, which keeps the shuffle small (a
    collision would need two different documents of one URL, segment and
    shard with equal digests).
    """
    records = _records(spark, folder)
    digest = [F.sha2("json", 256).alias("_digest"),
              F.length("json").alias("_len")]
    labelled = classify_records(records).select(
        "url", "segment_id", "shard", *digest, "outcome")
    rows = labelled.groupBy("url", "segment_id", "shard", "_digest", "_len") \
        .agg(F.count(F.lit(1)).alias("_n"), F.any_value("outcome")
             .alias("outcome"))
    return rows.groupBy("url").agg(
        F.sum("_n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("outcome") == KEEP, F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("kept"),
        F.sum(F.col("_n") - 1).alias("repeated"),
        F.count_distinct("segment_id").alias("segments"))


def repeated_crawl_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, with their number of copies.

    Digests of all records are counted first; only the records whose digest
    occurs again are moved and compared as a whole.
    """
    records = _records(spark, folder).select(*RECORD_COLUMNS)
    digest = F.xxhash64(*RECORD_COLUMNS).alias("_digest")
    again = records.groupBy(digest).count().filter("count > 1").select("_digest")
    return (records.withColumn("_digest", digest).join(again, "_digest", "left_semi")
            .groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def read_shards(records: DataFrame, segment: int,
                max_files: int | None = None) -> DataFrame:
    """Rows of the first ``max_files`` shards of ``segment``.

    ``None`` reads every shard present. Fails when ``max_files`` is below 1
    or a shard from 0 to ``max_files - 1`` has no rows, before any rows are
    returned. The check reads only the (segment, shard) columns.
    """
    if max_files is not None and max_files < 1:
        raise ValueError("max_files must be at least 1")
    of_segment = records.filter(F.col("segment_id") == F.lit(segment))
    if max_files is None:
        return of_segment
    chosen = of_segment.filter(F.col("shard") < max_files)
    present = chosen.select("shard").distinct().count()
    if present != max_files:
        raise FileNotFoundError(
            f"segment {segment}: only {present} of shards 0..{max_files - 1}"
            " exist")
    return chosen


def read_crawl_shards(spark: SparkSession, folder: str,
                      segment: int = DEFAULT_SEGMENT,
                      max_files: int | None = None) -> DataFrame:
    """url, json and shard of the first ``max_files`` shards of a segment."""
    return read_shards(_records(spark, folder), segment, max_files) \
        .select("url", "json", "shard")


# DuckDB SQL over the crawl_records table: groups of identical rows that
# occur more than once, with their number of copies.
REPEATED_RECORDS_SQL = """
SELECT url, json, segment_id, shard, count(*) AS copies
FROM crawl_records
GROUP BY url, json, segment_id, shard
HAVING count(*) >= 2
"""
