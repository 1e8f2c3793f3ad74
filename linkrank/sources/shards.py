"""Reading the shard files in which a crawl delivers its records.

A crawl folder holds SequenceFiles of (url, json) text pairs, named
``<segment id>/metadata-<shard number>`` with at least five digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_TEXT = "org.apache.hadoop.io.Text"
_SHARD_PATH = r"/([0-9]+)/metadata-([0-9]{5,})(?:/[^/]*)?\z"
_PAIR = StructType().add("url", StringType()).add("json", StringType())


def _matching(spark: SparkSession, pattern: str) -> int:
    """Number of files or folders that match a path pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(files.globStatus(path) or ())


def shard_paths(spark: SparkSession, crawl: str, segment: int,
                max_files: int | None = None) -> list[str]:
    """The shards to read of one segment: the first ``max_files``, or a pattern for all.

    Fails when ``max_files`` is below 1 or a shard is missing. Nothing is opened.
    """
    folder = f"{crawl.rstrip('/')}/{segment}"
    if max_files is None:
        paths = [f"{folder}/metadata-*"]
    elif max_files < 1:
        raise ValueError("max_files must be at least 1")
    else:
        paths = [f"{folder}/metadata-{shard:05d}" for shard in range(max_files)]
    for path in paths:
        if not _matching(spark, path):
            raise FileNotFoundError(f"no shard file at {path}")
    return paths


def read_crawl_metadata(spark: SparkSession, crawl: str, segment: int,
                        max_files: int | None = None) -> DataFrame:
    """Records (url, json) of the first ``max_files`` shards of one segment.

    Without ``max_files`` all shards of the segment are read. Other shards and
    segments are not opened. The pairs become rows inside the JVM, so no record
    passes through Python.
    """
    pairs = spark.sparkContext.sequenceFile(
        ",".join(shard_paths(spark, crawl, segment, max_files)), _TEXT, _TEXT)
    rows = spark.sparkContext._jvm.SerDeUtil.toJavaArray(pairs._to_java_object_rdd())
    return DataFrame(spark._jsparkSession.applySchemaToPythonRDD(rows.rdd(), _PAIR.json()), spark)


def read_shard_files(spark: SparkSession, crawl: str) -> DataFrame:
    """Records of every shard of every segment: (url, json, segment_id, shard).

    All shards are read as one distributed input; segment and shard come from
    the path of the file that a task is reading. Fails when there is no shard.
    """
    shards = f"{crawl.rstrip('/')}/*/metadata-*"
    if not _matching(spark, shards):
        raise FileNotFoundError(f"no shard files match {shards}")
    # Through Python, as only then the path is still known when a row is made.
    pairs = spark.sparkContext.sequenceFile(shards, _TEXT, _TEXT)
    return spark.createDataFrame(pairs, _PAIR, verifySchema=False) \
        .withColumn("_path", F.input_file_name()).select(
            "url", "json",
            F.regexp_extract("_path", _SHARD_PATH, 1).cast("bigint").alias("segment_id"),
            F.regexp_extract("_path", _SHARD_PATH, 2).cast("int").alias("shard"))
