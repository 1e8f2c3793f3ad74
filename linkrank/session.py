"""Session-level helpers: where jobs may write their intermediate output."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must already be set (it has to be visible to every
    executor). Only a local-mode session without the setting gets a private
    temporary folder, so tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def completed(spark: SparkSession, base: str, name: str) -> str | None:
    """The folder ``base/name`` (or a retry of it) whose write finished.

    A Parquet or text write leaves ``_SUCCESS`` only after its commit, so a
    folder without it is a stopped attempt and is ignored.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    for status in fs.listStatus(root):
        folder = status.getPath()
        label = folder.getName()
        if (label == name or label.startswith(f"{name}.retry-")) and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            return folder.toString()
    return None


def unfinished(spark: SparkSession, path: str) -> str | None:
    """Where to write the folder ``path``: nowhere (None) if it is finished.

    After a stopped attempt that is a new ``path.retry-...`` folder beside it.
    """
    if completed(spark, *path.rsplit("/", 1)) is not None:
        return None
    return f"{path}.retry-{uuid.uuid4().hex[:8]}" if path_exists(spark, path) else path


@dataclass(frozen=True)
class Buckets:
    """Rows dealt to ``number`` buckets by the hash of ``columns``.

    Tables with equal buckets are joined on these columns without a shuffle.
    """

    number: int
    columns: Sequence[str]

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """A table that was written in these buckets.

        Spark learns of buckets from a table's definition alone, so there is one for
        as long as it takes to read it. Dropping it leaves the files in place.
        """
        table = f"linkrank_{uuid.uuid4().hex}"
        columns, keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), \
            ", ".join(f"`{name}`" for name in self.columns)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({keys}) "
                  f"INTO {self.number} BUCKETS LOCATION {{path}}", path=path)
        try:
            return spark.table(table).select("*")
        finally:
            spark.sql(f"DROP TABLE {table}")

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` in these buckets as Parquet files under a new ``path``."""
        table = f"linkrank_{uuid.uuid4().hex}"
        df.write.mode("errorifexists").bucketBy(self.number, *self.columns) \
            .option("compression", "zstd").option("path", path).saveAsTable(table)
        df.sparkSession.sql(f"DROP TABLE {table}")


def write_once(df: DataFrame, base: str, name: str,
               partition_by: Sequence[str] = (), buckets: Buckets | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``base/name`` unless a finished copy exists.

    Returns the finished table read back. A stopped earlier attempt is left
    in place and the write goes to a new ``name.retry-...`` folder, so a
    restarted job redoes only the steps that never finished. A finished copy
    must have been written in the same ``buckets``.
    """
    spark = df.sparkSession
    target = unfinished(spark, f"{base}/{name}")
    if target is not None and buckets:
        buckets.write(df, target)
    elif target is not None:
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
    path = target or completed(spark, base, name)
    if buckets:
        return buckets.read(spark, path, df.schema)
    # With the schema stated, a step that no run took reads back as no rows.
    return spark.read.schema(df.schema).parquet(path)


def same_settings(spark: SparkSession, base: str, **settings: object) -> None:
    """Note the settings of a run in its folder, or refuse others than it was begun with."""
    mine = {name: json.dumps(value) for name, value in settings.items()}
    noted = {row["name"]: row["value"] for row in write_once(
        spark.createDataFrame(list(mine.items()), "name STRING, value STRING").coalesce(1),
        base, "settings").collect()}
    if noted != mine:
        raise ValueError(f"{base} was begun with the settings {noted}, not {mine}")


def finished_folders(spark: SparkSession, base: str, prefix: str,
                     marker: str = "_SUCCESS") -> list[str]:
    """Finished folders under ``base`` whose name starts with ``prefix``.

    A folder is finished when ``marker`` (a path inside it) exists.
    Retries of one name (``name.retry-...``) count once. The list has one
    entry per finished write, so its length is bounded by the number of
    steps or batches, not by the data.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found: dict[str, str] = {}
    for status in fs.listStatus(root):
        folder = status.getPath()
        name = folder.getName().split(".retry-")[0]
        if name.startswith(prefix) and name not in found and fs.exists(
                jvm.org.apache.hadoop.fs.Path(folder, marker)):
            found[name] = folder.toString()
    return [found[n] for n in sorted(found)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote itself in the current run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
        .delete(hpath, True)
