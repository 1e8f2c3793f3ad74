"""A link-graph state table that grows by small updates.

The table holds the normalised graph of :func:`linkrank.operators.graph.
graph_table`: per page one row with its capture and link counts, and one row
per (source, target) pair with its occurrences. All of these are sums, so an
update only writes the counts of its own records, and readers add them up.
Now and then all updates are summed into one, which starts a new generation::

    <path>/gen-000000/update-<tag>/shards    (tag, segment_id, shard) covered
    <path>/gen-000000/update-<tag>/rows      counts, written last
    <path>/gen-000001/compacted/...          the sum of generation 0

An update counts once its rows are finished. A tag that is already there is not
applied again, and shards that are there are left out of later merges, so
replaying a stream batch or merging the same shards twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph, adjacency
from linkrank.operators.parse import ERROR, KEEP, classify_records, clean_links
from linkrank.session import finished_folders, remove_own, unfinished

ROW_SCHEMA = "src STRING, dst STRING, n BIGINT, n_links INT"
SHARD_SCHEMA = "tag STRING, segment_id BIGINT, shard INT"
_FINISHED = "rows/_SUCCESS"

# Link target standing for a dropped record while rows are aggregated; no
# kept link can equal it, since trimming removes a leading U+0000.
_DROPPED = "\x00dropped"


def _graph_and_errors(records: DataFrame) -> DataFrame:
    """Graph-table rows of crawl records plus one row counting errors.

    Kept records give the rows of :func:`~linkrank.operators.graph.
    graph_table`; records that fail to parse fall into the group with a
    null source (page URLs are never null), so one aggregate over one parse
    yields both the graph and the error counter.
    """
    none = F.array(F.lit(None).cast("string"))
    outcome = F.col("outcome")
    # One projection per record, with no filter in front of it: a filter on
    # the outcome would parse every document a second time. Dropped records
    # go to a marker group that is removed after the aggregate.
    prepared = classify_records(records).select(
        F.when(outcome == KEEP, F.col("url")).alias("src"),
        F.when(outcome == KEEP, clean_links(F.col("hrefs")))
        .when(outcome == ERROR, F.array().cast("array<string>"))
        .alias("links"))
    targets = F.when(F.col("links").isNull(), F.array(F.lit(_DROPPED))) \
        .otherwise(F.concat(none, "links"))
    rows = prepared.select(
        "src", F.explode_outer(targets).alias("dst"),
        F.coalesce(F.size("links"), F.lit(0)).alias("k"))
    rows = rows.filter(F.col("dst").isNull() | (F.col("dst") != _DROPPED))
    return rows.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("dst").isNull(), F.col("k"))).cast("int")
        .alias("n_links"))


class GraphStateTable:
    """Graph table under ``path``; ``compact_after`` updates are summed into one."""

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 32):
        if compact_after < 2:
            raise ValueError("compact_after must be at least 2")
        self.spark, self.path = spark, path.rstrip("/")
        self.compact_after, self._generation = compact_after, 0

    # --- reading ---------------------------------------------------------

    def _folder(self, generation: int) -> str:
        return f"{self.path}/gen-{generation:06d}"

    def updates(self) -> list[str]:
        """Finished folders of the newest generation."""
        while finished_folders(self.spark, self._folder(self._generation + 1),
                               "compacted", _FINISHED):
            self._generation += 1
        return finished_folders(self.spark, self._folder(self._generation), "", _FINISHED)

    def _read(self, part: str, schema: str) -> DataFrame:
        paths = [f"{update}/{part}" for update in self.updates()]
        return self.spark.read.schema(schema).parquet(*paths) if paths \
            else self.spark.createDataFrame([], schema)

    def _sums(self) -> DataFrame:
        return self._read("rows", ROW_SCHEMA).groupBy("src", "dst").agg(
            F.sum("n").alias("n"), F.sum("n_links").cast("int").alias("n_links"))

    def table(self) -> DataFrame:
        """The graph table: (src, dst, n, n_links)."""
        return self._sums().filter(F.col("src").isNotNull())

    def shards(self) -> DataFrame:
        """Every (tag, segment_id, shard) that the table holds."""
        return self._read("shards", SHARD_SCHEMA)

    def rank_state(self) -> DataFrame:
        """The state as (url, rank, links), links sorted, repeats kept."""
        graph = LinkGraph(self.table())
        return adjacency(graph.pages, graph.counts)

    def error_records(self) -> DataFrame:
        """One row: records of all updates that failed to parse."""
        return self._read("rows", ROW_SCHEMA).filter(F.col("src").isNull()).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("error_records"))

    # --- writing ---------------------------------------------------------

    def compact(self) -> None:
        """Sum all updates into the first folder of a new generation."""
        shards, rows = self.shards(), self._sums()
        folder = unfinished(self.spark, f"{self._folder(self._generation + 1)}/compacted")
        shards.write.parquet(f"{folder}/shards")
        rows.write.parquet(f"{folder}/rows")

    def upsert(self, records: DataFrame, tag: str | None = None,
               skip_known_shards: bool = False) -> bool:
        """Add the kept captures of crawl ``records`` to the table.

        ``records`` has url, json, segment_id and shard. ``tag`` names the
        update (a stream batch, say); a tag that the table holds is skipped.
        With ``skip_known_shards`` rows of shards that the table holds are left
        out first. Returns False when nothing was added.
        """
        if len(self.updates()) >= self.compact_after:
            self.compact()
        known = self.shards()
        if tag and not known.filter(F.col("tag") == tag).isEmpty():
            return False
        if skip_known_shards:
            records = records.join(known.select("segment_id", "shard").distinct(),
                                   ["segment_id", "shard"], "left_anti")
        tag = tag or f"merge-{uuid.uuid4().hex[:12]}"
        self.updates()
        folder = unfinished(self.spark, f"{self._folder(self._generation)}/update-{tag}")
        records.select(F.lit(tag).alias("tag"), F.col("segment_id").cast("bigint"),
                       F.col("shard").cast("int")).distinct() \
            .write.parquet(f"{folder}/shards")
        if self.spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards").isEmpty():
            remove_own(self.spark, folder)
            return False
        _graph_and_errors(records).write.parquet(f"{folder}/rows")
        return True
