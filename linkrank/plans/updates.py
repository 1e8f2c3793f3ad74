"""Bringing a saved ranking up to date when new shards arrive.

The saved run folder holds the crawl's link counts and the ranks after every step. New
captures change what their pages send, and that spreads by one link per step. So the
pages that step ``k`` can change are found first, by following links from the changed
pages. Only these are ranked anew, each from all its in-links; all others keep their
saved rank of that step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING, INITIAL_RANK, ITERATIONS
from linkrank.operators import rank as R
from linkrank.operators.graph import STANDARD, LinkGraph, numbered_edges, ranked
from linkrank.plans.crawl import buckets, ingest, numbered_pages, run_ranking, snapshot_name, \
    write_snapshot0
from linkrank.session import completed, fresh_dir, same_settings, write_once
from linkrank.sources.tables import read_table


_GRAPH = "src STRING, dst STRING, n BIGINT, n_links INT"
_RANKS = "url STRING, rank DOUBLE"


def _saved(spark: SparkSession, run: str, name: str, schema: str) -> DataFrame:
    """A finished table of an earlier run, which may hold no rows."""
    path = completed(spark, run, name)
    if path is None:
        raise FileNotFoundError(f"{run} holds no finished {name}")
    return spark.read.schema(schema).parquet(path)


def merged_graph(saved: DataFrame, new: DataFrame, run: str) -> LinkGraph:
    """Write the sum of two graph tables, dealt to buckets by source."""
    both = saved.unionByName(new)
    by_source = buckets(LinkGraph(both), run, "src")
    return LinkGraph(write_once(
        both.repartition(by_source.number, *by_source.columns).groupBy("src", "dst").agg(
            F.sum("n").alias("n"), F.sum("n_links").cast("int").alias("n_links")),
        run, "graph", buckets=by_source))


def affected_pages(edges: DataFrame, new_pages: DataFrame, changed: DataFrame, run: str,
                   steps: int) -> DataFrame:
    """(url, step) of every page whose rank can change, and the first step at which it can.

    ``edges`` are (src, dst) between ranked pages, best dealt to buckets by ``src``.
    ``new_pages`` are there from step 0; ``changed`` pages send other shares than before.
    """
    reached = [write_once(new_pages.select("url", F.lit(0).alias("step")), run, "affected00")]
    senders = changed.select("url").union(new_pages.select("url")).distinct()
    for k in range(1, steps + 1):
        known = reduce(DataFrame.union, reached).select("url")
        found = (edges.join(senders.withColumnRenamed("url", "src"), "src", "left_semi")
                 .select(F.col("dst").alias("url")).distinct().join(known, "url", "left_anti"))
        reached.append(write_once(found.select("url", F.lit(k).alias("step")), run,
                                  f"affected{k:02d}"))
        senders = reached[-1].select("url")
    return reduce(DataFrame.union, reached)


def update_run(new_records: DataFrame, saved: str, run: str, iterations: int = ITERATIONS,
               damping: float = DAMPING) -> DataFrame:
    """Rank the crawl of the run folder ``saved`` together with ``new_records``.

    Works from the saved tables and the new records alone, and leaves in ``run`` all that
    the next update needs. Started again after a stop it redoes only what is missing.
    Returns (url, rank, previous_rank) of every ranked page.
    """
    spark = new_records.sparkSession
    for folder in (saved, run):
        same_settings(spark, folder, mode=STANDARD, damping=damping, keys=[])
    new = ingest(new_records, f"{run}/new")
    write_once(_saved(spark, saved, "errors", "error_records BIGINT").select(
        (F.col("error_records") + new.error_records).alias("error_records")), run, "errors")
    graph = merged_graph(_saved(spark, saved, "graph", _GRAPH), new.graph.table, run)
    named = ranked(write_snapshot0(graph, run))

    # From here on pages go by number, so that no step moves the urls of link targets.
    pages = numbered_pages(graph, run)
    by_source, by_number = buckets(graph, run, "src"), buckets(graph, run, "id")
    number = F.col("id").alias("url")
    edges = write_once(numbered_edges(pages, graph.counts).repartition(by_source.number, "src"),
                       run, "edges", buckets=by_source)
    before = ranked(_saved(spark, saved, snapshot_name(0), _RANKS))
    affected = affected_pages(
        edges, pages.join(before, "url", "left_anti").select(number),
        pages.join(new.graph.pages.filter("n_links > 0"), "url", "left_semi").select(number), run, iterations)
    shares = write_once(
        edges.join(affected.select(F.col("url").alias("dst")), "dst", "left_semi")
        .select("src", "dst", R.share_weight(F.col("n"), F.col("divisor")).alias("weight"))
        .repartition(by_source.number, "src"), run, "shares", buckets=by_source)
    ranks, names = pages.select(number, F.lit(INITIAL_RANK).alias("rank")), pages.select("id", "url")
    for k in range(1, iterations + 1):
        moving = affected.filter(F.col("step") <= k).select("url")
        before = _saved(spark, saved, snapshot_name(k), _RANKS)
        kept = ranked(before).join(names, "url").select(number, "rank").join(moving, "url", "left_anti")
        named = write_once(
            kept.unionByName(R.step(ranks, shares, moving, damping)).withColumnRenamed("url", "id")
            .join(names, "id").repartition(by_number.number, "id"), run, snapshot_name(k), buckets=by_number)
        ranks = named.select(number, "rank")
    return named.select("url", "rank").join(before.withColumnRenamed("rank", "previous_rank"), "url", "left")


def update_ranking(spark: SparkSession, folder: str, first_new: int | None = None) -> DataFrame:
    """Rank the shards below ``first_new``, then update that ranking with the others.

    By default the last shard number of the crawl is new.
    """
    records = read_table(spark, folder, "crawl_records")
    if first_new is None:
        first_new = records.agg(F.max("shard")).first()[0] or 0
    saved = fresh_dir(spark, "rank-before")
    run_ranking(records.filter(F.col("shard") < first_new), saved, None)
    return update_run(records.filter(F.col("shard") >= first_new), saved,
                      fresh_dir(spark, "rank-update"))
