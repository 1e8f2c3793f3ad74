"""Jobs on the links of a crawl: anchor texts, changes, broken links, hosts and regions."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank import INITIAL_RANK, ITERATIONS
from linkrank.functions.text import http_page, java_trim, url_host
from linkrank.operators import rank as R
from linkrank.operators.communities import communities
from linkrank.operators.graph import LinkGraph, named, numbered_edges, ranked
from linkrank.operators.order import sorted_checkpoint
from linkrank.operators.parse import ERROR, KEEP, classify_records, clean_links, only_kept
from linkrank.operators.regions import regions
from linkrank.plans.crawl import ingest, numbered_pages, snapshot_name
from linkrank.session import fresh_dir, write_once
from linkrank.sources.state import write_ranking
from linkrank.sources.tables import read_table


def anchor_text_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every link target with the texts that ranked pages' links show for it.

    Returns (target, anchor, uses, pages): how many links pair the two, and on
    how many distinct pages. Links without a target or a text are left out.
    """
    # explode_outer: a plain explode would filter on the array, and so parse twice.
    records = read_table(spark, folder, "crawl_records").filter(http_page(F.col("url")))
    links = only_kept(classify_records(records, anchors=True)).select(
        "url", F.explode_outer("anchors").alias("link"))
    return (links.select("url", java_trim(F.col("link.href")).alias("target"),
                         java_trim(F.col("link.text")).alias("anchor"))
            .filter("target <> '' AND anchor <> ''")
            .groupBy("target", "anchor")
            .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("url").alias("pages")))


def page_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Links that a page gained or lost between two crawls of it.

    A page's listed segments are taken in order of their start; each is
    compared with the one before it that has the page. Every link is reported
    to the segment's own comparison and to the next one, so a link that
    arrives from one side only has changed, and no two segments are joined.
    """
    got = ingest(read_table(spark, folder, "crawl_records"),
                 fresh_dir(spark, "link-changes"), keys=["segment_id"])
    segments = read_table(spark, folder, "crawl_segments").select("segment_id", "started_at")
    by_start = Window.partitionBy("url").orderBy("started_at", "segment_id")
    visits = got.graph.pages.join(segments, "segment_id").select(
        "segment_id", F.col("url").alias("src"),
        F.lag("segment_id").over(by_start).alias("before"),
        F.lead("segment_id").over(by_start).alias("after"))

    def seen(later: str, earlier: str, change: str):
        return F.struct(F.col(later).alias("segment_id"),
                        F.col(earlier).alias("previous_segment_id"),
                        F.lit(change).alias("change"))

    sides = got.graph.counts.join(visits, ["segment_id", "src"]).select(
        F.col("src").alias("url"), F.col("dst").alias("target"),
        F.explode(F.array(seen("segment_id", "before", "added"),
                          seen("after", "segment_id", "removed"))).alias("side"))
    return (sides.select("url", "target", "side.*")
            .dropna(subset=["segment_id", "previous_segment_id"])
            .groupBy("url", "segment_id", "previous_segment_id", "target")
            .agg(F.count(F.lit(1)).alias("sides"), F.min("change").alias("change"))
            .filter("sides = 1").drop("sides"))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of ranked pages to URLs whose latest fetch failed.

    Returns (src, dst, links, attempt_time, http_result): how often the link occurs, when
    its target was last fetched and the smallest result code of the failed fetches at that
    time. A success at the same time mends the target. Records are parsed once.
    """
    records = classify_records(read_table(spark, folder, "crawl_records"),
                               integers=["attempt_time", "http_result"])
    fetches = write_once(records.select(
        "url", "outcome", "disposition", "attempt_time", "http_result",
        clean_links(F.col("hrefs")).alias("links")), fresh_dir(spark, "broken-links"), "fetches")

    failed, succeeded = (F.coalesce(F.col("disposition") == how, F.lit(False))
                         for how in ("FAILURE", "SUCCESS"))
    at_once = (fetches.where((F.col("outcome") != ERROR) & F.col("attempt_time").isNotNull())
               .groupBy(F.col("url").alias("dst"), "attempt_time")
               .agg((F.bool_or(failed) & ~F.bool_or(succeeded)).alias("broken"),
                    F.min(F.when(failed, F.col("http_result"))).alias("http_result")))
    broken = at_once.groupBy("dst").agg(F.max_by(
        F.struct("attempt_time", "http_result", "broken"), "attempt_time").alias("last")) \
        .where("last.broken")
    links = (fetches.where((F.col("outcome") == KEEP) & http_page(F.col("url")))
             .select(F.col("url").alias("src"), F.explode("links").alias("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))
    return links.join(broken, "dst").select(
        "src", "dst", "links", "last.attempt_time", "last.http_result")


def _host_links(graph: LinkGraph) -> DataFrame:
    """Links of ranked pages summed per pair of hosts: (src, dst, n)."""
    # explode_outer: the filter would otherwise find the hosts of every link a second time.
    hosts = F.struct(url_host(F.col("src")).alias("src"), url_host(F.col("dst")).alias("dst"))
    return ranked(graph.counts, "src").select(F.explode_outer(F.array(hosts)).alias("hosts"), "n") \
        .select("hosts.*", "n").filter("src <> '' AND dst <> ''") \
        .groupBy("src", "dst").agg(F.sum("n").alias("n"))


def rank_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hosts by the links between their ranked pages.

    Links are summed per pair of hosts before the first step. The ranking is
    also written as 'rank TAB host' lines, lowest first, in the run folder.
    Returns (host, rank, pages, links).
    """
    run = fresh_dir(spark, "rank-hosts")
    graph = ingest(read_table(spark, folder, "crawl_records"), run).graph
    hosts = write_once(
        ranked(graph.pages).select(url_host(F.col("url")).alias("url"), "n_links")
        .filter("url <> ''").groupBy("url")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("n_links").alias("divisor")),
        run, "hosts")
    edges = write_once(R.weighted_edges(_host_links(graph), hosts, hosts), run, "edges")
    ranks = R.iterate(hosts.select("url", F.lit(INITIAL_RANK).alias("rank")), edges, hosts,
                      ITERATIONS, lambda k, df: write_once(df, run, snapshot_name(k)))
    write_ranking(sorted_checkpoint(ranks, ["rank", "url"]), f"{run}/ranking")
    return ranks.join(hosts, "url").select(
        F.col("url").alias("host"), "rank", "pages", F.col("divisor").alias("links"))


def host_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of ranked pages in communities that link among themselves: (host, community, hosts).

    Links between two hosts count in either direction, links within a host do not. See
    :mod:`linkrank.operators.communities`.
    """
    run, steps = fresh_dir(spark, "communities"), count()
    graph = ingest(read_table(spark, folder, "crawl_records"), run).graph

    def store(df: DataFrame) -> DataFrame:
        return write_once(df, run, f"step{next(steps):05d}")

    hosts = store(ranked(graph.pages).select(url_host(F.col("url")).alias("url"))
                  .filter("url <> ''").distinct())
    links = _host_links(graph).filter("src <> dst") \
        .join(hosts.toDF("src"), "src", "left_semi").join(hosts.toDF("dst"), "dst", "left_semi")
    both = store(links.select("src", "dst", "n").union(links.select("dst", "src", "n"))
                 .groupBy("src", "dst").agg(F.sum("n").alias("n")))
    return communities(hosts, both, store).select(
        F.col("url").alias("host"), "community", F.col("size").alias("hosts"))


def link_graph_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl's mutually linked core and how every other page relates to it.

    Returns (url, group_url, group_pages, region) for every ranked page; see
    :func:`linkrank.operators.regions.regions`.
    """
    run = fresh_dir(spark, "regions")
    graph = ingest(read_table(spark, folder, "crawl_records"), run).graph
    pages = numbered_pages(graph, run)
    links = write_once(numbered_edges(pages, graph.counts).filter("src <> dst").select("src", "dst"),
                       run, "links")
    steps = count()
    # Numbers rise with the urls, so the smallest number names the same page.
    found = regions(pages.select(F.col("id").alias("url")), links,
                    lambda df: write_once(df, run, f"step{next(steps):05d}"))
    return named(found, pages, "url", "group_url")
