"""Jobs that describe the link graph of a crawl before it is ranked.

Each job parses the crawl JSON once, while the ingest writes the graph table
(pages and link counts in one aggregate, see
:func:`linkrank.operators.graph.graph_table`) to a fresh run folder, and
derives its answer from that written table. The error-record counter of the
ingest is observed during the same write. Link occurrences are kept as
(src, dst, n) counts; rows are expanded to one per occurrence only where the
answer asks for it, and then without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.text import escape_java, http_page, java_trim, needs_escape
from linkrank.operators.graph import COMPAT, STANDARD, LinkGraph, adjacency, \
    compat_slots, link_targets, out_degrees, ranked, ranked_edges
from linkrank.operators.order import one_row
from linkrank.operators.parse import kept_captures
from linkrank.plans.crawl import Ingested, ingest
from linkrank.session import fresh_dir, write_once
from linkrank.sources.tables import read_table

log = logging.getLogger(__name__)


def _ingested(spark: SparkSession, folder: str, label: str,
              mode: str = STANDARD, keys: Sequence[str] = ()) -> Ingested:
    run = fresh_dir(spark, label)
    got = ingest(read_table(spark, folder, "crawl_records"), run, mode, keys)
    log.info("%s: %d records failed to parse", label, got.error_records)
    return got


def crawl_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The starting rank state: every page with rank 1.0 and its out-links.

    Writes the graph table and snapshot 0, reports the error count, and
    returns (url, rank, links) with links sorted ascending, repeats kept.
    """
    got = _ingested(spark, folder, "ingest")
    return adjacency(got.graph.pages, got.graph.counts)


def crawl_ingest_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The starting state with the original job's slots and divisors.

    Returns (url, rank, slots, divisor): slots keep empty pieces and split
    hrefs at commas; the divisor is the slot count minus one (at least 0).
    """
    got = _ingested(spark, folder, "ingest-compat", COMPAT)
    slots = compat_slots(got.graph.pages.select("url"), got.graph.table)
    return slots.select("url", F.lit(1.0).alias("rank"), "slots",
                        F.col("divisor").cast("int").alias("divisor"))


def escape_links_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct trimmed href (blanks included) and its escaped form.

    ``matches_page`` tells whether the escaped text equals a crawled page's
    URL, the only way a link reaches a page in the original job. Hrefs are
    made distinct before escaping, so the character-level path runs once
    per value.
    """
    kept = write_once(
        kept_captures(read_table(spark, folder, "crawl_records"),
                      keep_hrefs=True).select("url", "hrefs"),
        fresh_dir(spark, "escape-links"), "kept")
    hrefs = kept.select(F.explode(F.transform("hrefs", java_trim))
                        .alias("href")).distinct()
    pages = kept.select(F.col("url").alias("escaped")).distinct() \
        .withColumn("matches_page", F.lit(True))
    return (hrefs.withColumn("escaped", escape_java(F.col("href")))
            .join(pages, "escaped", "left")
            .select("href", "escaped",
                    F.coalesce("matches_page", F.lit(False))
                    .alias("matches_page")))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: divisor (link occurrences), distinct targets and captures."""
    got = _ingested(spark, folder, "out-degree")
    return out_degrees(got.graph.pages, got.graph.counts).select(
        "url", F.col("divisor").cast("int").alias("divisor"),
        F.col("distinct_targets").cast("int").alias("distinct_targets"),
        F.col("captures").cast("bigint").alias("captures"))


def out_degree_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the original job's slot count, divisor and infinite flag."""
    got = _ingested(spark, folder, "out-degree-compat", COMPAT)
    return got.graph.pages.select(
        "url", F.col("slot_count").cast("int").alias("slot_count"),
        F.col("n_links").cast("int").alias("divisor"),
        (F.col("slot_count") == 1).alias("infinite_sender"))


def _edges(got: Ingested) -> DataFrame:
    """(src, dst, n, divisor, target_ranked) for ranked sources."""
    return ranked_edges(got.graph.pages, got.graph.counts)


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per link occurrence of a ranked page, with its divisor."""
    edges = _edges(_ingested(spark, folder, "link-edges"))
    return edges.select(
        "src", "dst", F.col("divisor").cast("int").alias("divisor"),
        "target_ranked",
        F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))
        .alias("_occurrence")).drop("_occurrence")


def _targets(got: Ingested) -> DataFrame:
    """Link targets of ranked pages with their counts."""
    return link_targets(got.graph.pages, got.graph.counts, got.graph.keys)


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per link target: link occurrences, distinct sources, self-links."""
    return _targets(_ingested(spark, folder, "in-degree"))


TOP_LINKED = 100


def top_linked_pages(spark: SparkSession, folder: str,
                     k: int = TOP_LINKED) -> DataFrame:
    """The ``k`` most linked-to targets: a top-k report of the link graph.

    Targets are ordered by link occurrences, then distinct sources, then
    target text; ``position`` counts from 1. The per-target counts are one
    partial-then-final aggregate; the top ``k`` is taken per partition and
    merged, so no more than ``k`` rows per partition leave the aggregate.
    """
    targets = _targets(_ingested(spark, folder, "top-linked"))
    top = targets.orderBy(F.col("in_links").desc(), F.col("sources").desc(),
                          "target").limit(k)
    order = Window.orderBy(F.col("in_links").desc(), F.col("sources").desc(),
                           "target")
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "target", "in_links", "sources", "ranked")


def top_linked_pages_by_segment(spark: SparkSession, folder: str,
                                k: int = TOP_LINKED) -> DataFrame:
    """The ``k`` most linked-to targets of each crawl segment's own graph.

    Each task passes on at most ``k`` targets of a segment before they are
    ranked together.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    got = _ingested(spark, folder, "top-linked-segment", keys=["segment_id"])
    order = Window.partitionBy("segment_id").orderBy(
        F.col("in_links").desc(), F.col("sources").desc(), "target")
    return (_targets(got).withColumn("position", F.row_number().over(order))
            .filter(F.col("position") <= k)
            .select("segment_id", F.col("position").cast("bigint").alias("position"),
                    "target", "in_links", "sources"))


def uncrawled_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets that are not ranked pages: where rank is lost."""
    targets = _targets(_ingested(spark, folder, "uncrawled-targets"))
    return targets.filter(~F.col("ranked")).select(
        "target", "in_links", "sources")


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked pages without out-links, with their captures and in-links."""
    got = _ingested(spark, folder, "dangling")
    inbound = _targets(got).select(F.col("target").alias("url"), "in_links")
    return (ranked(got.graph.pages).filter(F.col("n_links") == 0)
            .join(inbound, "url", "left")
            .select("url", F.col("captures").cast("bigint").alias("captures"),
                    F.coalesce("in_links", F.lit(0)).cast("bigint")
                    .alias("in_links")))


def link_graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising pages, links, losses and the error count."""
    got = _ingested(spark, folder, "graph-profile")
    pages = got.graph.pages.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(http_page(F.col("url"))).alias("ranked_pages"),
        F.count_if(http_page(F.col("url")) & (F.col("n_links") == 0))
        .alias("pages_no_links"),
        F.count_if(http_page(F.col("url")) & (F.col("n_links") == 1))
        .alias("pages_one_link"))
    n = F.col("n")
    links = _edges(got).agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("links"),
        F.coalesce(F.sum(F.when(~F.col("target_ranked"), n)), F.lit(0))
        .cast("bigint").alias("links_to_unranked"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), n)), F.lit(0))
        .cast("bigint").alias("self_links"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint")
        .alias("repeated_links"))
    return one_row(pages, links).select(
        "pages", "ranked_pages", "links", "links_to_unranked", "self_links",
        "repeated_links", "pages_no_links", "pages_one_link",
        F.lit(got.error_records).cast("bigint").alias("error_records"))


def compat_unmatchable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked pages whose URL changes under escaping, with their in-links.

    Such a page only receives rank in the original job from an href whose
    escaped form equals its URL; ``in_links`` is what reaches it when hrefs
    are matched unescaped.
    """
    got = _ingested(spark, folder, "unmatchable")
    # Spark applies a filter on the joined column to both sides. This one is quick, and so
    # leaves few link targets to count; comparing with the escaped text would escape them all.
    pages = ranked(got.graph.pages).select("url").filter(needs_escape(F.col("url")))
    inbound = _targets(got).select(F.col("target").alias("url"), "in_links")
    return pages.join(inbound, "url", "left").select(
        "url", escape_java(F.col("url")).alias("escaped"),
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"))
