"""Whole crawl-ranking jobs: ingest, iterate, order and write.

A job works inside one run folder on shared storage::

    <run>/settings  what the run was begun with; another start must say the same
    <run>/graph     link part of the rank state (written once, at ingest)
    <run>/errors    how many records could not be read
    <run>/iter00    rank part of snapshot 0: every page with rank 1.0
    <run>/pages     ranked pages, numbered in the order of their urls
    <run>/start     the same with their first ranks, dealt to buckets by number
    <run>/edges     links between ranked pages by number (the loop invariant)
    <run>/iter01 .. rank part of the snapshot after each iteration
    <ranking>       'rank TAB url' lines, lowest rank first

Edges are dealt to buckets by source and ranks by page number, as many of each. So a step
joins them where they lie, and only the sums per target are shuffled, without urls.

The link part never changes between iterations, so it is written once; a
snapshot ``k`` is ``iterNN`` joined with ``graph``. Every intermediate is a
written table that the next step reads back: a lost executor costs at most
the step in progress, and a stopped job restarts from the last snapshot.

The functions taking ``(spark, folder)`` are the table jobs: they read the
crawl tables from ``folder``, work in a fresh run folder under the session's
checkpoint folder and return their result as a DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING, INITIAL_RANK, ITERATIONS
from linkrank.operators import rank as R
from linkrank.operators.graph import COMPAT, STANDARD, LinkGraph, numbered, numbered_edges, ranked
from linkrank.operators.order import one_row, positioned
from linkrank.operators.parse import ERROR, classify_records, clean_links, kept_captures
from linkrank.plans.records import DEFAULT_SEGMENT, read_shards
from linkrank.session import Buckets, completed, fresh_dir, path_exists, same_settings, \
    unfinished, write_once
from linkrank.sources.state import read_ranking, write_ranking
from linkrank.sources.tables import read_table

log = logging.getLogger(__name__)


def snapshot_name(k: int) -> str:
    """Folder name of snapshot ``k``: iter00, iter01, ..."""
    return f"iter{k:02d}"


@dataclass
class Ingested:
    """Result of the ingest: the written graph and the error counter."""

    graph: LinkGraph
    snapshot0: DataFrame
    error_records: int


#: A table with fewer rows in each shuffle partition gets buckets of SMALL_BUCKET rows.
FULL_BUCKET, SMALL_BUCKET = 50_000, 250_000


def buckets(graph: LinkGraph, run: str, column: str) -> Buckets:
    """Buckets by ``column`` for the tables of a run; their number is noted in its folder."""
    spark = graph.table.sparkSession
    noted = completed(spark, run, "buckets")
    if noted is None:
        rows, partitions = graph.table.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
        number = partitions if rows >= partitions * FULL_BUCKET else rows // SMALL_BUCKET + 1
        table = write_once(spark.range(1).select(F.lit(number).alias("number")), run, "buckets")
    else:
        table = spark.read.schema("number INT").parquet(noted)
    return Buckets(table.first()[0], [*graph.keys, column])


def numbered_pages(graph: LinkGraph, run: str) -> DataFrame:
    """Write the ranked pages with their numbers: keys + (id, url, n_links)."""
    return write_once(numbered(ranked(graph.pages), graph.keys)
                      .select(*graph.keys, "id", "url", "n_links"), run, "pages")


def write_snapshot0(graph: LinkGraph, run: str) -> DataFrame:
    """Write every page with rank 1.0."""
    by_url = buckets(graph, run, "url")
    return write_once(
        graph.pages.select(*graph.keys, "url", F.lit(INITIAL_RANK).alias("rank"))
        .repartition(by_url.number, *by_url.columns), run, snapshot_name(0), buckets=by_url)


def ingest(records: DataFrame, run: str, mode: str = STANDARD,
           keys: Sequence[str] = ()) -> Ingested:
    """Parse crawl records once and write the graph and snapshot 0.

    The graph table is the only pass over the JSON; the error counter is
    observed during that write, stored beside it and logged, and the job
    carries on past bad records.
    """
    spark = records.sparkSession
    keys = list(keys)
    observed = Observation("crawl_ingest")
    kept = kept_captures(records, keep_hrefs=mode == COMPAT,
                         observation=observed)
    resumed = completed(spark, run, "graph") is not None
    table = write_once(LinkGraph.aggregate(kept, mode, keys), run, "graph")
    # Where no row arrives, Spark may drop the observation from the plan.
    counted = classify_records(records).agg(
        F.count_if(F.col("outcome") == ERROR).alias("error_records")) if resumed or table.isEmpty() \
        else spark.range(1).select(
            F.lit(int(observed.get.get("error_records") or 0)).cast("long").alias("error_records"))
    errors = int(write_once(counted, run, "errors").first()[0])
    log.info("crawl ingest: %d records failed to parse", errors)
    graph = LinkGraph(table, mode, keys)
    return Ingested(graph, write_snapshot0(graph, run), errors)


@dataclass
class Ranked:
    """Final ranks of a run, with the inputs the loop used.

    All but ``named``, the ranks by url, have page numbers in place of urls.
    """

    named: DataFrame
    ranks: DataFrame
    targets: DataFrame
    edges: DataFrame
    sources: DataFrame
    graph: LinkGraph


StepHook = Callable[[int, DataFrame], None]


def rank_graph(graph: LinkGraph, snapshot0: DataFrame, run: str,
               iterations: int = ITERATIONS, damping: float = DAMPING,
               on_step: StepHook | None = None) -> Ranked:
    """Iterate over the ranked part of a written graph.

    Snapshot ``k`` is written to ``<run>/iterNN``. ``on_step(k, ranks)``,
    when given, sees every state from 0 on (for per-iteration statistics), with
    page numbers in place of urls.
    """
    keys = graph.keys
    pages = numbered_pages(graph, run)
    by_source, by_number = buckets(graph, run, "src"), buckets(graph, run, "id")
    start = write_once(
        pages.join(snapshot0, [*keys, "url"]).select(*keys, "id", "url", "n_links", "rank")
        .repartition(by_number.number, *by_number.columns), run, "start", buckets=by_number)
    edges = write_once(
        numbered_edges(pages, graph.counts, keys)
        .repartition(by_source.number, *by_source.columns), run, "edges", buckets=by_source)
    states = [start]

    def numbers(state: DataFrame, *columns: str | Column) -> DataFrame:
        return state.select(*keys, F.col("id").alias("url"), *columns)

    def store(k: int, df: DataFrame) -> DataFrame:
        named = df.withColumnRenamed("url", "id").join(start.select(*keys, "id", "url"), [*keys, "id"])
        states.append(write_once(named, run, snapshot_name(k), buckets=by_number))
        if on_step:
            on_step(k, numbers(states[-1], "rank"))
        return numbers(states[-1], "rank")

    if on_step:
        on_step(0, numbers(start, "rank"))
    edges = edges.withColumn("weight", R.share_weight(F.col("n"), F.col("divisor")))
    ranks = R.iterate(numbers(start, "rank"), edges, numbers(start), iterations, store, damping, keys)
    return Ranked(states[-1].select(*keys, "url", "rank"), ranks, numbers(start), edges,
                  numbers(start, F.col("n_links").alias("divisor")), graph)


def order_and_write(ranks: DataFrame, ranking_path: str | None,
                    groups: Sequence[str] = ()) -> DataFrame:
    """Sort ranks (lowest first, ties by url), write them, number them.

    With ``groups`` the positions restart per group and the ranking text
    is written as one folder per group value.
    """
    groups = list(groups)
    ordered, numbered = positioned(ranks.select(*groups, "rank", "url"),
                                   ["rank", "url"], groups)
    if ranking_path is not None:
        write_ranking(ordered, ranking_path, groups)
    return numbered.select(*groups, "position", "rank", "url")


@dataclass
class Ranking:
    """The ordered ranking, the ingest's error counter and where the text lies."""

    rows: DataFrame
    error_records: int
    run: str
    text: str | None


def run_ranking(records: DataFrame, run: str, ranking_path: str | None,
                mode: str = STANDARD, iterations: int = ITERATIONS,
                damping: float = DAMPING, keys: Sequence[str] = (),
                on_step: StepHook | None = None) -> Ranking:
    """Crawl records to the ordered ranking, as one restartable job.

    Started again with the same ``run`` it keeps every finished table, so the
    records and settings must be the same; only ``iterations`` may differ. A
    ``ranking_path`` inside ``run`` is part of that. The number of steps is added
    to its name (``ranking05``); a finished ranking stays, a stopped one is written
    anew beside it. Elsewhere an existing ``ranking_path`` fails the job before any
    work.
    """
    spark: SparkSession = records.sparkSession
    text = ranking_path
    if ranking_path is not None and ranking_path.startswith(f"{run}/"):
        same = f"{ranking_path}{iterations:02d}"
        ranking_path = unfinished(spark, same)
        text = ranking_path or completed(spark, *same.rsplit("/", 1))
    elif ranking_path is not None and path_exists(spark, ranking_path):
        raise FileExistsError(f"ranking output already exists: {ranking_path}")
    same_settings(spark, run, mode=mode, damping=damping, keys=list(keys))
    got = ingest(records, run, mode, keys)
    final = rank_graph(got.graph, got.snapshot0, run, iterations, damping,
                       on_step)
    rows = order_and_write(final.named, ranking_path, keys)
    return Ranking(rows, got.error_records, run, text)


# --- table jobs --------------------------------------------------------------

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_records")


def _ranking_job(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    run = fresh_dir(spark, f"rank-{mode}")
    result = run_ranking(_records(spark, folder), run, f"{run}/ranking", mode)
    log.info("ranking written to %s (%d error records)", result.text,
             result.error_records)
    return result.rows


def rank_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every crawled page by five damped steps, lowest rank first.

    Writes snapshots 0 to 5 and the 'rank TAB url' ranking text in a fresh
    run folder, logs the error-record count and returns
    (position, rank, url).
    """
    return _ranking_job(spark, folder, STANDARD)


def rank_crawl_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking with the original job's link slots and divisor.

    A page with one slot divides by zero and sends +Infinity, which spreads
    one hop per step; such ranks sort last.
    """
    return _ranking_job(spark, folder, COMPAT)


def rank_iterations(spark: SparkSession, folder: str,
                    iterations: int = ITERATIONS,
                    damping: float = DAMPING) -> DataFrame:
    """Ranks after exactly ``iterations`` steps with damping ``damping``."""
    if not 0.0 < damping < 1.0:
        raise ValueError("damping must lie strictly between 0 and 1")
    run = fresh_dir(spark, "rank-iterations")
    got = ingest(_records(spark, folder), run)
    final = rank_graph(got.graph, got.snapshot0, run, iterations, damping)
    return final.named.select("url", "rank")


def _per_step(spark: SparkSession, folder: str, mode: str,
              stats: Callable[[int, DataFrame, DataFrame | None, Ranked | None],
                              DataFrame | None],
              ) -> DataFrame:
    """Run five steps and union one statistics row per written snapshot.

    ``stats(k, ranks_k, ranks_{k-1}, inputs)`` builds the lazy one-row frame
    of step ``k`` over written snapshots only, so nothing is recomputed and
    nothing passes through the driver.
    """
    run = fresh_dir(spark, f"rank-steps-{mode}")
    got = ingest(_records(spark, folder), run, mode)
    states: list[DataFrame] = []
    final = rank_graph(got.graph, got.snapshot0, run,
                       on_step=lambda k, df: states.append(df))
    rows = [stats(k, states[k], states[k - 1] if k else None, final)
            for k in range(len(states))]
    rows = [r for r in rows if r is not None]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def rank_mass_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Total rank, rank on link-less pages and rank sent off the graph.

    One row per snapshot 0 to 5. ``lost_share`` is what the next step sends
    along links whose target is not a ranked page.
    """
    holder: dict[str, DataFrame] = {}

    def stats(k, cur, _prev, inputs: Ranked):
        if "lost" not in holder:
            kept = inputs.edges.groupBy(F.col("src").alias("url")).agg(F.sum("n").alias("kept"))
            holder["lost"] = write_once(
                inputs.sources.join(kept, "url", "left").select(
                    F.col("url").alias("src"),
                    (F.col("divisor") - F.coalesce("kept", F.lit(0))).alias("n")).filter("n > 0"),
                fresh_dir(spark, "lost-links"), "lost")
        terms = R.mass_terms(cur, inputs.sources, holder["lost"])
        return terms.select(F.lit(k).alias("iteration"), "*")

    return _per_step(spark, folder, STANDARD, stats)


def rank_change_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """How far ranks moved at each of the five steps (no stopping rule)."""
    def stats(k, cur, prev, _inputs):
        if prev is None:
            return None
        return R.change_terms(prev, cur).select(
            F.lit(k).alias("iteration"), "*")

    return _per_step(spark, folder, STANDARD, stats)


def compat_infinite_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """How many ranked pages are infinite after each compat step."""
    def stats(k, cur, _prev, inputs: Ranked):
        if k == 0:
            return None
        senders = ranked(inputs.graph.pages).agg(
            F.count_if(F.col("slot_count") == 1).alias("infinite_senders"))
        inf = F.col("rank") == F.lit(R.INFINITY)
        counts = cur.agg(
            F.count_if(inf).alias("infinite_pages"),
            F.count_if(~inf).alias("finite_pages"),
            F.coalesce(F.sum(F.when(~inf, F.col("rank"))), F.lit(0.0))
            .alias("finite_rank_sum"))
        return one_row(counts, senders).select(
            F.lit(k).alias("iteration"), "infinite_pages", "finite_pages",
            "finite_rank_sum", "infinite_senders")

    return _per_step(spark, folder, COMPAT, stats)


def rank_mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each ranked page's rank under the standard and the compat divisor.

    The kept captures are written once, and both graphs are built from them.
    """
    run = fresh_dir(spark, "rank-compare")
    kept = write_once(kept_captures(_records(spark, folder), keep_hrefs=True)
                      .select("url", "hrefs"), run, "kept") \
        .withColumn("links", clean_links(F.col("hrefs")))
    ranks = {}
    for mode in (STANDARD, COMPAT):
        graph = LinkGraph(write_once(LinkGraph.aggregate(kept, mode),
                                     f"{run}/{mode}", "graph"), mode)
        start = write_snapshot0(graph, f"{run}/{mode}")
        ranks[mode] = rank_graph(graph, start, f"{run}/{mode}").named
    both = ranks[STANDARD].select("url", F.col("rank").alias("rank_standard")) \
        .join(ranks[COMPAT].select("url", F.col("rank").alias("rank_compat")),
              "url", "full")
    return both.withColumn("compat_infinite",
                           F.col("rank_compat") == F.lit(R.INFINITY))


def rank_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every crawl segment on its own graph, all segments in one job.

    The segment id is a key of every table, so each shuffle and join is
    per (segment, url) and no driver loop over segments is needed.
    """
    run = fresh_dir(spark, "rank-by-segment")
    result = run_ranking(_records(spark, folder), run, f"{run}/ranking",
                         keys=["segment_id"])
    return result.rows


def write_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ranking text and read it back with line numbers.

    The ranking is written to a fresh folder, so the refusal to overwrite
    an existing one is exercised by :func:`run_ranking` itself.
    """
    run = fresh_dir(spark, "write-ranking")
    return read_ranking(spark, run_ranking(_records(spark, folder), run, f"{run}/ranking").text)


def rank_crawl_shards(spark: SparkSession, folder: str, max_files: int,
                      segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """The whole ranking over the first ``max_files`` shards of a segment.

    Fails before writing anything when ``max_files`` is below 1 or one of the
    shards is missing.
    """
    chosen = read_shards(_records(spark, folder), segment, max_files)
    run = fresh_dir(spark, "rank-shards")
    return run_ranking(chosen, run, f"{run}/ranking").rows


def rank_segment(spark: SparkSession, folder: str,
                 segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """The whole ranking over all shards of a segment; none may be missing."""
    last = _records(spark, folder).filter(F.col("segment_id") == segment) \
        .agg(F.max("shard")).first()[0]
    return rank_crawl_shards(spark, folder, -1 if last is None else last + 1, segment)
