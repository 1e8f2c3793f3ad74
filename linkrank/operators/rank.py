"""Damped link ranking over a normalised edge table.

Ranking never touches link arrays. Its inputs are

* ``targets`` -- the ranked pages, ``keys + (url,)``;
* ``edges``   -- ``keys + (src, dst, weight)``: for every ranked source and
  every ranked target it links to, the fraction of the source's rank sent
  along those links (occurrences over divisor, or +Infinity where the
  original job divides by zero);
* ``ranks``   -- ``keys + (url, rank)``.

``keys`` are optional partition columns (a run id, a segment id) so that many
independent graphs are ranked by one job with no per-group driver loop.

One step is a join of edges with ranks on the source, a sum per target (the
partial aggregate absorbs targets with huge in-degree) and a left join back to
the targets so pages nobody links to keep the floor ``1 - damping``. The loop
only ever carries the rank table forward; pages and edges stay fixed, so the
plan does not grow with the number of iterations, and each iteration is
written to shared storage and read back, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank import DAMPING

INFINITY = float("inf")


def floor_rank(damping: float) -> float:
    """``1 - damping`` without binary noise (0.15, not 0.15000000000000002)."""
    return round(1.0 - damping, 12)


def share_weight(n: Column, divisor: Column) -> Column:
    """Rank fraction a source sends over ``n`` links; +Infinity for divisor 0."""
    return F.when(divisor == 0, F.lit(INFINITY)).otherwise(
        n.cast("double") / divisor.cast("double"))


def weighted_edges(counts: DataFrame, sources: DataFrame, targets: DataFrame,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Edges between ranked pages with their share weight.

    ``counts`` is ``keys + (src, dst, n)``; ``sources`` is
    ``keys + (url, divisor)`` for ranked pages; ``targets`` is
    ``keys + (url,)``. Links to unranked URLs are dropped here, once, after
    the divisor was fixed; a semi-join keeps the edge table lean for every
    later iteration.
    """
    keys = list(keys)
    src = sources.select(*keys, F.col("url").alias("src"), "divisor")
    dst = targets.select(*keys, F.col("url").alias("dst"))
    return (counts.join(src, keys + ["src"])
            .join(dst, keys + ["dst"], "left_semi")
            .select(*keys, "src", "dst",
                    share_weight(F.col("n"), F.col("divisor")).alias("weight")))


def step(ranks: DataFrame, edges: DataFrame, targets: DataFrame,
         damping: float = DAMPING, keys: Sequence[str] = ()) -> DataFrame:
    """One synchronous ranking step: ``(1 - d) + d * inbound``."""
    keys = list(keys)
    sent = ranks.select(*keys, F.col("url").alias("src"), "rank")
    weight = F.col("weight")
    share = F.when(weight == F.lit(INFINITY), F.lit(INFINITY)) \
        .otherwise(F.col("rank") * weight)
    inbound = (edges.join(sent, keys + ["src"])
               .groupBy(*keys, F.col("dst").alias("url"))
               .agg(F.sum(share).alias("inbound")))
    return (targets.select(*keys, "url").join(inbound, keys + ["url"], "left")
            .select(*keys, "url",
                    (F.lit(floor_rank(damping)) + F.lit(damping) *
                     F.coalesce("inbound", F.lit(0.0))).alias("rank")))


Store = Callable[[int, DataFrame], DataFrame]


def iterate(ranks: DataFrame, edges: DataFrame, targets: DataFrame,
            iterations: int, store: Store, damping: float = DAMPING,
            keys: Sequence[str] = (), first: int = 1,
            active: Callable[[int], Column] | None = None) -> DataFrame:
    """Run ``iterations`` steps, numbered from ``first``.

    ``store(k, df)`` must persist the state of step ``k`` reliably and return
    it read back; it is where snapshots are written. ``active(k)``, when
    given, is a condition on the key columns: only groups where it holds
    take step ``k`` (and only their rows reach ``store``); the others keep
    their rank. This resumes runs that stopped at different iterations in
    one job.
    """
    if iterations < 0:
        raise ValueError("iterations must be at least 0")
    keys = list(keys)
    for k in range(first, first + iterations):
        if active is None:
            ranks = store(k, step(ranks, edges, targets, damping, keys))
            continue
        on = active(k)
        moved = store(k, step(ranks.filter(on), edges.filter(on),
                              targets.filter(on), damping, keys))
        ranks = moved.unionByName(ranks.filter(~on))
    return ranks


def mass_terms(ranks: DataFrame, sources: DataFrame,
               lost: DataFrame) -> DataFrame:
    """Rank totals of one state in one row.

    ``sources`` is (url, divisor) for ranked pages and ``lost`` is
    (src, n): per source, the link occurrences whose target is not a ranked
    page. Returns ranked_pages, rank_sum, dangling_rank (rank on pages with
    no links) and lost_share (rank sent to targets that are not pages).
    """
    held = ranks.join(sources, "url").select(
        F.lit(1).alias("page"), "rank",
        F.when(F.col("divisor") == 0, F.col("rank")).alias("dangling"),
        F.lit(None).cast("double").alias("lost"))
    sent = (lost.join(ranks.select(F.col("url").alias("src"), "rank"), "src")
            .join(sources.select(F.col("url").alias("src"), "divisor"), "src")
            .select(F.lit(0).alias("page"),
                    F.lit(None).cast("double").alias("rank"),
                    F.lit(None).cast("double").alias("dangling"),
                    (F.col("rank") * share_weight(F.col("n"), F.col("divisor")))
                    .alias("lost")))
    return held.unionByName(sent).agg(
        F.sum("page").alias("ranked_pages"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
        F.coalesce(F.sum("dangling"), F.lit(0.0)).alias("dangling_rank"),
        F.coalesce(F.sum("lost"), F.lit(0.0)).alias("lost_share"))


def change_terms(previous: DataFrame, current: DataFrame) -> DataFrame:
    """How far ranks moved in one step: max, L1 and pages changed."""
    moved = current.join(
        previous.select("url", F.col("rank").alias("before")), "url")
    delta = F.abs(F.col("rank") - F.col("before"))
    return moved.agg(
        F.coalesce(F.max(delta), F.lit(0.0)).alias("max_abs_change"),
        F.coalesce(F.sum(delta), F.lit(0.0)).alias("l1_change"),
        F.count_if(delta > F.lit(1e-9) * F.col("before"))
        .alias("pages_changed"))
