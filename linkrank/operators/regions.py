"""Groups of pages that reach each other, and who reaches whom.

Both questions are answered by one distributed primitive, :func:`spread`:
every page learns the lowest label among the pages that lead to it. Only pages
whose label just fell send it on. The number of steps follows the longest
shortest path of the graph, not its size.

A *hop* is ``(back, src, dst)``. Each link gives two: one along the link, and
one against it with ``back`` true, so both directions spread in the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Writes a table of the run to shared storage and returns it read back.
Store = Callable[[DataFrame], DataFrame]


def both_ways(links: DataFrame) -> DataFrame:
    """The hops of ``links`` (src, dst)."""
    return links.select(F.lit(False).alias("back"), "src", "dst").union(
        links.select(F.lit(True), "dst", "src"))


def on_both_sides(pages: DataFrame) -> DataFrame:
    """Each page once per direction."""
    return pages.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))


def spread(labels: DataFrame, hops: DataFrame, store: Store) -> DataFrame:
    """Lower every label to the lowest one that reaches its page over hops.

    ``labels`` is (back, url, label, changed); rows with ``changed`` send first.
    """
    labels = store(labels.select("back", "url", "label", "changed"))
    hops = hops.withColumnRenamed("src", "url")
    while not labels.filter("changed").isEmpty():
        heard = (labels.filter("changed").join(hops, ["back", "url"])
                 .groupBy("back", F.col("dst").alias("url"))
                 .agg(F.min("label").alias("heard")))
        labels = store(labels.join(heard, ["back", "url"], "left").select(
            "back", "url", F.least("label", "heard").alias("label"),
            F.coalesce(F.col("heard") < F.col("label"), F.lit(False)).alias("changed")))
    return labels


def mutual_groups(pages: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """The group of every page: (url, group), named by its smallest url.

    Two pages are in one group if each reaches the other. A page is settled when
    the smallest url that reaches it is also the smallest that it reaches.
    Only links between pages that agree on both can lie inside a group still
    to be found, so the rest of the graph falls apart from round to round.
    """
    settled = []
    pages = pages.select("url")
    while not pages.isEmpty():
        start = on_both_sides(pages).withColumns(
            {"label": F.col("url"), "changed": F.lit(True)})
        ends = store(spread(start, both_ways(links), store).groupBy("url").agg(
            F.min(F.when(~F.col("back"), F.col("label"))).alias("first"),
            F.min(F.when(F.col("back"), F.col("label"))).alias("last")))
        settled.append(ends.filter("first = last").select("url", F.col("first").alias("group")))
        open_ends = ends.filter("first <> last")
        pages = open_ends.select("url")
        links = store(
            links.join(open_ends.withColumnRenamed("url", "src"), "src")
            .join(open_ends.withColumnRenamed("url", "dst"), ["dst", "first", "last"])
            .select("src", "dst"))
    return reduce(DataFrame.union, settled) if settled else \
        pages.select("url", F.col("url").alias("group"))


def regions(pages: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Place every page relative to the largest group, the core.

    Returns (url, group_url, group_pages, region): 'core', 'in' for pages that
    only lead to it, 'out' for pages that it only leads to, else 'apart'. Of
    equally large groups the one with the smallest url is the core.
    """
    groups = store(mutual_groups(pages, links, store))
    sizes = store(groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_pages")))
    core = sizes.orderBy(F.col("group_pages").desc(), "group").limit(1).select(
        "group", F.lit(0).alias("label"))
    start = on_both_sides(groups.join(core, "group", "left")).withColumns(
        {"label": F.coalesce("label", F.lit(1)), "changed": F.col("label").isNotNull()})
    reached = spread(start, both_ways(links), store).filter("label = 0").groupBy("url").agg(
        F.when(F.count(F.lit(1)) == 2, "core").when(F.max("back"), "in")
        .otherwise("out").alias("region"))
    return (groups.join(sizes, "group").join(reached, "url", "left")
            .select("url", F.col("group").alias("group_url"), "group_pages",
                    F.coalesce("region", F.lit("apart")).alias("region")))
