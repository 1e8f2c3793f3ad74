"""Groups of pages with nearly the same links, as in link farms and mirrored sites.

Two pages are alike if the targets that both have are at least a given share of those that
at least one has. The result is exact, and no two pages are compared without need:

* Pages with equal targets become one *set* before anything is compared.
* Alike sets share one of their rarest targets: of ``n`` targets, one of the first
  ``n - share * n + 1``. Only sets that meet at such a target are compared.
* At the first target where two alike sets meet, enough targets have to follow in both.
  Also, few bits differ between the bit maps of their targets. Other pairs are dropped
  where they meet, before any row is sent for them.
* The pages of a farm all meet at the same targets. So a few sets are compared with the
  others first, and those found alike form a group. Later rounds take ever more sets, the
  last one all, but compare only sets of different groups.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.regions import Store, both_ways, spread

#: Sets taken at the busiest target in the first round, and their growth from round to round.
FIRST_TAKEN, GROWTH = 4, 8


def page_sets(links: DataFrame) -> DataFrame:
    """(url, targets, a, b, low, high) of every page: pages agree on all but the url if their targets do.

    ``low`` and ``high`` are a map of 128 bits, in which every target turns one bit over.
    """
    digest = F.xxhash64(F.lit("b"), "target")
    bit = F.expr("shiftleft(1L, CAST(digest & 63 AS INT))")
    return links.withColumn("digest", digest).groupBy("url").agg(
        F.count(F.lit(1)).alias("targets"), F.bit_xor(F.xxhash64("target")).alias("a"),
        F.bit_xor("digest").alias("b"),
        F.bit_xor(F.when(F.expr("digest & 64 = 0"), bit).otherwise(0)).alias("low"),
        F.bit_xor(F.when(F.expr("digest & 64 = 0"), 0).otherwise(bit)).alias("high"))


def meeting_places(sets: DataFrame, share: Fraction) -> DataFrame:
    """(target, url, targets, place, low, high, pick) for those targets at which sets have to be compared.

    ``pick`` is a fixed number from 0 to 1 that decides in which round a set is taken.
    """
    rare_first = Window.partitionBy("url").orderBy("owners", "target")
    owners = sets.groupBy("target").agg(F.count(F.lit(1)).alias("owners"))
    needed = F.expr(f"({share.numerator} * targets + {share.denominator - 1}) div {share.denominator}")
    return (sets.join(owners, "target").withColumn("place", F.row_number().over(rare_first))
            .where((F.col("place") <= F.col("targets") - needed + 1) & (F.col("owners") > 1))
            .select("target", "url", "targets", "place", "low", "high",
                    (F.xxhash64("url").bitwiseAND(2 ** 32 - 1) / 2 ** 32).alias("pick")))


def pairs_to_compare(met: DataFrame, taken, share: Fraction) -> DataFrame:
    """Pairs of sets of different groups that meet at a target, one of the two being ``taken``.

    The largest group at each target is not taken from: all others are compared with it.
    """
    largest = (met.groupBy("target", "group").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("target").agg(F.max_by("group", F.struct("n", "group")).alias("largest")))
    columns = "url", "targets", "group", "place", "low", "high"
    one = met.where(taken).join(largest, "target").where("group <> largest").select(
        "target", *(F.col(name).alias(f"{name}1") for name in columns))
    other = met.select("target", *(F.col(name).alias(f"{name}2") for name in columns))
    smaller, larger = F.least("targets1", "targets2"), F.greatest("targets1", "targets2")
    # Alike sets have at least this many targets in common, times ``parts``.
    total, parts = F.col("targets1") + F.col("targets2"), share.numerator + share.denominator
    needed = total * share.numerator
    ahead = F.expr("1 + least(targets1 - place1, targets2 - place2)")
    differ = F.expr("bit_count(low1 ^ low2) + bit_count(high1 ^ high2)")
    return (one.join(other, "target")
            .where((F.col("group1") != F.col("group2"))
                   & (smaller * share.denominator >= larger * share.numerator)
                   & (ahead * parts >= needed) & ((total - differ) * parts >= 2 * needed))
            .select("url1", "targets1", "group1", "url2", "targets2", "group2").distinct())


def alike(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Those of ``pairs`` whose common targets are at least ``share`` of all their targets."""
    mine = sets.select(F.col("url").alias("url1"), "target")
    others = sets.select(F.col("url").alias("url2"), "target")
    either = F.col("targets1") + F.col("targets2") - F.col("both")
    return (pairs.join(mine, "url1").join(others, ["url2", "target"])
            .groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("both"))
            .where(F.col("both") * share.denominator >= either * share.numerator))


def farms(links: DataFrame, share: float, store: Store) -> DataFrame:
    """(url, group_url, group_pages, targets) for the pages of every group of two or more.

    ``links`` holds distinct (url, target) pairs, texts or numbers. A group is joined by chains
    of alike pages and named by its smallest url.
    """
    part = Fraction(str(share))
    if not 0 < part <= 1:
        raise ValueError("share must be above 0 and at most 1")
    pages = store(page_sets(links))
    content = ["targets", "a", "b", "low", "high"]
    classes = store(pages.groupBy(content).agg(F.min("url").alias("first")))
    sets = store(links.join(classes.select(F.col("first").alias("url"), "targets", "low", "high"), "url"))
    places = store(meeting_places(sets, part))
    busiest = places.groupBy("target").count().agg(F.max("count")).first()[0] or 0
    groups = store(classes.select(F.col("first").alias("url"), F.col("first").alias("group")))
    taken = FIRST_TAKEN
    while busiest:
        pairs = pairs_to_compare(places.join(groups, "url"), F.col("pick") * busiest < taken, part)
        found = store(alike(pairs, sets, part).select(
            F.col("group1").alias("src"), F.col("group2").alias("dst")).distinct())
        hops = both_ways(found).select(F.lit(False).alias("back"), "src", "dst").distinct()
        start = hops.select("back", F.col("src").alias("url")).distinct().withColumns(
            {"label": F.col("url"), "changed": F.lit(True)})
        joined = spread(start, hops, store).select(F.col("url").alias("group"), "label")
        groups = store(groups.join(joined, "group", "left").select(
            "url", F.coalesce("label", "group").alias("group")))
        if taken >= busiest:
            break
        taken *= GROWTH
    members = store(pages.join(classes, content).join(
        groups.withColumnRenamed("url", "first"), "first").select(
            "url", F.col("group").alias("group_url"), "targets"))
    sizes = members.groupBy("group_url").agg(F.count(F.lit(1)).alias("group_pages"))
    return members.join(sizes.where("group_pages > 1"), "group_url").select(
        "url", "group_url", "group_pages", "targets")
