"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root


#: A key with over one in this many rows counts as hot, so there are fewer hot keys than this.
HOT_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join each row with the one row of ``groups`` for its ``key``.

    ``size`` counts a group's rows and ``total`` those of all. The few groups that are large
    are broadcast, so their rows stay where they are; the rest meet by a shuffle.
    """
    large = F.broadcast(groups.where(F.col(size) > total / HOT_SHARE))
    return rows.join(large, key).unionByName(
        rows.join(large.select(key), key, "left_anti").join(groups, key))


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to its smallest one.

    ``larger`` moves the neighbours above the node, otherwise those below it
    and the node itself. The smallest neighbour comes from a partial sum, so a
    node with very many links is never gathered in one place.
    """
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        ends = ends.unionByName(links.select(F.col("b").alias("node"),
                                             F.col("a").alias("other")))
    least = ends.groupBy("node").agg(F.min("other").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    moved = ends.join(least, "node")
    if larger:
        moved = moved.where(F.col("other") > F.col("node"))
    else:
        moved = moved.select("other", "least").unionByName(
            least.select(F.col("node").alias("other"), "least"))
    return moved.where(F.col("other") != F.col("least")) \
        .select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every linked node.

    ``links`` has two columns ``a`` and ``b`` of one sortable type, in either
    direction and with repeats. Rounds alternate between tying the larger and
    the smaller neighbours of each node to its smallest one, until nothing
    changes; their number grows with the logarithm of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state, before = None, ()
    while state != before:
        before = state
        stars = _stars(_stars(stars, larger=True), larger=False).checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.hash("a", "b")),
                          F.bit_xor(F.xxhash64("a", "b"))).first()
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
