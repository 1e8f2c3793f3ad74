"""Communities: groups of nodes that link among themselves more than to others.

Groups are sought for high *modularity*: the share of all weight that lies inside groups,
less the share that would if links were dealt at random between nodes of the same weights.
Every node starts alone and moves to the group next to it that raises modularity most. All
nodes decide at once, but in each step only half of them, chosen by hash, may move, so two
neighbours do not swap places for ever. Once few want to move, each group becomes one node
of a smaller graph, and the search goes on there.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.regions import Store, spread

#: Moving ends once at most this share of nodes wants to, or after so many steps.
SETTLED, MOST_STEPS = 0.01, 12
#: Gains below this share of a node's weight are rounding errors.
ROUNDING = 1e-9


def _weighted(links: DataFrame, state: DataFrame) -> DataFrame:
    """``links`` with the weight of their source, which stays while nodes move."""
    return links.join(state.select(F.col("url").alias("src"), "weight"), "src")


def _choices(state: DataFrame, links: DataFrame, total: int) -> DataFrame:
    """(url, group, weight, best, gains): each node's group and the best one for it, ties by name.

    Every link learns the group of its target with that group's weight, and so all that a choice
    needs. Links are summed twice, per group nearby and per node, and meet no other table.
    """
    groups = state.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    members = state.join(groups, "group").withColumnRenamed("group", "near")
    near = links.join(members.select(F.col("url").alias("dst"), "near", "group_weight"), "dst") \
        .select(F.col("src").alias("url"), "weight", "near", "group_weight", "n", F.lit(False).alias("here"))
    stay = members.select("url", "weight", "near", "group_weight", F.lit(0).cast("long").alias("n"),
                          F.lit(True).alias("here"))
    shared = near.union(stay).groupBy("url", "weight", "near", "group_weight") \
        .agg(F.sum("n").alias("n"), F.bool_or("here").alias("here"))
    here = F.col("here")
    others = F.col("group_weight") - F.when(here, F.col("weight")).otherwise(0)
    return (shared.withColumn("loss", F.col("weight") * others / F.lit(float(total)) - F.col("n"))
            .groupBy("url", "weight")
            .agg(F.min(F.struct("loss", "near")).alias("best"), F.max(F.when(here, F.col("loss"))).alias("now"),
                 F.max(F.when(here, F.col("near"))).alias("group"))
            .select("url", "group", "weight", F.col("best.near").alias("best"),
                    (F.col("now") - F.col("best.loss") > F.col("weight") * ROUNDING).alias("gains")))


def _move(state: DataFrame, links: DataFrame, total: int, steps, store: Store) -> DataFrame:
    """Let nodes (url, group, weight) change groups until few want to."""
    for _ in range(MOST_STEPS):
        step = next(steps)
        chosen = store(_choices(state, links, total))
        wish, nodes = chosen.agg(F.count_if("gains"), F.count(F.lit(1))).first()
        if wish == 0:
            break
        may = F.col("gains") & (F.xxhash64("url", F.lit(step)) % 2 == 0)
        state = chosen.select("url", F.when(may, F.col("best")).otherwise(F.col("group")).alias("group"), "weight")
        if wish <= nodes * SETTLED:
            break
    return state


def communities(nodes: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """(url, community, size) of every node, each community named by its smallest url.

    ``links`` is (src, dst, n) between different nodes, each pair both ways round with the
    same weight. Every community hangs together, and a node without links is alone.
    """
    total = links.agg(F.sum("n")).first()[0]
    members = nodes.select("url", F.col("url").alias("group"))
    state = store(links.groupBy(F.col("src").alias("url")).agg(F.sum("n").alias("weight"))
                  .select("url", F.col("url").alias("group"), "weight"))
    level, steps = store(_weighted(links, state)), count()
    while total:
        state = _move(state, level, total, steps, store)
        if state.where("url <> group").isEmpty():
            break
        to = state.select("url", F.col("group").alias("to"))
        members = store(members.join(to.withColumnRenamed("url", "group"), "group", "left")
                        .select("url", F.coalesce("to", "group").alias("group")))
        between = level.join(to.toDF("src", "src_to"), "src").join(to.toDF("dst", "dst_to"), "dst") \
            .where("src_to <> dst_to").groupBy(F.col("src_to").alias("src"), F.col("dst_to").alias("dst")) \
            .agg(F.sum("n").alias("n"))
        state = store(state.groupBy("group").agg(F.sum("weight").alias("weight"))
                      .select(F.col("group").alias("url"), "group", "weight"))
        level = store(_weighted(between, state))
    # A group can lose the node that held it together; its parts are better off alone.
    inside = store(links.join(members.toDF("src", "of_src"), "src").join(members.toDF("dst", "of_dst"), "dst")
                   .where("of_src = of_dst").select(F.lit(False).alias("back"), "src", "dst"))
    parts = spread(members.select(F.lit(False).alias("back"), "url", F.col("url").alias("label"),
                                  F.lit(True).alias("changed")), inside, store)
    sizes = parts.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return parts.join(sizes, "label").select("url", F.col("label").alias("community"), "size")
