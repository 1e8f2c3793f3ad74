"""Ordering and row numbering without funnelling rows through one task.

A global ``row_number()`` window moves every row into a single partition. The
helpers here instead range-partition and sort the rows once, cut the lineage
with a reliable checkpoint (so the partition layout is fixed and survives
lost executors), and derive each row's position from its partition number,
its place inside the partition and per-partition row counts. The counts table
has one row per (partition, group) pair -- bounded by the number of
partitions plus the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

_LOCAL_BITS = 33


def sorted_checkpoint(df: DataFrame, order: Sequence[str],
                      groups: Sequence[str] = ()) -> DataFrame:
    """Rows range-partitioned and sorted by ``groups + order``, checkpointed."""
    checkpoint_root(df.sparkSession)
    keys = [*groups, *order]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys) \
        .checkpoint(eager=True)


def number_rows(ordered: DataFrame, name: str = "position",
                groups: Sequence[str] = ()) -> DataFrame:
    """Add 1-based positions to a frame from :func:`sorted_checkpoint`.

    Positions restart at 1 in every group. The frame's partitions must be in
    global order, which a checkpointed range sort guarantees.
    """
    groups = list(groups)
    mask = (1 << _LOCAL_BITS) - 1
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id()) \
        .withColumns({"_part": F.shiftright("_id", _LOCAL_BITS),
                      "_local": F.col("_id").bitwiseAND(F.lit(mask))})
    counts = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))) \
        .drop("_rows")
    return (tagged.join(offsets, ["_part", *groups])
            .withColumn(name, F.col("_before") + F.col("_local")
                        - F.col("_first") + 1)
            .drop("_id", "_part", "_local", "_first", "_before"))


def positioned(df: DataFrame, order: Sequence[str],
               groups: Sequence[str] = (), name: str = "position"
               ) -> tuple[DataFrame, DataFrame]:
    """Sort once and number rows; returns (sorted rows, numbered rows)."""
    ordered = sorted_checkpoint(df, order, groups)
    return ordered, number_rows(ordered, name, groups)


def one_row(*frames: DataFrame) -> DataFrame:
    """Place the columns of one-row aggregates side by side in one row.

    The frames must have distinct column names. They are stacked and folded
    with ``max``, which keeps each frame's single value, instead of being
    joined.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    names = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])
