"""Mining hard negatives for contrastive training from labelled vectors.

For each anchor the items of its own label that are most similar to it are its
positives. For each positive, the items of other labels that score almost as high,
but not higher, are hard negatives.

Vectors are whole numbers, so all scores are exact. Anchors and candidates meet in
tiles: every block of anchors meets every group of candidates in a task of its own.
A tile's scores come from Strassen's recursive multiplication. Each task keeps the
best few of what it saw, and those lists are merged by another sort and cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

#: Anchors and candidates that meet in one task, at most about this many of each.
ANCHOR_BLOCK = 16384
CANDIDATE_GROUP = 16384
#: Scores computed at once within a task.
TILE = 1 << 21
#: Matrices with a side of at most this are multiplied directly.
SMALLEST_SIDE = 32
#: Whole numbers below this are exact in double precision.
EXACT = 2 ** 53


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of small matrices, in doubles where these hold every sum."""
    bound = a.shape[1] * float(np.abs(a.astype(float)).max(initial=0)) \
        * float(np.abs(b.astype(float)).max(initial=0))
    if bound < EXACT:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's seven half-size products.

    Odd sides are padded with zeros. Sums and products wrap like 64-bit integers.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALLEST_SIDE:
        return _product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n], out[:m, n:] = p1 + p4 - p5 + p7, p3 + p5
    out[m:, :n], out[m:, n:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:rows, :columns]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, padded with zeros to ``width``."""
    flat = vectors.combine_chunks()
    sizes = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(flat), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat.flatten().to_numpy()
    return out


def _tiles(anchors: pa.Table, items: pa.Table):
    """Scores of all anchors against a slice of the items, in order of their ids.

    Yields the slice's ids, whether each pair shares its label, and the scores.
    """
    items = items.sort_by("id")
    width = max((len(v) for t in (anchors, items) for v in t["vector"]), default=0)
    left, labels = _matrix(anchors["vector"], width), anchors["label"].to_numpy()
    step = max(SMALLEST_SIDE, TILE // max(1, len(anchors)))
    for first in range(0, len(items), step):
        part = items.slice(first, step)
        yield (part["id"].to_numpy(), labels[:, None] == part["label"].to_numpy(),
               multiply(left, _matrix(part["vector"], width).T))


def _sorted_pairs(chosen: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, column and score of chosen pairs: by row, then score down, then column."""
    row, column = np.nonzero(chosen)
    score = scores[row, column]
    order = np.lexsort((column, -score, row))
    return row[order], column[order], score[order]


def _best_rows(group: np.ndarray, count: int) -> np.ndarray:
    """Which of the rows, sorted by group, are among the first ``count`` of theirs."""
    first = np.concatenate([[True], group[1:] != group[:-1]]) if len(group) else group > 0
    start = np.maximum.accumulate(np.where(first, np.arange(len(group)), 0))
    return np.arange(len(group)) - start < count


def _positives(anchors: pa.Table, items: pa.Table, count: int) -> pa.Table:
    """The best ``count`` items of each anchor's label in each tile."""
    ids, found = anchors["id"].to_numpy(), []
    for item, same, scores in _tiles(anchors, items):
        same &= ids[:, None] != item
        if scores.shape[1] > count:
            # Only scores that reach the row's count-th best are sorted.
            least = np.where(same, scores, np.iinfo(np.int64).min)
            same &= scores >= np.partition(least, -count, axis=1)[:, -count, None]
        row, column, score = _sorted_pairs(same, scores)
        best = _best_rows(row, count)
        found.append((ids[row[best]], item[column[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(columns, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, items: pa.Table, count: int, percent: int) -> pa.Table:
    """The best ``count`` items of other labels in each positive's window, in each tile."""
    ids, lists = anchors["id"].to_numpy(), anchors["positives"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    positive, high = (lists.flatten().field(n).to_numpy() for n in ("positive_id", "positive_score"))
    # The least whole number that is ``percent`` of the positive's score.
    low = high - high // 100 * (100 - percent) - high % 100 * (100 - percent) // 100
    floor, roof = np.full(len(ids), np.iinfo(np.int64).max), np.full(len(ids), np.iinfo(np.int64).min)
    np.minimum.at(floor, owner, low)
    np.maximum.at(roof, owner, high)
    found = []
    for item, same, scores in _tiles(anchors, items):
        row, column, score = _sorted_pairs(
            ~same & (scores >= floor[:, None]) & (scores <= roof[:, None]), scores)
        # Of each anchor's run, a positive's window starts at the first score not above its own.
        runs = np.searchsorted(row, np.arange(len(ids) + 1))
        start = np.array([a + np.searchsorted(-score[a:b], -h) for a, b, h in
                          zip(runs[owner], runs[owner + 1], high)], np.int64)
        at = start[:, None] + np.arange(count)
        fits = at < runs[owner + 1][:, None]
        at = np.where(fits, at, 0)
        fits &= (score[at] >= low[:, None]) if len(score) else False
        which, place = np.nonzero(fits)
        chosen = at[which, place]
        found.append((ids[owner[which]], positive[which], high[which],
                      item[column[chosen]], score[chosen]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
    return pa.table(columns, ["anchor_id", "positive_id", "positive_score",
                              "negative_id", "negative_score"])


def whole_vectors(rows: DataFrame, scale: int, id_col: str = "vec_id", label_col: str = "label",
                  vector_col: str = "embedding") -> DataFrame:
    """Usable rows as (id, label, vector): each component is ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a null, infinite or NaN component, are
    left out. Of rows that share an id the one with the smallest (label, vector) counts.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
                       & F.col(vector_col).isNotNull() & usable)
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"),
                                whole.alias("vector"))).alias("row"))
            .select("id", "row.*"))


def hard_negatives(items: DataFrame, is_anchor, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its positives.

    ``items`` is (id, label, vector) as from :func:`whole_vectors`, with unique ids;
    ``is_anchor`` is a condition on ``id``. An anchor's positives are the ``positives``
    other items of its label with the highest inner products. The negatives of a
    positive have another label and at least ``percent`` per cent of its score, but no
    more than that score; higher scores come first, then smaller ids. Vectors of unequal
    length are filled up with zeros. Scores beyond 64 bits wrap.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    checkpoint_root(items.sparkSession)
    items = items.select("id", "label", "vector").checkpoint()
    count, chosen = items.agg(F.count("*"), F.count_if(is_anchor)).first()
    blocks = chosen // ANCHOR_BLOCK + 1
    # A small table is spread over all cores.
    groups = max(count // CANDIDATE_GROUP + 1, items.sparkSession.sparkContext.defaultParallelism)

    def dealt(frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int):
        """Deal rows to their part and copy them to every part of the other side."""
        # New names for the columns, as both sides come from the same table.
        return frame.select(*(F.col(name).alias(name) for name in frame.columns),
                            F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))

    anchors = items.where(is_anchor)
    candidates = dealt(items, "group", groups, "block", blocks).groupBy("block", "group")

    def meet(left: DataFrame, keep, schema: str) -> DataFrame:
        return dealt(left, "block", blocks, "group", groups).groupBy("block", "group") \
            .cogroup(candidates).applyInArrow(keep, schema)

    def merged(lists: DataFrame, keys: list[str], kind: str, most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    pairs = merged(meet(anchors, lambda a, b: _positives(a, b, positives),
                        "anchor_id long, positive_id long, positive_score long"),
                   ["anchor_id"], "positive", positives)
    lists = pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.join(lists, "id"), lambda a, b: _negatives(a, b, negatives, percent),
                 "anchor_id long, positive_id long, positive_score long, "
                 "negative_id long, negative_score long")
    return merged(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
