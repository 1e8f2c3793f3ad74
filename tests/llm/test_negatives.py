"""Hard negatives against plain sorting, and exact products against numpy's."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, block string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 131), (65, 33, 200), (0, 5, 7)])
def test_products_are_exact(shape):
    chance = np.random.default_rng(1)
    rows, inner, columns = shape
    for most in (300, 2 ** 40, 2 ** 62):  # the last two need and overflow 64 bits
        a = chance.integers(-most, most, (rows, inner))
        b = chance.integers(-most, most, (inner, columns))
        assert (negatives.multiply(a, b) == a @ b).all()


def plain(rows, positives, count, percent):
    """The same answer by sorting every anchor's scores."""
    items = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows]
    found = set()
    for anchor, label, vector in (item for item in items if item[0] % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, k) for i, k, v in items)
        for high, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fitting = [s for s in scored if s[2] != label and
                       percent * -high <= 100 * -s[0] <= 100 * -high]
            found |= {(anchor, positive, rank, i, -high, -score)
                      for rank, (score, i, _) in enumerate(fitting[:count], 1)}
    return found


@pytest.mark.parametrize("block, group, tile", [(1000, 1000, 1 << 20), (7, 30, 100)])
def test_hard_negatives_against_sorting(spark, monkeypatch, block, group, tile):
    for name, value in (("ANCHOR_BLOCK", block), ("CANDIDATE_GROUP", group), ("TILE", tile)):
        monkeypatch.setattr(negatives, name, value)
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + chance.normal(size=6) / 4).round(1).tolist(), int(chance.integers(0, 3)))
            for i in range(150)]
    rows += [(200 + i, rows[5][1], i % 3) for i in range(30)]  # many equal vectors
    rows += [(300, [1.0, 2.0], 1), (305, [], 0)]  # filled up with zeros
    unusable = [(None, rows[0][1], 1), (400, None, 1), (405, rows[0][1], None), (410, [1.0, None], 1),
                (415, [math.nan], 1), (420, [math.inf, 1.0], 1)]
    table = spark.createDataFrame([(*row, "clash", 1, "clash") for row in [*rows, *unusable, rows[0]]],
                                  SCHEMA)
    items = negatives.whole_vectors(table, 256)
    # Small partitions stay apart, as those of a large table do.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = negatives.hard_negatives(items, F.col("id") % 5 == 0, 4, 3, 90).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    padded = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(padded, 4, 3, 90)
    assert len(found) > 100
    assert negatives.hard_negatives(items.limit(0), F.col("id") % 5 == 0).isEmpty()
