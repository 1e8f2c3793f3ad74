"""Grouping nearly equal documents by SimHash fingerprints.

Fingerprints of at most ``max_bits`` differing bits are linked. They are found
by a generalised pigeonhole search: the 64 bits are split into partitions of
correlated bits, and each partition gets its own threshold. With thresholds
that sum to ``max_bits`` less the number of partitions plus one, two linked
fingerprints are within the threshold of at least one partition. The
thresholds that promise the fewest candidates are found by dynamic programming
on the corpus's own counts. Every candidate is then checked on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkrank.llm.components import connected_components
from linkrank.llm.texts import map_texts
from linkrank.session import checkpoint_root
from linkrank.sources.tables import read_table

BITS = 64
PARTITIONS = 3
#: A bucket with more fingerprints than this is compared in pairs of blocks.
BLOCK = 50_000
_HASH_SEED = 42


def fingerprint(text: str, words: int = 4) -> int:
    """SimHash of a text's word shingles: bits that over half their hashes set.

    Letters A to Z count as lower case. A text of fewer words is one shingle;
    one without words has fingerprint 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    data = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens]) - 1
    starts = np.append(0, ends[:-1] + 1)
    count = max(1, len(tokens) - words + 1)
    hashes = np.array([xxh64_intdigest(data[a:b], _HASH_SEED) for a, b in zip(
        starts[:count].tolist(), ends[-count:].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _fingerprints(texts: list[str], words: int) -> list:
    return [[fingerprint(text, words) for text in texts]]


def bit_groups(together: np.ndarray, groups: int = PARTITIONS) -> list[int]:
    """Masks of equally large groups of correlated bits.

    ``together[i, j]`` counts fingerprints with both bits set, and the last row
    and column those with one; the corner counts all.
    """
    total = max(1.0, float(together[-1, -1]))
    share = together[-1, :-1] / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together[:-1, :-1] / total - np.outer(share, share)) \
        / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, masks = list(range(BITS)), []
    for left in range(groups, 0, -1):
        size = len(free) // left
        group = [max(free, key=lambda bit: related[bit, free].max())]
        while len(group) < size:
            group.append(max((bit for bit in free if bit not in group),
                             key=lambda bit: related[bit, group].sum()))
        free = [bit for bit in free if bit not in group]
        masks.append(sum(1 << bit for bit in group))
    return masks


def thresholds(masks: list[int], pairs: list[float], rows: int,
               max_bits: int) -> list[int]:
    """Threshold of each partition (-1: not searched) with the least work.

    ``pairs`` has the pairs of fingerprints that agree on each partition. Work
    is the number of keys to probe and of candidates to check.
    """
    best = {0: (0.0, [])}
    for mask, equal in zip(masks, pairs):
        width, grown = mask.bit_count(), {}
        for spent, (cost, chosen) in best.items():
            for more in range(max_bits + 2 - spent):
                ball = sum(comb(width, k) for k in range(more))
                work = cost + ball * (rows + equal)
                if work < grown.get(spent + more, (inf,))[0]:
                    grown[spent + more] = work, [*chosen, more - 1]
        best = grown
    return best[max_bits + 1][1]


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS + 1, BITS + 1))
    for batch in batches:
        data = np.ascontiguousarray(batch.column(0).to_numpy())
        bits = np.unpackbits(data.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits = np.append(bits, np.ones((len(bits), 1)), 1).astype(np.float32)
        total += bits.T @ bits
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "n"])


def _probe(batches: Iterator[pa.RecordBatch],
           flips: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under every key of its partitions' neighbourhoods."""
    for batch in batches:
        node, prints = batch.column(0), batch.column(1).to_numpy()
        for part, (mask, flip) in enumerate(flips):
            keys = ((prints & np.int64(mask))[:, None] ^ flip[None]).ravel()
            at = pa.array(np.repeat(np.arange(len(prints)), len(flip)))
            yield pa.RecordBatch.from_arrays(
                [node.take(at), batch.column(1).take(at),
                 pa.array(np.full(len(keys), part, np.int32)), pa.array(keys)],
                names=["node", "fingerprint", "part", "key"])


def linked(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links that connect all near fingerprints of equal keys.

    ``key`` is sorted. Each group is searched from one row outwards, so near
    copies are tied to the row that found them and not to each other.
    """
    edges = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else key
    sizes = np.diff(np.append(edges, len(key)))
    left, right = [], []
    small = np.repeat(sizes <= 16, sizes)
    for step in range(1, min(16, int(sizes.max(initial=1)))):
        near = (key[step:] == key[:-step]) & small[step:] & (
            np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits)
        left.append(np.flatnonzero(near))
        right.append(left[-1] + step)
    for first, size in zip(edges[sizes > 16], sizes[sizes > 16]):
        open_rows = np.arange(first, first + size)
        while len(open_rows):
            frontier, open_rows = [open_rows[0]], open_rows[1:]
            while frontier and len(open_rows):
                row = frontier.pop()
                near = np.bitwise_count(prints[open_rows] ^ prints[row]) <= max_bits
                found, open_rows = open_rows[near], open_rows[~near]
                left.append(np.full(len(found), row))
                right.append(found)
                frontier.extend(found.tolist())
    return (np.concatenate(left), np.concatenate(right)) if left else (key[:0], key[:0])


def _links(table: pa.Table, max_bits: int) -> pa.Table:
    key, prints = (np.ascontiguousarray(table[c].to_numpy()).view(np.uint64)
                   for c in ("key", "fingerprint"))
    order = np.argsort(key)
    a, b = linked(key[order], prints[order], max_bits)
    nodes = table["node"]
    return pa.table({"a": nodes.take(pa.array(order[a])), "b": nodes.take(pa.array(order[b]))})


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within max_bits.

    ``nodes`` has a ``node`` for each distinct ``fingerprint``.
    """
    spark = nodes.sparkSession
    cells = nodes.select("fingerprint").mapInArrow(_together, "cell long, n double") \
        .groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros((BITS + 1) ** 2)
    together[cells["cell"]] = cells["n"]
    rows = int(together[-1])
    masks = bit_groups(together.reshape(BITS + 1, BITS + 1))
    signed = [int(np.uint64(mask).astype(np.int64)) for mask in masks]
    counts = (nodes.select(F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed))).alias("part", "key"))
        .groupBy("part", "key").count()
        .groupBy("part").agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2)))
    equal = dict(counts.collect())
    limits = thresholds(masks, [equal.get(p, 0.0) + rows ** 2 / 2.0 ** (mask.bit_count() + 1)
                                for p, mask in enumerate(masks)], rows, max_bits)
    flips = [(mask, np.array([sum(1 << bit for bit in bits) for k in range(limit + 1)
                              for bits in combinations(
                                  [b for b in range(BITS) if masks[p] >> b & 1], k)],
                             np.uint64).astype(np.int64))
             for p, (mask, limit) in enumerate(zip(signed, limits)) if limit >= 0]

    probes = nodes.select("node", "fingerprint").mapInArrow(
        partial(_probe, flips=flips),
        f"node {nodes.schema['node'].dataType.simpleString()}, fingerprint long, part int, key long")
    probes = probes.withColumn("key", F.xxhash64("part", "key")).drop("part")
    large = probes.groupBy("key").count().where(F.col("count") > BLOCK) \
        .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).checkpoint()
    if not large.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        probes = probes.join(large, "key", "left").withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))) \
            .withColumn("key", F.when(F.col("blocks").isNull(), F.col("key")).otherwise(
                F.xxhash64("key", F.least(own, "other"), F.greatest(own, "other"))))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (probes.groupBy(F.pmod("key", F.lit(4 * slots)).alias("slot"))
            .applyInArrow(lambda table: _links(table, max_bits),
                          "a {0}, b {0}".format(nodes.schema["node"].dataType.simpleString())))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    ``component_id`` is the smallest id that the document reaches over links
    of at most ``max_bits`` differing bits, itself included. Empty and null
    texts share fingerprint 0 and so form a group. Rows with a null id link to
    nothing and have a null component.
    """
    checkpoint_root(docs.sparkSession)
    prints = map_texts(docs, partial(_fingerprints, words=words),
                       "fingerprint long").checkpoint()
    nodes = prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint") \
        .agg(F.min("doc_id").alias("node")).checkpoint()
    groups = nodes.join(connected_components(near_links(nodes, max_bits)), "node", "left") \
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents, fingerprints as 16 hex digits."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
