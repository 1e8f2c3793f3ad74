"""Finding documents that contain benchmark items.

Spaced seeds pick five words around each position by fixed masks that ignore
the words between, so a replaced word spoils few of them. Seeds of the corpus
are joined with those of the benchmark. Each hit lines an item up with the
document, and the share of equal words there decides. Where words were dropped or
added, those that stand in the same order count. Of a long item, a long stretch is
enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.tables import read_table

#: Word offsets of each seed. Together they find every item of 7 to 20 words in which
#: up to a fifth of the words was replaced. The last two are for items under 12 words.
MASKS = ((0, 2, 3, 4, 5), (0, 1, 2, 5, 6), (0, 1, 2, 3, 4), (0, 1, 2, 4, 7))
SHORTEST_ITEM = 7
#: Share of an item's words that must stand in the document, in order.
SIMILARITY = 0.8
#: Words of an item that are a leak by themselves if that share of them is in place.
#: Half of an item of 40 words is not one yet.
STRETCH_WORDS = 26
#: Benchmark words joined at once. Their seeds are broadcast, so this bounds
#: the memory; a larger benchmark is joined in several blocks.
BLOCK_WORDS = 1_000_000
#: Words of a document that are searched at once, or more where items are very long.
PIECE_WORDS = 1024


def lower_words(text: Column) -> Column:
    """A text's words in lower case."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))),
                            r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    return F.split(text, r"[\x20\x09-\x0D]+")


def hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def pieces(docs: DataFrame, longest: int) -> DataFrame:
    """Overlapping pieces of each document as (doc_id, first, words).

    Every stretch of twice ``longest`` words lies in one piece whole. All that is later
    held for a piece at once is bounded, however long the document.
    """
    size = max(PIECE_WORDS, 4 * longest)
    return (docs.select("doc_id", lower_words(F.col("text")).alias("all"))
            .select("doc_id", "all", F.explode(F.sequence(
                F.lit(0), F.size("all") - 1, F.lit(size - 2 * longest))).alias("first"))
            .select("doc_id", "first", hashes(F.slice("all", F.col("first") + 1, size)).alias("words")))


def picked(mask: int, at: Column) -> Column:
    """Hash of the words that a mask picks around a place of ``words``."""
    return F.xxhash64(F.lit(mask), *(F.get("words", at + offset) for offset in MASKS[mask]))


def seeds(frame: DataFrame) -> DataFrame:
    """A row for each mask at each word of ``words``: its ``seed`` and place ``at``."""
    return frame.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - 1))).select(
        "*", F.posexplode(F.array(*(picked(mask, F.col("at")) for mask in range(len(MASKS)))))
        .alias("mask", "seed"))


def seed_before() -> Column:
    """The seed of the same mask one place before."""
    return F.coalesce(*(F.when(F.col("mask") == mask, picked(mask, F.col("at") - 1))
                        for mask in range(len(MASKS))))


def in_order(words: Column, item: Column, start: Column, band: Column) -> Column:
    """How many words of ``item`` follow each other in ``words``, from near ``start``.

    Up to ``band`` words may be dropped or added on balance at any point. Place
    ``j`` of the state stands for ``j - band`` added words so far.
    """
    def step(best: Column, k: Column) -> Column:
        return F.transform(best, lambda _, j: F.greatest(
            F.array_max(F.slice(best, 1, j + 1)) + F.coalesce(
                (F.get(item, k) == F.get(words, start + k + j - band)).cast("int"), F.lit(0)),
            F.get(best, j + 1)))

    return F.array_max(F.aggregate(F.sequence(F.lit(0), F.size(item) - 1),
                                   F.array_repeat(F.lit(0), 2 * band + 1), step))


def find_leaks(docs: DataFrame, benchmark: DataFrame,
               similarity: float = SIMILARITY, stretch_words: int = STRETCH_WORDS) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``start`` (the item's first word in the
    document, from 0), ``n_words`` of the item and ``n_equal``, for the best
    place of each pair. At least ``similarity`` of the item's words, or of some
    ``stretch_words`` of them in a row, must be equal and in place. For the whole item
    it is enough that they are in order, with no more words dropped or added than
    may differ. Items of fewer than SHORTEST_ITEM words are too short to tell and
    never match. Null texts count as empty, and rows that share an id as one
    document or item.
    """
    items = (benchmark.where(F.col("text").isNotNull())
             .select("item_id", hashes(lower_words(F.col("text"))).alias("words"))
             .where(F.size("words") >= SHORTEST_ITEM).distinct())
    total, longest = items.agg(F.sum(F.size("words")), F.max(F.size("words"))).first()
    corpus = seeds(pieces(docs, longest or 1))
    blocks = (total or 0) // BLOCK_WORDS + 1
    start, least = F.col("start"), F.size("item") * similarity
    same = F.transform("item", lambda word, k: F.coalesce(
        (word == F.get("words", start + k)).cast("int"), F.lit(0)))

    def total_of(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda a, b: a + b)

    stretch = F.exists(F.sequence(F.lit(1), F.size("item")), lambda k: total_of(
        F.slice("same", k, stretch_words)) >= stretch_words * similarity)
    ordered = in_order(F.col("words"), F.col("item"), start,
                       F.floor(F.size("item") - least).cast("int"))

    def leaks(block: DataFrame) -> DataFrame:
        before, plain = seed_before(), picked(0, F.col("at"))
        probes = seeds(block).select(F.col("seed").alias("_seed"), "item_id", F.col("at").alias("_item_at"),
                                     before.alias("_before"), plain.alias("_plain"))
        # A hit right after another, or at a place where the first mask also hits, lines the
        # item up in the same way, so one will do. Else each place of a repeated word would be
        # tried with each of its places in the item.
        first = ((F.col("at") == 0) | (F.col("_item_at") == 0) | (before != F.col("_before"))) \
            & ((F.col("mask") == 0) | (plain != F.col("_plain")))
        return (corpus.join(F.broadcast(probes), (F.col("seed") == F.col("_seed")) & first)
                .join(F.broadcast(block.withColumnRenamed("words", "item")), "item_id")
                .withColumn("start", F.col("at") - F.col("_item_at"))
                .withColumn("same", same).withColumn("in_place", total_of(F.col("same")))
                .where(F.col("in_place") >= F.least(F.lit(len(MASKS[0])), least))
                .withColumn("n_equal", F.when(F.col("in_place") >= least, F.col("in_place"))
                            .otherwise(ordered))
                .where((F.col("n_equal") >= least) | stretch)
                .select("doc_id", "item_id", (F.col("first") + F.col("start")).alias("start"),
                        F.size("item").alias("n_words"), "n_equal",
                        F.when(F.col("in_place") >= least, 0)
                        .otherwise(-F.array_position("same", 1)).alias("lead")))

    found = reduce(DataFrame.unionByName, (
        leaks(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
        for block in range(blocks)))
    best = F.max(F.struct("n_equal", "lead", (-F.col("start")).alias("back"), "n_words"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("start"),
        "best.n_words", "best.n_equal")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    return find_leaks(read_table(spark, sf_dir, "documents"),
                      read_table(spark, sf_dir, "benchmark"))
