"""Finding equal documents by progressive refinement.

Documents are compared by length first, then by a hash of their beginning, and
only those whose length and beginning occur more than once get a digest of
their full content. Texts that differ in white space alone are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import join_groups
from linkrank.session import checkpoint_root
from linkrank.sources.tables import read_table

#: Characters of a text that its beginning's hash covers.
PREFIX_CHARS = 256
#: Repeated (length, beginning) pairs are marked in this many slots. The marks
#: are broadcast, so the number bounds their size; a shared slot only causes a
#: digest that was not needed.
SLOTS = 1 << 20


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[str] = ()) -> DataFrame:
    """For each row of ``docs`` the equal document that stays.

    Returns the id, the ``carry`` columns, ``keep_id`` (the smallest id of the
    group), ``group_size`` and ``kept``. A null text equals an empty one. Rows
    that share an id are one document and stay or go together, though
    ``group_size`` counts them all; a null id stays only if the whole group
    has none.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col), *carry, normalised(F.col(text_col)).alias("_text"))
    size, beginning = F.length("_text"), F.xxhash64(F.substring("_text", 1, PREFIX_CHARS))
    slot = F.pmod(F.xxhash64("_size", "_beginning"), F.lit(SLOTS)).alias("_slot")

    repeated = (texts.groupBy(size.alias("_size"), beginning.alias("_beginning"))
                .count().where("count > 1").select(slot).distinct()
                .withColumn("_repeated", F.lit(True)))
    digest = F.when(F.col("_repeated"), F.sha2("_text", 256)).alias("_digest")
    rows = (texts.withColumns({"_size": size, "_beginning": beginning})
            .withColumn("_slot", slot)
            .join(F.broadcast(repeated), "_slot", "left")
            .select(id_col, *carry, digest).checkpoint())

    alike = rows.where(F.col("_digest").isNotNull())
    groups = alike.groupBy("_digest").agg(
        F.min(id_col).alias("keep_id"), F.count("*").alias("group_size")).checkpoint()
    alone = rows.where(F.col("_digest").isNull()).withColumns(
        {"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")})
    found = join_groups(alike, groups, "_digest", "group_size", rows.count())
    return found.unionByName(alone).select(
        id_col, *carry, "keep_id", "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal documents of the corpus, with the digest of every text."""
    docs = read_table(spark, sf_dir, "documents")
    hashed = docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))
    return exact_duplicates(hashed, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
