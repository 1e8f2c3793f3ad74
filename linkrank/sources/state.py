"""Rank-state and ranking text files.

A rank-state line is ``url TAB rank TAB links`` where ``links`` is every
target followed by a comma (a page without links ends with the tab). A
ranking line is ``rank TAB url``. Both are plain text without a header, so
the jobs that wrote them and the jobs that read them agree on nothing but the
line layout.

Reading is table work: lines are split with built-in string functions, bad
lines are set aside with the reason, and repeated or contradicting lines of
one snapshot are resolved with one aggregate per (snapshot, url).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import rank_text
from linkrank.operators.order import number_rows, sorted_checkpoint

# A rank is a decimal number with optional sign and exponent, or Infinity.
RANK_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)\z"

# Characters that a line cannot carry inside a url, and inside a link.
_ENDS_URL, _ENDS_LINK = "[\t\n\r]", "[\t\n\r,]"


def split_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split state lines at their first two tabs.

    Adds ``url``, ``rank_text`` and ``links_text`` (null when the line has
    no second tab) and ``reason``: null for a readable line, 'shape' when
    the line has no tab and 'rank' when the rank text is not a number.
    """
    text = F.col(line)
    first = F.instr(text, "\t")
    rest = F.substring(text, first + 1, 1 << 30)
    second = F.instr(rest, "\t")
    rank_part = F.when(second > 0, F.substring(rest, 1, second - 1)) \
        .otherwise(rest)
    return lines.withColumns({
        "url": F.when(first > 0, F.substring(text, 1, first - 1)),
        "rank_text": F.when(first > 0, rank_part),
        "links_text": F.when((first > 0) & (second > 0),
                             F.substring(rest, second + 1, 1 << 30)),
    }).withColumn("reason", F.when(first == 0, F.lit("shape"))
                  .when(~F.col("rank_text").rlike(RANK_PATTERN), F.lit("rank")))


def link_list(links_text: Column) -> Column:
    """Links of a state line: comma pieces with empty ones removed."""
    return F.coalesce(F.filter(F.split(links_text, ",", -1), lambda x: x != ""),
                      F.array().cast("array<string>"))


def slot_list(links_text: Column) -> Column:
    """Slots of a state line: comma pieces, only trailing empty ones removed."""
    stripped = F.regexp_replace(links_text, r",+\z", "")
    return F.when(links_text.isNull() | (stripped == ""),
                  F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, ",", -1))


def _readable_by_url(lines: DataFrame, snapshot: Sequence[str]) -> DataFrame:
    """Readable distinct lines per (snapshot, url) with their count."""
    readable = split_lines(lines).filter(F.col("reason").isNull())
    return (readable.select(*snapshot, "url", "line", "rank_text",
                            "links_text").distinct()
            .groupBy(*snapshot, "url").agg(
                F.count(F.lit(1)).alias("versions"),
                F.any_value("rank_text").alias("rank_text"),
                F.any_value("links_text").alias("links_text")))


def read_state(lines: DataFrame, snapshot: Sequence[str] = ("run_id", "iteration"),
               slots: bool = False) -> DataFrame:
    """Accepted pages of every snapshot: ``snapshot + (url, rank, links)``.

    A snapshot is identified by the ``snapshot`` columns. Equal lines count
    once; a url with two different readable lines is rejected. With
    ``slots`` the links are read as the original job's slots (inner empty
    pieces kept) and the column is named ``slots``.
    """
    snapshot = list(snapshot)
    one = _readable_by_url(lines, snapshot).filter(F.col("versions") == 1)
    links = slot_list(F.col("links_text")) if slots \
        else link_list(F.col("links_text"))
    return one.select(*snapshot, "url",
                      F.col("rank_text").cast("double").alias("rank"),
                      links.alias("slots" if slots else "links"))


def rejected_lines(lines: DataFrame,
                   snapshot: Sequence[str] = ("run_id", "iteration")
                   ) -> DataFrame:
    """Every rejected line, repeats included: ``snapshot + (line, reason)``."""
    snapshot = list(snapshot)
    split = split_lines(lines)
    bad = split.filter(F.col("reason").isNotNull())
    conflicts = _readable_by_url(lines, snapshot) \
        .filter(F.col("versions") > 1).select(*snapshot, "url")
    clashing = split.filter(F.col("reason").isNull()) \
        .join(conflicts, snapshot + ["url"], "left_semi") \
        .withColumn("reason", F.lit("conflict"))
    return bad.unionByName(clashing).select(*snapshot, "line", "reason")


def state_lines(state: DataFrame, links: str = "links",
                linkable: bool = False) -> DataFrame:
    """Format pages as state lines; fails on values a line cannot hold.

    ``state`` has ``url``, ``rank`` and the array column ``links``. The rank
    is written in its shortest round-trip form (``Infinity`` included). A url
    may hold a comma, as it ends at a tab; with ``linkable`` it may not, so that
    every page can also stand in a list of links.
    """
    bad = F.col("url").rlike(_ENDS_LINK if linkable else _ENDS_URL) | F.exists(
        links, lambda x: x.rlike(_ENDS_LINK))
    body = F.concat_ws("\t", "url", rank_text(F.col("rank")),
                       F.array_join(F.transform(links, lambda x: F.concat(
                           x, F.lit(","))), ""))
    guarded = F.when(bad, F.raise_error(F.concat(
        F.lit("rank state value holds a tab, line break or comma: "),
        F.col("url")))).otherwise(body)
    others = [c for c in state.columns if c not in ("url", "rank", links)]
    return state.select(*others, guarded.cast("string").alias("value"))


def write_state(state: DataFrame, path: str, links: str = "links",
                partition_by: Sequence[str] = (), linkable: bool = False) -> None:
    """Write a rank state as text lines, one folder per partition value."""
    lines = state_lines(state, links, linkable).select(*partition_by, "value")
    writer = lines.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_state_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a state folder written by :func:`write_state`.

    Partition folders (``run_id=...``) become columns; the line is ``line``.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_ranking(ordered: DataFrame, path: str,
                  groups: Sequence[str] = ()) -> None:
    """Write ``rank TAB url`` lines in the frame's partition order.

    ``ordered`` must come from :func:`sorted_checkpoint` so part files,
    taken in name order, hold the lines in rank order. With ``groups`` every
    group value gets its own folder (``run_id=...``); the frame is already
    sorted by the groups first, so the writer keeps the line order. Fails
    if ``path`` exists or a URL holds a line break, which would split its line.
    """
    groups = list(groups)
    line = F.when(F.col("url").rlike("[\n\r]"), F.raise_error(F.concat(
        F.lit("ranking url holds a line break: "), F.col("url")))).otherwise(
        F.concat_ws("\t", rank_text(F.col("rank")), "url"))
    writer = ordered.select(*groups, line.cast("string").alias("value")) \
        .write.mode("errorifexists")
    if groups:
        writer = writer.partitionBy(*groups)
    writer.text(path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Ranking lines with their 1-based line number across files in name order.

    Returns (line_no, rank, url). Lines are ordered by file name, then by
    their place in the file, which the scan keeps within each file split.
    """
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    ordered = sorted_checkpoint(raw, ["_file", "_block", "_seq"])
    numbered = number_rows(ordered, "line_no")
    tab = F.instr("value", "\t")
    return numbered.select(
        "line_no",
        F.substring("value", 1, tab - 1).cast("double").alias("rank"),
        F.substring("value", tab + 1, 1 << 30).alias("url"))


def snapshot_counts(lines: DataFrame,
                    snapshot: Sequence[str] = ("run_id", "iteration")
                    ) -> DataFrame:
    """Line, page and rejection counts of every snapshot in two aggregates.

    Returns ``snapshot + (lines, pages, rejected, infinite_pages)``, where
    ``pages`` and ``infinite_pages`` count what :func:`read_state` accepts
    and ``rejected`` what :func:`rejected_lines` sets aside. Lines are first
    grouped by (snapshot, url, line), which folds repeats before the shuffle.
    """
    snapshot = list(snapshot)
    split = split_lines(lines)
    per_line = split.groupBy(*snapshot, "url", "line", "reason").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("rank_text").alias("rank_text"))
    readable = F.col("reason").isNull()
    per_url = per_line.groupBy(
        *snapshot, F.when(readable, F.col("url")).alias("url"),
        readable.alias("readable")).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.any_value("rank_text").alias("rank_text"))
    accepted = F.col("readable") & (F.col("versions") == 1)
    return per_url.groupBy(*snapshot).agg(
        F.sum("rows").cast("bigint").alias("lines"),
        F.count_if(accepted).alias("pages"),
        F.coalesce(F.sum(F.when(~accepted, F.col("rows"))), F.lit(0))
        .cast("bigint").alias("rejected"),
        F.count_if(accepted & (F.col("rank_text").cast("double") == float("inf")))
        .alias("infinite_pages"))
