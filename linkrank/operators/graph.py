"""The link graph of a crawl: pages, link occurrences and their counts.

A *page* is a URL with at least one kept capture. Its *links* are the cleaned
hrefs of all its kept captures, repeats counting each time. The graph is kept
in normalised form -- one row per (source, target) pair with the number of
times the link occurs -- so that a URL fetched millions of times (a hub) costs
one row per distinct target instead of one array holding every occurrence.
All counting happens in ``groupBy`` aggregates, which Spark combines on the
map side before the shuffle, so hot keys are reduced before they move.

Two link models exist:

* ``standard``: a link is one trimmed, non-blank href; a page's divisor is
  its number of links.
* ``compat``: the original job's *slots*. Every trimmed href (blanks kept) is
  escaped and followed by a comma, the captures of a page are joined with
  commas in a fixed order, trailing commas are stripped and the text is split
  on commas. The divisor is the number of slots minus one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank import INITIAL_RANK
from linkrank.functions.text import escape_java, http_page, java_trim
from linkrank.operators.parse import kept_captures

STANDARD, COMPAT = "standard", "compat"


def _sorted_repeated(pairs: Column) -> Column:
    """Expand an array of (value, n) structs sorted by value into values."""
    return F.flatten(F.transform(
        F.array_sort(pairs), lambda p: F.array_repeat(p["value"], p["n"].cast("int"))))


# --- standard links ----------------------------------------------------------

def ranked(pages: DataFrame, url: str = "url") -> DataFrame:
    """Pages that take part in ranking (URL starts with 'http')."""
    return pages.filter(http_page(F.col(url)))


def adjacency(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """The rank state with links as arrays: (url, rank, links).

    ``links`` holds every occurrence, sorted ascending by UTF-8 bytes. Only
    distinct targets with their counts are gathered per page; the repeats are
    expanded afterwards, in the output row itself.
    """
    lists = counts.groupBy(F.col("src").alias("url")).agg(
        _sorted_repeated(F.collect_list(
            F.struct(F.col("dst").alias("value"), F.col("n")))).alias("links"))
    return (pages.select("url").join(lists, "url", "left")
            .select("url", F.lit(INITIAL_RANK).alias("rank"),
                    F.coalesce("links", F.array().cast("array<string>"))
                    .alias("links")))


def out_degrees(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """(url, divisor, distinct_targets, captures) for every page."""
    distinct = counts.groupBy(F.col("src").alias("url")).agg(
        F.count(F.lit(1)).cast("int").alias("distinct_targets"))
    return (pages.join(distinct, "url", "left")
            .select("url", F.col("n_links").alias("divisor"),
                    F.coalesce("distinct_targets", F.lit(0))
                    .alias("distinct_targets"), "captures"))


def ranked_edges(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """Edges of ranked sources: (src, dst, n, divisor, target_ranked).

    The divisor is taken before edges are pruned, so links to URLs that are
    not ranked pages still count in it.
    """
    sources = ranked(pages).select(F.col("url").alias("src"),
                                   F.col("n_links").alias("divisor"))
    targets = ranked(pages).select(F.col("url").alias("dst"),
                                   F.lit(True).alias("target_ranked"))
    return (counts.join(sources, "src")
            .join(targets, "dst", "left")
            .select("src", "dst", "n", "divisor",
                    F.coalesce("target_ranked", F.lit(False))
                    .alias("target_ranked")))


def numbered(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pages with a number each, ``id``, that rises in the order of their urls.

    Write the result before it is used: numbers hold for one run of the plan only.
    """
    return pages.orderBy("url", *keys).withColumn("id", F.monotonically_increasing_id())


def numbered_edges(pages: DataFrame, counts: DataFrame,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Links between ranked, :func:`numbered` pages: keys + (src, dst, n, divisor).

    ``src`` and ``dst`` are the numbers of the pages. Jobs that pass over the links
    many times move 8 bytes for a page instead of its url. Most links lead to no ranked
    page, so they are dropped before they move, or else where they meet the targets.
    """
    keys = list(keys)
    sources = pages.select(*keys, F.col("url").alias("src"), F.col("id").alias("src_id"),
                           F.col("n_links").alias("divisor"))
    targets = pages.select(*keys, F.col("url").alias("dst"), F.col("id").alias("dst_id"))
    return (ranked(ranked(counts, "src"), "dst")
            .join(targets, [*keys, "dst"]).select(*keys, "src", "dst_id", "n")
            .join(sources, [*keys, "src"])
            .select(*keys, F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "n", "divisor"))


def named(rows: DataFrame, pages: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with urls in place of the numbers of :func:`numbered` pages in ``columns``."""
    for column in columns:
        names = pages.select(F.col("id").alias(column), F.col("url").alias("_name"))
        rows = rows.join(names, column).withColumn(column, F.col("_name")).select(*rows.columns)
    return rows


def link_targets(pages: DataFrame, counts: DataFrame,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Per target of ranked pages' links: in_links, sources, self_links, ranked.

    The links are summed per target before they meet the pages, so a target
    with very many in-links is reduced before the shuffle.
    """
    keys = list(keys)
    sums = ranked(counts, "src").groupBy(*keys, F.col("dst").alias("target")).agg(
        F.sum("n").cast("bigint").alias("in_links"),
        F.count(F.lit(1)).alias("sources"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("self_links"))
    known = ranked(pages).select(*keys, F.col("url").alias("target"),
                                 F.lit(True).alias("ranked"))
    return sums.join(known, [*keys, "target"], "left").withColumn(
        "ranked", F.coalesce("ranked", F.lit(False)))


# --- compat slots ------------------------------------------------------------

def capture_strings(kept: DataFrame) -> DataFrame:
    """Each kept capture as the original job wrote it: (url, capture).

    Every href is trimmed (blanks kept), escaped and followed by a comma.
    """
    hrefs = F.transform(F.col("hrefs"), lambda h: F.concat(
        escape_java(java_trim(h)), F.lit(",")))
    return kept.select("url", F.array_join(hrefs, "").alias("capture"))


def capture_counts_by_text(captures: DataFrame) -> DataFrame:
    """Distinct capture strings per page with their number: (url, capture, n)."""
    return captures.groupBy("url", "capture").agg(F.count(F.lit(1)).alias("n"))


def compat_slots(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """The slot list of every page: (url, slots, divisor).

    Capture strings are sorted ascending by UTF-8 bytes with empty ones last,
    joined by commas, stripped of trailing commas and split on commas.
    """
    nonempty = texts.filter(F.col("capture") != "")
    lists = nonempty.groupBy("url").agg(_sorted_repeated(F.collect_list(
        F.struct(F.col("capture").alias("value"), F.col("n")))).alias("caps"))
    joined = F.regexp_replace(F.array_join("caps", ","), r",+\z", "")
    slots = F.when(joined == "", F.array().cast("array<string>")) \
        .otherwise(F.split(joined, ",", -1))
    return (pages.select("url").join(lists, "url", "left")
            .select("url", F.coalesce(slots, F.array().cast("array<string>"))
                    .alias("slots"))
            .withColumn("divisor", F.greatest(F.size("slots") - 1, F.lit(0))))


def compat_slot_counts(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Number of slots of every page without building the slot list.

    A non-empty capture string contributes its comma-separated pieces (the
    last, empty piece after its final comma excluded) and one empty slot
    between it and the next capture. Only the trailing run of empty slots
    depends on the order: it is the trailing empties of the greatest capture
    holding a non-empty piece, plus every capture made only of commas that
    sorts after it. Those comma-only strings are few per page (one per count
    of blank hrefs), so gathering them is bounded. Returns (url, slot_count).
    """
    t = texts.filter(F.col("capture") != "").select(
        "url", "capture", "n",
        (F.size(F.split("capture", ",", -1)) - 1).alias("pieces"),
        F.col("capture").rlike("[^,]").alias("has_text"),
        (F.length(F.regexp_extract("capture", r",+\z", 0)) - 1).alias("tail"))
    per_page = t.groupBy("url").agg(
        F.sum(F.col("n") * F.col("pieces")).alias("all_pieces"),
        F.sum("n").alias("captures"),
        F.max_by(F.struct("capture", "tail"),
                 F.when(F.col("has_text"), F.col("capture"))).alias("last"),
        F.collect_list(F.when(~F.col("has_text"), F.struct(
            "capture", "n", "pieces"))).alias("commas"))
    trailing = F.col("last.tail") + F.aggregate(
        F.filter("commas", lambda c: c["capture"] > F.col("last.capture")),
        F.lit(0).cast("long"), lambda acc, c: acc + c["n"] * (c["pieces"] + 1))
    count = F.when(F.col("last").isNull() | F.col("last.capture").isNull(),
                   F.lit(0)).otherwise(
        F.col("all_pieces") + F.col("captures") - 1 - trailing)
    return (pages.select("url").join(per_page, "url", "left")
            .select("url", F.coalesce(count, F.lit(0)).cast("int")
                    .alias("slot_count")))


def compat_slot_links(texts: DataFrame) -> DataFrame:
    """Non-empty slots of every page with their number: (src, dst, n).

    Empty slots match no page, so only the non-empty pieces matter to
    ranking, and their multiset does not depend on capture order.
    """
    pieces = texts.select(
        F.col("url").alias("src"), "n",
        F.explode(F.split("capture", ",", -1)).alias("dst"))
    return (pieces.filter(F.col("dst") != "")
            .groupBy("src", "dst").agg(F.sum("n").alias("n")))


# --- one entry point for both models ----------------------------------------

def graph_table(kept: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pages and link counts in one aggregate: keys + (src, dst, n, n_links).

    A row with a null ``dst`` is the page itself: ``n`` counts its captures
    and ``n_links`` its link occurrences. Other rows are (src, dst) pairs
    with their number of occurrences. One aggregate means the crawl JSON is
    parsed once for both tables. ``keys`` (a segment id, say) split the
    records into independent graphs.
    """
    keys = list(keys)
    # explode_outer: a plain explode would get an inferred size filter that
    # the optimizer pushes into (and re-evaluates in) the JSON parse. The
    # array is never empty, so both give the same rows.
    rows = kept.select(
        *keys, F.col("url").alias("src"),
        F.explode_outer(F.concat(F.array(F.lit(None).cast("string")),
                                 "links")).alias("dst"),
        F.size("links").alias("k"))
    return rows.groupBy(*keys, "src", "dst").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("dst").isNull(), F.col("k"))).cast("int")
        .alias("n_links"))


def compat_table(kept: DataFrame) -> DataFrame:
    """Distinct capture strings per page with their number: (url, capture, n)."""
    return capture_counts_by_text(capture_strings(kept))


class LinkGraph:
    """Pages and link counts of one set of crawl records, in either model.

    ``pages`` is (url, captures, n_links) where ``n_links`` is the divisor in
    the chosen model, and ``counts`` is (src, dst, n). Both derive from one
    aggregate, ``table``: :func:`graph_table` for ``standard`` and
    :func:`compat_table` for ``compat``. That table is what a job writes as
    the link part of rank-state snapshot 0.
    """

    def __init__(self, table: DataFrame, mode: str = STANDARD,
                 keys: Sequence[str] = ()):
        if mode not in (STANDARD, COMPAT):
            raise ValueError(f"unknown link model {mode!r}")
        if keys and mode != STANDARD:
            raise ValueError("keyed graphs use the standard link model")
        self.mode, self.table, self.keys = mode, table, list(keys)
        if mode == STANDARD:
            self.pages = table.filter(F.col("dst").isNull()).select(
                *self.keys, F.col("src").alias("url"),
                F.col("n").alias("captures"), "n_links")
            self.counts = table.filter(F.col("dst").isNotNull()) \
                .select(*self.keys, "src", "dst", "n")
        else:
            base = table.groupBy("url").agg(F.sum("n").alias("captures"))
            slots = compat_slot_counts(base, table)
            self.pages = base.join(slots, "url").select(
                "url", "captures",
                F.greatest(F.col("slot_count") - 1, F.lit(0)).alias("n_links"),
                "slot_count")
            self.counts = compat_slot_links(table)

    @staticmethod
    def aggregate(kept: DataFrame, mode: str = STANDARD,
                  keys: Sequence[str] = ()) -> DataFrame:
        """The graph table of kept captures in the given model."""
        return graph_table(kept, keys) if mode == STANDARD \
            else compat_table(kept)

    @classmethod
    def of(cls, records: DataFrame, mode: str = STANDARD,
           keys: Sequence[str] = ()) -> "LinkGraph":
        """Lazy graph of crawl records (nothing is written)."""
        kept = kept_captures(records, keep_hrefs=mode == COMPAT)
        return cls(cls.aggregate(kept, mode, keys), mode, keys)
