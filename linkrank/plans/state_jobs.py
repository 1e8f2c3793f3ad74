"""Jobs over saved rank-state snapshots: read, check, step, resume, order.

Rank-state lines come from earlier runs (``rank_lines``), one table row per
text line, with the run log (``rank_runs``) telling which snapshot of each
run was written in full. Every job handles all runs at once: the run id --
together with the run's last complete iteration, which depends on it -- is a
key of every join and aggregate, so there is no loop over runs on the driver
and a run's pages are never gathered in one place.

Snapshot selection (``iteration = last_complete``) is a join with the small
run log before any line is parsed, so partial snapshots written after a stop
cost nothing beyond the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING, ITERATIONS
from linkrank.operators import rank as R
from linkrank.operators.graph import COMPAT, STANDARD, ranked
from linkrank.plans.crawl import order_and_write, snapshot_name
from linkrank.session import completed, fresh_dir, unfinished, write_once
from linkrank.sources.state import read_state, read_state_folder, \
    rejected_lines, snapshot_counts, write_state
from linkrank.sources.tables import read_table

# A run is identified by its id; its last complete iteration rides along as
# a second key so per-run conditions need no lookup.
RUN_KEYS = ["run_id", "last_complete"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_lines")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_runs").select(
        "run_id", F.col("last_complete").cast("int").alias("last_complete"))


def _typed(df: DataFrame) -> DataFrame:
    casts = {"run_id": "bigint", "iteration": "int", "last_complete": "int"}
    return df.withColumns({c: F.col(c).cast(t) for c, t in casts.items()
                           if c in df.columns})


def last_complete_state(lines: DataFrame, runs: DataFrame,
                        slots: bool = False) -> DataFrame:
    """Each run's last complete snapshot: ``RUN_KEYS + (url, rank, links)``.

    ``runs`` is (run_id, last_complete). Lines of other iterations, partial
    snapshots included, are dropped before parsing. With ``slots`` the link
    column is ``slots`` (inner empty pieces kept).
    """
    chosen = lines.join(runs, "run_id").filter(
        F.col("iteration") == F.col("last_complete"))
    return read_state(chosen, RUN_KEYS, slots)


def read_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted pages of every snapshot: (run_id, iteration, url, rank, links)."""
    return _typed(read_state(_lines(spark, folder))).select(
        "run_id", "iteration", "url", "rank", "links")


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write every rejected line, with its reason, to ``path``; read it back."""
    _typed(rejected_lines(lines)).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def quarantine_rank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected state lines ('shape', 'rank' or 'conflict') in a new table."""
    path = fresh_dir(spark, "quarantine-rank-lines") + "/lines"
    return quarantine_lines(_lines(spark, folder), path).select(
        "run_id", "iteration", "line", "reason")


def snapshot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: lines, accepted pages, rejected lines, infinite pages
    and whether the run log counts it as complete (null for unknown runs)."""
    counts = _typed(snapshot_counts(_lines(spark, folder)))
    return counts.join(_runs(spark, folder), "run_id", "left").select(
        "run_id", "iteration", "lines", "pages", "rejected", "infinite_pages",
        F.when(F.col("last_complete").isNotNull(),
               F.col("iteration") <= F.col("last_complete")).alias("complete"))


def write_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's last complete state as text and read it back.

    The text folder has one ``run_id=...`` folder per run. Values a line
    cannot hold (tab, line break, comma) fail the write.
    """
    state = last_complete_state(_lines(spark, folder), _runs(spark, folder))
    path = fresh_dir(spark, "rank-state") + "/state"
    write_state(state.select("run_id", "url", "rank", "links"), path,
                partition_by=["run_id"], linkable=True)
    back = read_state(read_state_folder(spark, path), ["run_id"])
    return _typed(back).select("run_id", "url", "rank", "links")


def order_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's last complete snapshot ordered by rank, written as text.

    Every URL scheme is kept; positions restart at 1 per run.
    """
    state = last_complete_state(_lines(spark, folder), _runs(spark, folder))
    path = fresh_dir(spark, "order-rank-state") + "/ranking"
    return _typed(order_and_write(state.select("run_id", "url", "rank"), path,
                                  ["run_id"]))


# --- ranking steps over saved states ----------------------------------------

def _divisor(mode: str) -> Column:
    if mode == STANDARD:
        return F.size("links")
    return F.greatest(F.size("slots") - 1, F.lit(0))


def state_graph(state: DataFrame, mode: str = STANDARD
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ranked pages, targets and weighted edges of saved states.

    ``state`` is ``RUN_KEYS + (url, rank, links | slots)``. Returns
    (pages, targets, edges); link occurrences are counted per
    (run, source, target) before the join, and empty slots match nothing.
    """
    column = "links" if mode == STANDARD else "slots"
    pages = ranked(state).withColumn("divisor", _divisor(mode))
    targets = pages.select(*RUN_KEYS, "url")
    counts = (pages.select(*RUN_KEYS, F.col("url").alias("src"),
                           F.explode(column).alias("dst"))
              .filter(F.col("dst") != "")
              .groupBy(*RUN_KEYS, "src", "dst").agg(F.count(F.lit(1))
                                                    .alias("n")))
    edges = R.weighted_edges(counts, pages.select(*RUN_KEYS, "url", "divisor"),
                             targets, RUN_KEYS)
    return pages, targets, edges


def step_state(lines: DataFrame, runs: DataFrame, path: str,
               mode: str = STANDARD, damping: float = DAMPING) -> DataFrame:
    """One step from every run's last complete snapshot, written as text.

    The new snapshot keeps each page's links (or slots) unchanged, so it is
    valid input for the next step; it is written under ``path`` with one
    ``run_id=.../iteration=...`` folder per run and returned read back.
    """
    column = "links" if mode == STANDARD else "slots"
    state = last_complete_state(lines, runs, slots=mode == COMPAT)
    pages, targets, edges = state_graph(state, mode)
    new = R.step(pages.select(*RUN_KEYS, "url", "rank"), edges, targets,
                 damping, RUN_KEYS)
    out = new.join(pages.select(*RUN_KEYS, "url", column), RUN_KEYS + ["url"]) \
        .withColumn("iteration", F.col("last_complete") + 1)
    write_state(out.select("run_id", "iteration", "url", "rank", column), path,
                links=column, partition_by=["run_id", "iteration"])
    back = read_state(read_state_folder(lines.sparkSession, path),
                      ["run_id", "iteration"], slots=mode == COMPAT)
    return _typed(back).select("run_id", "iteration", "url", "rank", column)


def rank_step(spark: SparkSession, folder: str) -> DataFrame:
    """The iteration job: every run's next state, divisor = number of links."""
    path = fresh_dir(spark, "rank-step") + "/state"
    return step_state(_lines(spark, folder), _runs(spark, folder), path)


def rank_step_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The iteration job with the original divisor: slots minus one."""
    path = fresh_dir(spark, "rank-step-compat") + "/state"
    return step_state(_lines(spark, folder), _runs(spark, folder), path,
                      COMPAT)


def resume_runs(lines: DataFrame, runs: DataFrame, out: str,
                mode: str = STANDARD, iterations: int = ITERATIONS,
                damping: float = DAMPING) -> DataFrame:
    """Finish every stopped run to ``iterations`` steps; write its ranking.

    All runs advance together: global step ``k`` moves the runs whose last
    complete iteration is below ``k``, so each run takes exactly
    ``iterations - last_complete`` steps. ``out`` holds ``state0`` (the
    starting pages), ``edges``, one ``iterNN`` folder per step (rows of the
    runs that took it, one ``run_id=...`` folder each) and ``ranking``
    (text, one folder per run). Every folder is written once: started again
    with the same ``out`` after a stop, the job reuses the finished steps
    and redoes only the rest.
    """
    spark = lines.sparkSession
    state = last_complete_state(lines, runs, slots=mode == COMPAT)
    pages, targets, edges = state_graph(state, mode)
    start = write_once(pages.select(*RUN_KEYS, "url", "rank"), out, "state0")
    edges = write_once(edges, out, "edges")
    targets = start.select(*RUN_KEYS, "url")

    def moving(k: int) -> Column:
        return F.col("last_complete") < F.lit(k)

    behind = start.agg(F.min("last_complete")).first()[0]
    first, ranks = (iterations if behind is None else behind) + 1, start
    for k in range(iterations, first - 1, -1):
        done = completed(spark, out, snapshot_name(k))
        if done is not None:
            first = k + 1
            ranks = spark.read.schema(start.schema).parquet(done) \
                .unionByName(start.filter(~moving(k)))
            break

    def store(k: int, df: DataFrame) -> DataFrame:
        return _typed(write_once(df, out, snapshot_name(k), ["run_id"])) \
            .select(*RUN_KEYS, "url", "rank")

    final = R.iterate(ranks, edges, targets, iterations - first + 1, store,
                      damping, RUN_KEYS, first, moving)
    return order_and_write(final.select("run_id", "url", "rank"),
                           unfinished(spark, f"{out}/ranking"), ["run_id"])


def resume_rank_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Finish every stopped run to five steps; rank and url per run."""
    out = fresh_dir(spark, "resume")
    return _typed(resume_runs(_lines(spark, folder), _runs(spark, folder),
                              out))


def resume_rank_runs_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Finish every stopped run with the original job's slots and divisor."""
    out = fresh_dir(spark, "resume-compat")
    return _typed(resume_runs(_lines(spark, folder), _runs(spark, folder),
                              out, COMPAT))


# DuckDB SQL over rank_lines: every line split at its first two tabs and
# judged by the reader's rules (readable rank text; one distinct readable
# line per url and snapshot).
_JUDGED_LINES_SQL = r"""
WITH cut AS (
  SELECT run_id, iteration, line, strpos(line, chr(9)) AS t1 FROM rank_lines
), rest AS (
  SELECT run_id, iteration, line, t1,
         CASE WHEN t1 > 0 THEN substr(line, 1, t1 - 1) END AS url,
         CASE WHEN t1 > 0 THEN substr(line, t1 + 1) END AS tail
  FROM cut
), fields AS (
  SELECT run_id, iteration, line, url,
         CASE WHEN strpos(tail, chr(9)) > 0
              THEN substr(tail, 1, strpos(tail, chr(9)) - 1)
              ELSE tail END AS rank_text,
         CASE WHEN strpos(tail, chr(9)) > 0
              THEN substr(tail, strpos(tail, chr(9)) + 1) END AS links_text,
         t1 > 0 AND coalesce(regexp_full_match(RANK_TEXT,
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity'),
           false) AS readable
  FROM rest
), versions AS (
  SELECT run_id, iteration, url, count(DISTINCT line) AS n
  FROM fields WHERE readable GROUP BY run_id, iteration, url
), judged AS (
  SELECT f.*, f.readable AND v.n = 1 AS accepted
  FROM fields f LEFT JOIN versions v
    ON f.run_id = v.run_id AND f.iteration = v.iteration AND f.url = v.url
)
""".replace("RANK_TEXT",
            "CASE WHEN strpos(tail, chr(9)) > 0 "
            "THEN substr(tail, 1, strpos(tail, chr(9)) - 1) ELSE tail END")

# Pages of each run's last complete snapshot, numbered by ascending rank.
ORDERED_LAST_COMPLETE_SNAPSHOT_SQL = _JUDGED_LINES_SQL + """
, accepted AS (
  SELECT j.run_id, j.url, CAST(any_value(j.rank_text) AS DOUBLE) AS rank
  FROM judged j JOIN rank_runs r
    ON j.run_id = r.run_id AND j.iteration = r.last_complete
  WHERE j.accepted GROUP BY j.run_id, j.url
)
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY rank, url) AS position,
       rank, url
FROM accepted
"""

# Accepted pages of every snapshot with their rank and links.
READ_RANK_STATE_SQL = _JUDGED_LINES_SQL + """
SELECT run_id, iteration, url,
       CAST(any_value(rank_text) AS DOUBLE) AS rank,
       list_filter(string_split(coalesce(any_value(links_text), ''), ','),
                   lambda x: x <> '') AS links
FROM judged WHERE accepted
GROUP BY run_id, iteration, url
"""

# Line, page, rejection and infinity counts per snapshot, with completeness
# from the run log.
SNAPSHOT_INVENTORY_SQL = _JUDGED_LINES_SQL + """
SELECT j.run_id, j.iteration, count(*) AS lines,
       count(DISTINCT CASE WHEN j.accepted THEN j.url END) AS pages,
       count(*) FILTER (WHERE NOT j.accepted) AS rejected,
       count(DISTINCT CASE WHEN j.accepted
             AND CAST(j.rank_text AS DOUBLE) = 'Infinity'::DOUBLE
             THEN j.url END) AS infinite_pages,
       CASE WHEN any_value(r.last_complete) IS NULL THEN NULL
            ELSE j.iteration <= any_value(r.last_complete) END AS complete
FROM judged j LEFT JOIN rank_runs r ON j.run_id = r.run_id
GROUP BY j.run_id, j.iteration
"""

# One standard step from each run's last complete snapshot.
RANK_STEP_SQL = _JUDGED_LINES_SQL + """
, state AS (
  SELECT j.run_id, r.last_complete, j.url,
         CAST(any_value(j.rank_text) AS DOUBLE) AS rank,
         list_filter(string_split(coalesce(any_value(j.links_text), ''), ','),
                     lambda x: x <> '') AS links
  FROM judged j JOIN rank_runs r
    ON j.run_id = r.run_id AND j.iteration = r.last_complete
  WHERE j.accepted AND starts_with(j.url, 'http')
  GROUP BY j.run_id, r.last_complete, j.url
), edges AS (
  SELECT run_id, rank, len(links) AS d, unnest(links) AS dst FROM state
), inbound AS (
  SELECT e.run_id, e.dst AS url, sum(e.rank / e.d) AS s
  FROM edges e JOIN state t ON t.run_id = e.run_id AND t.url = e.dst
  GROUP BY e.run_id, e.dst
)
SELECT s.run_id, CAST(s.last_complete + 1 AS INTEGER) AS iteration, s.url,
       0.15 + 0.85 * coalesce(i.s, 0) AS rank, s.links
FROM state s LEFT JOIN inbound i ON i.run_id = s.run_id AND i.url = s.url
"""
