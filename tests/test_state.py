import math

import pytest
from pyspark.sql import functions as F

from linkrank.plans.state_jobs import last_complete_state, resume_runs, \
    step_state, write_rank_state
from linkrank.session import fresh_dir
from linkrank.sources.state import read_state, rejected_lines, \
    snapshot_counts, write_state

import brute_force

LINES_SCHEMA = "run_id BIGINT, iteration INT, line STRING"
RUNS_SCHEMA = "run_id BIGINT, last_complete INT"

# Saved state lines of two made-up runs: the shapes the jobs write and read.
LINES = [
    (1, 0, "http://a\t1.0\thttp://b,http://c,"),
    (1, 0, "http://b\t0.14999998\t"),
    (1, 0, "http://c\t2.0"),
    (1, 0, "http://d\tInfinity\thttp://a,"),
    (1, 0, "http://e\t1.0E7\t"),
    (1, 0, "ftp://f\t1.0\thttp://a,"),
    (1, 0, "http://g\t1.0\thttp://a,,http://b,,"),
    (1, 0, "http://g\t1.0\thttp://a,,http://b,,"),
    (1, 0, "http://h\t1.0\thttp://a,"),
    (1, 0, "http://h\t2.0\thttp://a,"),
    (1, 0, "no tab here"),
    (1, 0, "http://i\tabc\t"),
    (1, 1, "http://a\t9.0\t"),
    (2, 3, "http://a\t1.0\thttp://a,"),
    (2, 3, "http://b\t1.0\thttp://a,http://zz,"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, LINES_SCHEMA)


def test_read_state_accepts_and_rejects(lines):
    state = {(r["run_id"], r["iteration"], r["url"]): (r["rank"], r["links"])
             for r in read_state(lines).collect()}
    assert state[(1, 0, "http://a")] == (1.0, ["http://b", "http://c"])
    assert state[(1, 0, "http://c")] == (2.0, [])
    assert state[(1, 0, "http://d")][0] == math.inf
    assert state[(1, 0, "http://e")][0] == 1.0e7
    assert state[(1, 0, "http://g")][1] == ["http://a", "http://b"]
    assert (1, 0, "http://h") not in state
    assert (1, 0, "http://i") not in state
    assert (1, 0, "ftp://f") in state
    reasons = sorted((r["line"], r["reason"]) for r in
                     rejected_lines(lines).collect())
    assert reasons == sorted([
        ("http://h\t1.0\thttp://a,", "conflict"),
        ("http://h\t2.0\thttp://a,", "conflict"),
        ("no tab here", "shape"), ("http://i\tabc\t", "rank")])


def test_slots_keep_inner_empty_pieces(lines):
    state = {r["url"]: r["slots"] for r in
             read_state(lines, slots=True).collect()}
    assert state["http://g"] == ["http://a", "", "http://b"]


def test_snapshot_counts_agree_with_reader(lines):
    counts = {(r["run_id"], r["iteration"]): r for r in
              snapshot_counts(lines).collect()}
    first = counts[(1, 0)]
    assert first["lines"] == 12
    assert first["pages"] == 7
    assert first["rejected"] == 4
    assert first["infinite_pages"] == 1


def test_text_round_trip_and_refusal(spark, lines):
    state = read_state(lines).filter(F.col("run_id") == 1)
    path = fresh_dir(spark, "test-state") + "/state"
    write_state(state, path, partition_by=["run_id", "iteration"])
    back = read_state(spark.read.text(path).withColumnRenamed("value", "line"))
    assert sorted(map(tuple, back.select("url", "rank", "links").collect())) \
        == sorted(map(tuple, state.select("url", "rank", "links").collect()))
    bad = spark.createDataFrame([("http://x", 1.0, ["a\tb"])],
                                "url STRING, rank DOUBLE, links ARRAY<STRING>")
    with pytest.raises(Exception, match="tab, line break or comma"):
        write_state(bad, fresh_dir(spark, "test-bad") + "/state")


@pytest.mark.parametrize("mode", ["standard", "compat"])
def test_steps_take_urls_with_commas_and_state_files_refuse_them(spark, mode):
    folder = fresh_dir(spark, "test-commas")
    lines = spark.createDataFrame([(1, 0, "http://a/x,y\t1.0\thttp://b,http://b,"),
                                   (1, 0, "http://b\t1.0\t")], LINES_SCHEMA)
    runs = spark.createDataFrame([(1, 0)], RUNS_SCHEMA)
    found = {r["url"]: r["rank"] for r in step_state(lines, runs, f"{folder}/step", mode).collect()}
    assert found == pytest.approx({"http://a/x,y": 0.15,
                                   "http://b": 1.0 if mode == "standard" else 1.85})
    lines.write.parquet(f"{folder}/rank_lines.parquet")
    runs.write.parquet(f"{folder}/rank_runs.parquet")
    with pytest.raises(Exception, match="tab, line break or comma"):
        write_rank_state(spark, folder).collect()


def _brute_step(state, mode, iterations=1):
    divisor = len if mode == "standard" else (lambda s: max(len(s) - 1, 0))
    pages = {u: links for u, (_, links) in state.items()}
    start = {u: rank for u, (rank, _) in state.items()}
    return brute_force.pagerank(pages, iterations, divisor=divisor,
                                start=start)


def _close(a, b):
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("mode", ["standard", "compat"])
def test_step_and_resume_match_brute_force_on_odd_table(spark, data_dir, mode):
    lines = spark.read.parquet(f"{data_dir}/odd/rank_lines.parquet")
    runs = spark.read.parquet(f"{data_dir}/odd/rank_runs.parquet").select(
        "run_id", F.col("last_complete").cast("int"))
    column = "links" if mode == "standard" else "slots"
    start = {}
    for r in last_complete_state(lines, runs, mode == "compat").collect():
        start.setdefault((r["run_id"], r["last_complete"]), {})[r["url"]] = (
            r["rank"], r[column])
    stepped = {(r["run_id"], r["url"]): r for r in step_state(
        lines, runs, fresh_dir(spark, "test-step") + "/s", mode).collect()}
    out = fresh_dir(spark, "test-resume")
    resumed = {(r["run_id"], r["url"]): r["rank"] for r in
               resume_runs(lines, runs, out, mode).collect()}
    for (run, lc), state in start.items():
        one = _brute_step(state, mode)
        for url, rank in one.items():
            row = stepped[(run, url)]
            assert row["iteration"] == lc + 1
            assert _close(row["rank"], rank), (run, url)
            assert row[column] == state[url][1]
        rest = _brute_step(state, mode, 5 - lc)
        for url, rank in rest.items():
            assert _close(resumed[(run, url)], rank), (run, url)
        assert sum(1 for k in resumed if k[0] == run) == len(rest)


def test_resume_after_a_stop_reuses_finished_steps(spark, lines,
                                                  monkeypatch):
    import linkrank.plans.state_jobs as jobs
    runs = spark.createDataFrame([(1, 0), (2, 3)], RUNS_SCHEMA)
    whole = {(r["run_id"], r["url"]): r["rank"] for r in resume_runs(
        lines, runs, fresh_dir(spark, "test-whole")).collect()}

    out = fresh_dir(spark, "test-stopped")
    real = jobs.write_once

    def stop_after_step_three(df, base, name, partition_by=()):
        if name == "iter04":
            raise RuntimeError("stopped")
        return real(df, base, name, partition_by)

    monkeypatch.setattr(jobs, "write_once", stop_after_step_three)
    with pytest.raises(RuntimeError, match="stopped"):
        resume_runs(lines, runs, out)
    monkeypatch.setattr(jobs, "write_once", real)
    written = []
    monkeypatch.setattr(jobs, "write_once", lambda df, base, name, pb=():
                        written.append(name) or real(df, base, name, pb))
    again = {(r["run_id"], r["url"]): r["rank"] for r in
             resume_runs(lines, runs, out).collect()}
    assert again == whole
    assert "iter04" in written and "iter05" in written
    steps = [p.rsplit("/", 1)[-1] for p in
             __import__("linkrank.session", fromlist=["x"]).finished_folders(
                 spark, out, "iter")]
    assert steps == ["iter01", "iter02", "iter03", "iter04", "iter05"]
