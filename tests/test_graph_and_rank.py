import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import COMPAT, STANDARD, LinkGraph, adjacency, \
    compat_slots
from linkrank.operators.parse import kept_captures
from linkrank.operators.rank import step
from linkrank.plans import crawl
from linkrank.plans.crawl import run_ranking
from linkrank.session import fresh_dir

import brute_force

SCHEMA = "url STRING, json STRING, segment_id BIGINT, shard INT"


def capture(links):
    return json.dumps({"disposition": "SUCCESS", "content": {
        "type": "html-doc", "links": [{"href": h} for h in links]}})


# Captures of one page each: (captures, standard links, standard divisor,
# compat slots, compat divisor).
ADJACENCY_CASES = [
    ([[]], [], 0, [], 0),
    ([["a"]], ["a"], 1, ["a"], 0),
    ([["a", "b"]], ["a", "b"], 2, ["a", "b"], 1),
    ([["a", "b"], ["c"]], ["a", "b", "c"], 3, ["a", "b", "", "c"], 3),
    ([[], ["a", "b"]], ["a", "b"], 2, ["a", "b"], 1),
    ([["a,b", "c"]], ["a,b", "c"], 2, ["a", "b", "c"], 2),
    ([["a", "", "b", ""]], ["a", "b"], 2, ["a", "", "b"], 2),
    ([["/für", "b"]], ["/für", "b"], 2, ["/f\\u00FCr", "b"], 1),
    ([["", ""], ["a"]], ["a"], 1, ["", "", "", "a"], 3),
]


@pytest.fixture(scope="module")
def case_records(spark):
    rows = [(f"http://p{i}/", capture(c), 1, 0)
            for i, case in enumerate(ADJACENCY_CASES) for c in case[0]]
    return spark.createDataFrame(rows, SCHEMA)


def test_standard_links_and_divisor(case_records):
    graph = LinkGraph.of(case_records, STANDARD)
    state = {r["url"]: r["links"] for r in
             adjacency(graph.pages, graph.counts).collect()}
    divisors = {r["url"]: r["n_links"] for r in graph.pages.collect()}
    for i, (_, links, divisor, _, _) in enumerate(ADJACENCY_CASES):
        assert state[f"http://p{i}/"] == sorted(links), i
        assert divisors[f"http://p{i}/"] == divisor, i


def test_compat_slots_and_divisor(case_records):
    graph = LinkGraph.of(case_records, COMPAT)
    slots = {r["url"]: (r["slots"], r["divisor"]) for r in
             compat_slots(graph.pages.select("url"), graph.table).collect()}
    counted = {r["url"]: r["n_links"] for r in graph.pages.collect()}
    for i, (_, _, _, want, divisor) in enumerate(ADJACENCY_CASES):
        assert slots[f"http://p{i}/"] == (want, divisor), i
        assert counted[f"http://p{i}/"] == divisor, i


def _odd(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/crawl_records.parquet")


def test_ingest_matches_brute_force_on_odd_table(spark, data_dir):
    table = _odd(spark, data_dir)
    want, _ = brute_force.ingest(
        (r["url"], r["json"]) for r in table.select("url", "json").collect())
    graph = LinkGraph.of(table)
    got = {r["url"]: r["links"] for r in
           adjacency(graph.pages, graph.counts).collect()}
    assert got == want


def _close(a, b):
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("mode", [STANDARD, COMPAT])
def test_ranking_matches_brute_force_on_odd_table(spark, data_dir, mode):
    table = _odd(spark, data_dir)
    rows = table.select("url", "json").collect()
    if mode == STANDARD:
        pages, errors = brute_force.ingest((r["url"], r["json"]) for r in rows)
        want = brute_force.pagerank(pages)
    else:
        want = brute_force.pagerank(
            brute_force.slots((r["url"], r["json"]) for r in rows),
            divisor=lambda s: max(len(s) - 1, 0))
        errors = sum(brute_force.classify(r["json"])[0] == "error"
                     for r in rows)
    run = fresh_dir(spark, "test-rank")
    result = run_ranking(table, run, f"{run}/ranking", mode)
    got = result.rows.collect()
    assert result.error_records == errors
    assert {r["url"] for r in got} == set(want)
    for r in got:
        assert _close(r["rank"], want[r["url"]]), r["url"]
    assert [r["position"] for r in got] == sorted(r["position"] for r in got)
    keys = [(r["rank"], r["url"].encode()) for r in
            sorted(got, key=lambda r: r["position"])]
    assert keys == sorted(keys)
    if mode == COMPAT:
        assert any(math.isinf(r["rank"]) for r in got)


def test_ranking_text_is_written_in_order_and_not_overwritten(spark,
                                                              case_records):
    run = fresh_dir(spark, "test-ranking-text")
    path = f"{run}/ranking"
    result = run_ranking(case_records, run, path)
    files = sorted(Path(result.text.removeprefix("file:")).glob("part-*"))
    lines = [line for file in files for line in file.read_text().splitlines()]
    want = sorted(result.rows.collect(), key=lambda r: r["position"])
    assert lines == [f"{r['rank']}\t{r['url']}" for r in want]
    with pytest.raises(FileExistsError):
        run_ranking(case_records, fresh_dir(spark, "again"), result.text)


def test_a_step_shuffles_only_the_sums_per_target(spark, data_dir, capsys, monkeypatch):
    monkeypatch.setattr(crawl, "FULL_BUCKET", 10)
    run = fresh_dir(spark, "test-buckets")
    got = crawl.ingest(_odd(spark, data_dir), run)
    ranked = crawl.rank_graph(got.graph, got.snapshot0, run, 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    step(ranked.ranks, ranked.edges, ranked.targets).explain()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(dst" in plan
    assert plan.count("Bucketed: true") == 3


def test_keyed_ranking_equals_separate_runs(spark, data_dir):
    table = _odd(spark, data_dir)
    run = fresh_dir(spark, "test-keyed")
    keyed = run_ranking(table, run, None, keys=["segment_id"]).rows
    segments = [r[0] for r in table.select("segment_id").distinct().collect()]
    for seg in segments[:2]:
        alone = run_ranking(table.filter(F.col("segment_id") == seg),
                            fresh_dir(spark, "test-one"), None).rows
        want = {r["url"]: r["rank"] for r in alone.collect()}
        got = {r["url"]: r["rank"] for r in keyed.filter(
            F.col("segment_id") == seg).collect()}
        assert got.keys() == want.keys()
        assert all(_close(got[u], want[u]) for u in want)


def test_kept_captures_counts_exact_repeats(spark):
    doc = capture(["a"])
    rows = [("http://r/", doc, 1, 0)] * 3
    kept = kept_captures(spark.createDataFrame(rows, SCHEMA))
    graph = LinkGraph(LinkGraph.aggregate(kept))
    assert adjacency(graph.pages, graph.counts).collect()[0]["links"] == \
        ["a", "a", "a"]


def test_top_linked_pages_matches_brute_force_on_odd_table(spark, data_dir):
    from collections import Counter

    from linkrank.plans.graph_jobs import top_linked_pages

    table = _odd(spark, data_dir)
    pages, _ = brute_force.ingest(
        (r["url"], r["json"]) for r in table.select("url", "json").collect())
    links, sources = Counter(), {}
    for url, targets in pages.items():
        if url.startswith("http"):
            for t in targets:
                links[t] += 1
                sources.setdefault(t, set()).add(url)
    order = sorted(links, key=lambda t: (-links[t], -len(sources[t]),
                                         t.encode("utf-8")))
    k = 7
    want = [(i + 1, t, links[t], len(sources[t]),
             t.startswith("http") and t in pages)
            for i, t in enumerate(order[:k])]
    got = [tuple(r) for r in
           top_linked_pages(spark, f"{data_dir}/odd", k).collect()]
    assert got == want


def test_ranking_steps_work_on_page_numbers_in_the_order_of_urls(spark, data_dir):
    run = fresh_dir(spark, "test-numbers")
    got = crawl.ingest(_odd(spark, data_dir), run)
    ranked = crawl.rank_graph(got.graph, got.snapshot0, run, 1)
    kinds = dict(ranked.edges.dtypes)
    assert kinds["src"] == kinds["dst"] == dict(ranked.ranks.dtypes)["url"] == "bigint"
    pages = crawl.numbered_pages(got.graph, run).collect()
    urls = [page["url"].encode() for page in sorted(pages, key=lambda page: page["id"])]
    assert urls == sorted(urls) and len({page["id"] for page in pages}) == len(urls)
