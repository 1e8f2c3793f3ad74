"""Whole jobs on the odd tables against the plain-Python model."""

import json
from collections import Counter, defaultdict

import pytest

import brute_force
from linkrank.operators.parse import classify_records
from linkrank.plans import crawl, graph_jobs, records
from linkrank.session import fresh_dir
from linkrank.sources.state import read_ranking

SCHEMA = "url STRING, json STRING, segment_id BIGINT, shard INT"


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def rows(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/crawl_records.parquet")
            .select("url", "json", "segment_id", "shard").collect()]


@pytest.fixture(scope="module")
def pages(rows):
    return brute_force.ingest(r[:2] for r in rows)[0]


@pytest.fixture(scope="module")
def targets(pages):
    """Per target of ranked pages: link occurrences, sources, self-links, ranked."""
    links, sources, own = Counter(), defaultdict(set), Counter()
    for url, found in pages.items():
        for target in found if url.startswith("http") else ():
            links[target] += 1
            sources[target].add(url)
            own[target] += url == target
    return {t: (links[t], len(sources[t]), own[t], t.startswith("http") and t in pages)
            for t in links}


def captures(rows):
    return Counter(url for url, text, *_ in rows if brute_force.classify(text)[0] == "keep")


def result(frame):
    return {tuple(r) for r in frame.collect()}


def test_link_target_jobs(spark, odd, rows, pages, targets):
    assert result(graph_jobs.in_degree(spark, odd)) == {(t, *v) for t, v in targets.items()}
    assert result(graph_jobs.uncrawled_link_targets(spark, odd)) == {
        (t, n, s) for t, (n, s, _, ranked) in targets.items() if not ranked}
    kept = captures(rows)
    assert result(graph_jobs.dangling_pages(spark, odd)) == {
        (u, kept[u], targets.get(u, (0,))[0]) for u, found in pages.items()
        if u.startswith("http") and not found}
    assert result(graph_jobs.compat_unmatchable_pages(spark, odd)) == {
        (u, brute_force.escape(u), targets.get(u, (0,))[0]) for u in pages
        if u.startswith("http") and brute_force.escape(u) != u}


def test_link_targets_are_not_escaped_to_find_unmatchable_pages(spark, odd, capsys):
    graph_jobs.compat_unmatchable_pages(spark, odd).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter " in line]
    assert filters and not any("array_join" in line for line in filters)


def test_page_jobs(spark, odd, rows, pages):
    kept = captures(rows)
    assert result(graph_jobs.out_degree(spark, odd)) == {
        (u, len(found), len(set(found)), kept[u]) for u, found in pages.items()}
    edges = Counter(tuple(r) for r in graph_jobs.link_edges(spark, odd).collect())
    assert edges == Counter(
        (u, t, len(found), t.startswith("http") and t in pages)
        for u, found in pages.items() if u.startswith("http") for t in found)
    profile = graph_jobs.link_graph_profile(spark, odd).first()
    assert (profile["pages"], profile["links"]) == (len(pages), sum(edges.values()))
    assert profile["error_records"] == sum(
        brute_force.classify(text)[0] == "error" for _, text, *_ in rows)


def test_top_targets_of_each_segment(spark, odd, rows):
    want = set()
    for segment in {r[2] for r in rows}:
        links, sources = Counter(), defaultdict(set)
        for url, found in brute_force.ingest(r[:2] for r in rows if r[2] == segment)[0].items():
            for target in found if url.startswith("http") else ():
                links[target] += 1
                sources[target].add(url)
        order = sorted(links, key=lambda t: (-links[t], -len(sources[t]), t.encode()))
        want |= {(segment, at, t, links[t], len(sources[t])) for at, t in enumerate(order[:5], 1)}
    assert result(graph_jobs.top_linked_pages_by_segment(spark, odd, 5)) == want


def test_record_counts(spark, odd, rows):
    outcomes, seen = defaultdict(Counter), defaultdict(set)
    by_url = defaultdict(list)
    for row in rows:
        outcome = brute_force.classify(row[1])[0]
        outcomes[row[2]][outcome] += 1
        by_url[row[0]].append((row, outcome))
        if outcome == "keep":
            seen[row[2]].add(row[0])
    assert {(r["segment_id"], r["records"], r["kept"], r["dropped"], r["errors"], r["pages"])
            for r in records.crawl_outcome_counts(spark, odd).collect()} == {
        (s, sum(c.values()), c["keep"], c["drop"], c["error"], len(seen[s]))
        for s, c in outcomes.items()}
    assert {(r["url"], r["records"], r["kept"], r["repeated"], r["segments"])
            for r in records.capture_counts(spark, odd).collect()} == {
        (u, len(found), sum(o == "keep" for _, o in found),
         len(found) - len({row for row, _ in found}),
         len({row[2] for row, _ in found} - {None})) for u, found in by_url.items()}
    assert Counter(map(tuple, records.quarantine_crawl_errors(spark, odd).collect())) == Counter(
        r for r in rows if brute_force.classify(r[1])[0] == "error")


def test_number_text_and_trimming_keep_what_was_written(spark):
    text = ('{"disposition":"SUCCESS","content":{"type":"html-doc","links":'
            '[{"href":1.50},{"href" : -1e3 },{"href":"x \\u2028"},{"href":01}]}}')
    good = text.replace(',{"href":01}', "")
    found = classify_records(spark.createDataFrame(
        [("a", text, 1, 0), ("b", good, 1, 0)], SCHEMA)).select("url", "outcome", "hrefs").collect()
    assert sorted(map(tuple, found)) == [("a", "error", None),
                                         ("b", "keep", ["1.50", "-1e3", "x \u2028"])]


def test_only_pages_with_one_slot_send_infinite_rank(spark):
    folder = fresh_dir(spark, "test-slots")
    spark.createDataFrame([(f"http://p{n}/", json.dumps(
        {"disposition": "SUCCESS", "content": {"type": "html-doc", "links": [
            {"href": "http://p0/"}] * n}}), 1, 0) for n in range(3)], SCHEMA) \
        .write.parquet(f"{folder}/crawl_records.parquet")
    steps = crawl.compat_infinite_ranks(spark, folder).collect()
    assert [r["infinite_senders"] for r in steps] == [1] * 5
    assert [r["infinite_pages"] for r in steps] == [1] * 5


def test_ranking_continues_in_its_folder_and_shards_are_required(spark, odd, rows):
    table = spark.read.parquet(f"{odd}/crawl_records.parquet")
    run = fresh_dir(spark, "test-continue")
    first = crawl.run_ranking(table, run, f"{run}/ranking", iterations=2)
    again = crawl.run_ranking(table, run, f"{run}/ranking", iterations=3)
    assert again.error_records == first.error_records
    pages, _ = brute_force.ingest(r[:2] for r in rows)
    for ranking, steps in ((first, 2), (again, 3)):
        want = pytest.approx(brute_force.pagerank(pages, steps), rel=1e-9)
        assert {r["url"]: r["rank"] for r in ranking.rows.collect()} == want
        assert {r["url"]: r["rank"] for r in read_ranking(spark, ranking.text).collect()} == want
    for other in ({"damping": 0.5}, {"mode": "compat"}, {"keys": ["segment_id"]}):
        with pytest.raises(ValueError, match="was begun with"):
            crawl.run_ranking(table, run, f"{run}/ranking", **other)
    with pytest.raises(TypeError):
        crawl.rank_crawl_shards(spark, odd)
    with pytest.raises(ValueError):
        crawl.rank_crawl_shards(spark, odd, 0)
    with pytest.raises(FileNotFoundError):
        crawl.rank_crawl_shards(spark, odd, 10_000)
