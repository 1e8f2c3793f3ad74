"""Ranking jobs and their per-step reports on the odd tables against plain Python."""

import pytest

import brute_force
from linkrank.plans import crawl, graph_jobs, records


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
def steps(pages):
    """Ranks after 0 to 5 steps."""
    return [brute_force.pagerank(pages, k) for k in range(6)]


def close(value):
    return pytest.approx(value, rel=1e-9, abs=1e-9)


def test_rank_held_and_lost_at_each_step(spark, odd, pages, steps):
    found = {r["iteration"]: r for r in crawl.rank_mass_by_iteration(spark, odd).collect()}
    assert sorted(found) == list(range(6))
    for k, ranks in enumerate(steps):
        lost = sum(rank * sum(t not in ranks for t in pages[u]) / len(pages[u])
                   for u, rank in ranks.items() if pages[u])
        assert found[k]["ranked_pages"] == len(ranks)
        assert found[k]["rank_sum"] == close(sum(ranks.values()))
        assert found[k]["dangling_rank"] == close(
            sum(rank for u, rank in ranks.items() if not pages[u]))
        assert found[k]["lost_share"] == close(lost)


def test_rank_change_at_each_step(spark, odd, steps):
    found = {r["iteration"]: r for r in crawl.rank_change_by_iteration(spark, odd).collect()}
    assert sorted(found) == list(range(1, 6))
    for k in found:
        moved = [abs(steps[k][u] - steps[k - 1][u]) for u in steps[k]]
        assert found[k]["max_abs_change"] == close(max(moved))
        assert found[k]["l1_change"] == close(sum(moved))


def test_both_link_models_side_by_side(spark, odd, rows, steps):
    compat = brute_force.pagerank(brute_force.slots(r[:2] for r in rows),
                                  divisor=lambda slots: max(len(slots) - 1, 0))
    found = crawl.rank_mode_comparison(spark, odd).collect()
    assert {r["url"] for r in found} == set(compat) and len(found) == len(compat)
    for r in found:
        assert r["rank_standard"] == close(steps[5][r["url"]])
        assert r["rank_compat"] == close(compat[r["url"]])
        assert r["compat_infinite"] == (compat[r["url"]] == float("inf"))


def test_chosen_number_of_steps_and_damping(spark, odd, pages):
    want = brute_force.pagerank(pages, 2, 0.5)
    found = {r["url"]: r["rank"] for r in crawl.rank_iterations(spark, odd, 2, 0.5).collect()}
    assert found == {u: close(rank) for u, rank in want.items()}


def test_first_shards_of_a_segment(spark, odd, rows):
    chosen = [r for r in rows if r[2] == records.DEFAULT_SEGMENT and r[3] < 1]
    read = records.read_crawl_shards(spark, odd, max_files=1).collect()
    assert sorted(map(tuple, read)) == sorted((u, text, shard) for u, text, _, shard in chosen)
    want = brute_force.pagerank(brute_force.ingest(r[:2] for r in chosen)[0])
    found = crawl.rank_crawl_shards(spark, odd, 1).collect()
    assert {r["url"]: r["rank"] for r in found} == {u: close(rank) for u, rank in want.items()}


def test_ranking_text_reads_back_in_order(spark, odd, steps):
    found = sorted(map(tuple, crawl.write_ranking_job(spark, odd).select(
        "line_no", "rank", "url").collect()))
    assert [line for line, *_ in found] == list(range(1, len(steps[5]) + 1))
    order = [(rank, url.encode()) for _, rank, url in found]
    assert order == sorted(order)
    assert {url: rank for _, rank, url in found} == {u: close(r) for u, r in steps[5].items()}


def test_escaped_links(spark, odd, rows, pages):
    hrefs = {brute_force._trim(h) for _, text, *_ in rows
             for h in brute_force.classify(text)[1] or ()}
    assert {tuple(r) for r in graph_jobs.escape_links_compat(spark, odd).collect()} == {
        (h, brute_force.escape(h), brute_force.escape(h) in pages) for h in hrefs}
