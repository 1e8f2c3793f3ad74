"""Updated rankings against a ranking of all records in plain Python."""

import json

import pytest
from pyspark.sql import functions as F

import brute_force
from linkrank.plans import updates
from linkrank.plans.crawl import ingest, run_ranking
from linkrank.session import fresh_dir

SCHEMA = "url STRING, json STRING, segment_id BIGINT, shard INT"


def records(spark, *pages):
    """One made-up record for each (url, links)."""
    return spark.createDataFrame([(url, json.dumps({"disposition": "SUCCESS", "content": {
        "type": "html-doc", "links": [{"href": t} for t in links]}}), 1, 0)
        for url, links in pages], SCHEMA)


def by_url(frame):
    return {r["url"]: (r["rank"], r["previous_rank"]) for r in frame.collect()}


@pytest.mark.parametrize("first_new", [None, 0, 2, 99])
def test_update_equals_a_ranking_of_all_records(spark, data_dir, first_new):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/crawl_records.parquet").select("url", "json", "shard").collect()
    limit = max(r["shard"] for r in rows) if first_new is None else first_new
    now = brute_force.pagerank(brute_force.ingest(r[:2] for r in rows)[0])
    before = brute_force.pagerank(brute_force.ingest(r[:2] for r in rows if r["shard"] < limit)[0])
    found = by_url(updates.update_ranking(spark, folder, first_new))
    assert {u: rank for u, (rank, _) in found.items()} == pytest.approx(now, rel=1e-9)
    assert {u: old for u, (_, old) in found.items() if old is not None} == pytest.approx(before, rel=1e-9)


def test_pages_out_of_reach_keep_their_ranks_and_updates_follow_each_other(spark):
    # A chain that the new links enter at its third page, and a pair apart from it.
    chain = [(f"http://c{k}", [f"http://c{k + 1}"]) for k in range(9)]
    apart = [("http://x", ["http://y", "http://new"]), ("http://y", ["http://x"])]
    old, run = fresh_dir(spark, "test-old"), fresh_dir(spark, "test-new")
    run_ranking(records(spark, *chain, *apart), old, None)
    # Ranks that no calculation gives show which rows were taken over.
    saved = old.replace("test-old", "test-marked")
    ingest(records(spark, *chain, *apart), saved)
    updates.same_settings(spark, saved, mode="standard", damping=0.85, keys=[])
    for k in range(1, 6):
        spark.read.parquet(f"{old}/iter{k:02d}").withColumn("rank", F.lit(100.0 + k)) \
            .write.parquet(f"{saved}/iter{k:02d}")
    found = by_url(updates.update_run(records(spark, ("http://c1", ["http://c2"]), ("http://new", [])),
                                      saved, run))
    kept = {u for u, (rank, _) in found.items() if rank == 105.0}
    assert kept == {"http://c0", "http://c1", "http://x", "http://y", "http://c7", "http://c8"}
    assert found["http://new"][1] is None
    # The steps move page numbers, not urls.
    assert dict(spark.read.parquet(f"{run}/shares").dtypes) == {"src": "bigint", "dst": "bigint", "weight": "double"}

    first, second = fresh_dir(spark, "test-first"), fresh_dir(spark, "test-second")
    more, last = [("http://c1", ["http://x"])], [("http://new", ["http://c0"]), ("ftp://z", ["http://x"])]
    updates.update_run(records(spark, *more), old, first)
    found = by_url(updates.update_run(records(spark, *last), first, second))
    pages = {}
    for url, links in [*chain, *apart, *more, *last]:
        pages.setdefault(url, []).extend(links)
    assert {u: rank for u, (rank, _) in found.items()} == pytest.approx(brute_force.pagerank(pages), rel=1e-9)
    with pytest.raises(ValueError, match="was begun with"):
        updates.update_run(records(spark, *more), old, fresh_dir(spark, "test-other"), damping=0.5)
