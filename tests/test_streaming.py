import json

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph, adjacency
from linkrank.plans.streams import merge_shards, stream_errors, \
    stream_rank_state, stream_shard_outcomes
from linkrank.session import finished_folders, fresh_dir
from linkrank.streaming.table import GraphStateTable

SCHEMA = "url STRING, json STRING, segment_id BIGINT, shard INT"


def doc(links):
    return json.dumps({"disposition": "SUCCESS", "content": {
        "type": "html-doc", "links": [{"href": h} for h in links]}})


# Made-up crawl records over two segments and three shards each, with a
# hot URL, repeated rows, failed fetches and unreadable documents.
def make_records(spark):
    rows = []
    for seg in (10, 20):
        for shard in range(3):
            for i in range(12):
                url = "http://hub/" if i % 3 == 0 else f"http://p{i}/"
                rows.append((url, doc([f"http://p{(i + shard) % 7}/",
                                       " http://hub/ "]), seg, shard))
            rows.append(("http://p1/", doc(["http://p2/"]), seg, shard))
            rows.append(("http://p1/", doc(["http://p2/"]), seg, shard))
            rows.append(("http://bad/", '{"disposition":', seg, shard))
            rows.append(("http://fail/", '{"disposition":"FAILURE"}', seg,
                         shard))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def records(spark):
    return make_records(spark)


def batch_state(records):
    graph = LinkGraph.of(records)
    return sorted(map(tuple, adjacency(graph.pages, graph.counts).collect()))


def land(spark, records, landing):
    records.repartition("segment_id", "shard").write.mode("append") \
        .partitionBy("segment_id", "shard").parquet(landing)


def test_stream_equals_batch_and_resumes_with_new_files(spark, records):
    landing = fresh_dir(spark, "test-landing")
    work = fresh_dir(spark, "test-stream")
    land(spark, records.filter(F.col("segment_id") == 10), landing)
    table = stream_rank_state(spark, landing, work, files_per_batch=2)
    assert sorted(map(tuple, table.rank_state().collect())) == \
        batch_state(records.filter(F.col("segment_id") == 10))
    # New shard files arrive; the same work folder continues from its
    # checkpoint and adds only them.
    land(spark, records.filter(F.col("segment_id") == 20), landing)
    table = stream_rank_state(spark, landing, work, files_per_batch=2)
    assert sorted(map(tuple, table.rank_state().collect())) == \
        batch_state(records)
    assert table.error_records().first()["error_records"] == 6


def test_stream_counts_equal_batch_counts(spark, records):
    landing = fresh_dir(spark, "test-landing")
    land(spark, records, landing)
    counts = stream_shard_outcomes(spark, landing,
                                   fresh_dir(spark, "test-counts"), 3)
    got = {(r["segment_id"], r["shard"]): (r["records"], r["kept"],
                                           r["dropped"], r["errors"])
           for r in counts.collect()}
    assert len(got) == 6
    assert all(v == (16, 14, 1, 1) for v in got.values())
    errors = stream_errors(spark, landing, fresh_dir(spark, "test-errors"), 1)
    assert errors.collect()[0]["error_records"] == 6


def test_a_backlog_of_small_files_is_one_batch(spark, records):
    landing, work = fresh_dir(spark, "test-landing"), fresh_dir(spark, "test-backlog")
    land(spark, records, landing)
    assert stream_shard_outcomes(spark, landing, work).count() == 6
    assert len(finished_folders(spark, f"{work}/counts", "batch-")) == 1


def test_replays_repeated_merges_and_compaction_change_nothing(spark, records):
    table = GraphStateTable(spark, fresh_dir(spark, "test-table") + "/state", compact_after=2)
    old, new = records.filter("shard < 1"), records.filter("shard = 1")
    assert merge_shards(old, table) and merge_shards(new, table)
    assert not merge_shards(new, table)
    assert table.upsert(records.filter("shard = 2"), tag="batch-1")
    assert not table.upsert(records.filter("shard = 2"), tag="batch-1")
    assert len(table.updates()) < 3
    again = GraphStateTable(spark, table.path)
    assert sorted(map(tuple, again.rank_state().collect())) == batch_state(records)
    assert again.error_records().first()[0] == 6


def test_an_update_writes_only_its_own_counts(spark):
    table = GraphStateTable(spark, fresh_dir(spark, "test-update") + "/state")
    table.upsert(spark.createDataFrame(
        [(f"http://a{i}/", doc(["x"]), 1, 0) for i in range(40)], SCHEMA))
    before = set(table.updates())
    table.upsert(spark.createDataFrame([("http://a0/", doc(["y"]), 1, 1)], SCHEMA))
    (added,) = set(table.updates()) - before
    assert spark.read.parquet(f"{added}/rows").count() == 2
    links = {r["url"]: r["links"] for r in table.rank_state().collect()}
    assert len(links) == 40 and links["http://a0/"] == ["x", "y"]
