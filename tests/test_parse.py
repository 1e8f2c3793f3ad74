import pytest
from pyspark.sql import functions as F

from linkrank.operators.parse import classify_records, error_records, \
    kept_captures

import brute_force


def OK(links):
    return ('{"disposition":"SUCCESS","content":{"type":"html-doc","links":'
            + links + "}}")


# Hand-made metadata documents, one per rule of the ingest's validation.
CASES = [
    ("plain", OK('[{"href":"b"},{"href":"c"}]'), "keep", ["b", "c"]),
    ("padded", '{"disposition":"\\tsuccess ","content":{"type":" HTML-Doc "}}',
     "keep", []),
    ("empty links", OK("[]"), "keep", []),
    ("no href", OK('[{"text":"x"},{"href":" b\\n"}]'), "keep", ["b"]),
    ("repeat", OK('[{"href":"b"},{"href":"b"}]'), "keep", ["b", "b"]),
    ("numeric href", OK('[{"href":7}]'), "keep", ["7"]),
    ("number as written", OK('[{"href" : 1.50},{"href":\n2.0}]'), "keep", ["1.50", "2.0"]),
    ("bracket in text", OK('[{"href":"{b}"},{"href":"[c"}]'), "keep", ["{b}", "[c"]),
    ("object after text", OK('[{"href":"{b}"},{"href":{"c":1}}]'), "error", None),
    ("blank href", OK('[{"href":"  "},{"href":"a"}]'), "keep", ["a"]),
    ("duplicate key", '{"disposition":"FAILURE","disposition":"SUCCESS",'
     '"content":{"type":"html-doc"}}', "keep", []),
    ("no disposition", '{"content":{"type":"html-doc"}}', "drop", None),
    ("failed fetch", '{"disposition":"FAILURE","content":5}', "drop", None),
    ("no content", '{"disposition":"SUCCESS"}', "drop", None),
    ("no type", '{"disposition":"SUCCESS","content":{}}', "drop", None),
    ("not html", '{"disposition":"SUCCESS","content":{"type":"pdf-doc",'
     '"links":null}}', "drop", None),
    ("truncated", '{"disposition":', "error", None),
    ("trailing text", OK("[]") + " x", "error", None),
    ("trailing bracket", OK("[]") + "]", "error", None),
    ("second value", OK("[]") + ", 5", "error", None),
    ("two documents", OK("[]") + OK("[]"), "error", None),
    ("trailing space", OK("[]") + " \n", "keep", []),
    ("array root", "[1]", "error", None),
    ("empty", "", "error", None),
    ("null disposition", '{"disposition":null}', "error", None),
    ("null content", '{"disposition":"SUCCESS","content":null}', "error", None),
    ("null type", '{"disposition":"SUCCESS","content":{"type":null}}',
     "error", None),
    ("null links", OK("null"), "error", None),
    ("string link", OK('[{"href":"b"},"c"]'), "error", None),
    ("null href", OK('[{"href":"b"},{"href":null}]'), "error", None),
    ("object href", OK('[{"href":{}}]'), "error", None),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(f"http://x/{i}", text, 1, 0) for i, (_, text, _, _) in
            enumerate(CASES)]
    return spark.createDataFrame(
        rows, "url STRING, json STRING, segment_id BIGINT, shard INT")


def test_outcomes_follow_the_rules(records):
    got = {r["url"]: r["outcome"] for r in
           classify_records(records).select("url", "outcome").collect()}
    for i, (name, _, outcome, _) in enumerate(CASES):
        assert got[f"http://x/{i}"] == outcome, name


def test_brute_force_agrees_on_every_case():
    for name, text, outcome, _ in CASES:
        assert brute_force.classify(text)[0] == outcome, name


def test_kept_links_are_trimmed_and_kept_in_order(records):
    got = {r["url"]: r["links"] for r in kept_captures(records).collect()}
    for i, (name, _, outcome, links) in enumerate(CASES):
        if outcome == "keep":
            assert got[f"http://x/{i}"] == links, name
        else:
            assert f"http://x/{i}" not in got, name


def test_error_records_are_returned_whole(records):
    bad = error_records(records)
    assert bad.columns == records.columns
    assert bad.count() == sum(1 for c in CASES if c[2] == "error")


def test_classification_matches_brute_force_on_odd_table(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/crawl_records.parquet")
    got = classify_records(table).select("json", "outcome", "hrefs") \
        .collect()
    for r in got:
        outcome, hrefs = brute_force.classify(r["json"])
        assert r["outcome"] == outcome, r["json"][:200]
        if outcome == "keep":
            assert r["hrefs"] == hrefs, r["json"][:200]


def test_error_count_is_observed_during_the_scan(spark, records):
    from pyspark.sql import Observation
    seen = Observation("errors")
    kept_captures(records, observation=seen).write.format("noop") \
        .mode("overwrite").save()
    assert seen.get["error_records"] == \
        sum(1 for c in CASES if c[2] == "error")
    assert records.filter(F.col("json") == "").count() == 1


def test_links_are_read_without_copying_the_document(records, capsys):
    classify_records(records).select("outcome").explain()
    assert "$[0], " not in capsys.readouterr().out
