"""Toxic passages against brute force, and toxicity on held-out documents."""

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm import toxicity


def all_maximal(scores):
    """Split at the best segment, then do the same on both sides of it."""
    def within(low, high):
        total = np.concatenate([[0], np.cumsum(scores[low:high])])
        best = max(((total[j] - total[i], i - j, -i) for i in range(len(total))
                    for j in range(i + 1, len(total))), default=(0,))
        if best[0] <= 0:
            return []
        first = low - best[2]
        end = first - best[1]
        return [*within(low, first), (best[0], first, end), *within(end, high)]
    return within(0, len(scores))


def test_maximal_passages_against_brute_force():
    chance = np.random.default_rng(3)
    for size in (0, 1, 2, 9, 25, 40):
        for _ in range(40):
            scores = chance.integers(-500, 500, size) + chance.random(size)  # no ties
            assert [(first, end) for _, first, end in toxicity.passages(scores)] == \
                [(first, end) for _, first, end in all_maximal(scores)]


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    hits, flagged, toxic = found.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"),
                                     F.sum("toxic")).first()
    assert hits / flagged > 0.9 and hits / toxic > 0.65


def test_toxicity_of_odd_rows_and_without_labels(spark):
    # The insults are made up for the test.
    texts = ["the day was fine", "you zorgle blat", "zorgle zorgle", "a fine day you had", None, "", "?!",
             "İzorgle " * 3] * 20 + ["x " * 200_000]
    docs = spark.createDataFrame([(at, text, "clash") for at, text in enumerate(texts)] + [(None, "a", "b")],
                                 "doc_id long, text string, label string")
    labels = spark.createDataFrame([(at, int("zorgle" in (text or ""))) for at, text in enumerate(texts)]
                                   + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(found) == docs.count()
    assert found[1]["score"] > 0.7 > found[0]["score"] and found[4]["score"] < 0.5
    assert found[1]["passages"] == "4:15" and found[0]["passages"] == ""
    for none in (labels.limit(0), labels.where("toxic = 0")):
        scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none))
        assert scores.select("score").distinct().count() == 1
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels)).isEmpty()
