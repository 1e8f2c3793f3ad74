"""Scoring how likely a document is good training text.

Histogram gradient-boosted trees look at statistics of the whole text: word
and line lengths, repetition and the mix of characters. They are fitted to a
bounded sample of labelled documents and then score every document in numpy.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import trees
from linkrank.llm.texts import map_texts
from linkrank.sources.tables import read_table

#: Labelled documents used for fitting, at most; they are chosen by a hash of the id.
SAMPLE_ROWS = 20_000

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?",
            b"|<>{}[]=/\\_", b"#$%&*@^~+", b"\n", bytes(range(128, 256)))
_RUN = re.compile(r"([^\s\w])\1{2,}")


def statistics(text: str) -> list[float]:
    """Numbers that describe a text; all are defined for an empty one."""
    data, words = text.encode("utf-8", "replace"), text.split()
    size, count = max(1, len(data)), max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    common = Counter(words).most_common(1)
    return [len(data), len(words), size / count,
            max(map(len, words), default=0), len(set(words)) / count,
            common[0][1] / count if common else 0,
            len(lines), len(set(lines)) / max(1, len(lines)),
            len(words) / max(1, len(lines)),
            sum(map(len, _RUN.findall(text))) / count,
            *((len(data) - len(data.translate(None, chars))) / size
              for chars in _CLASSES)]


def _statistics_column(texts: list[str]) -> list:
    return [[statistics(text) for text in texts]]


def _scores(texts: list[str], model: trees.Trees) -> list:
    return [model.score(np.array([statistics(text) for text in texts], float))]


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> trees.Trees:
    """Fit trees to at most ``sample_rows`` labelled documents.

    Rows of ``labels`` with a null id or label are skipped, and an id with
    several labels takes their rounded mean. Without any label every document
    gets the same score.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
              .groupBy("doc_id").agg(F.round(F.avg(label_col)).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi")
    rows = (map_texts(texts, _statistics_column, "x array<double>")
            .join(sample, "doc_id").orderBy("doc_id").select("x", "label").toArrow())
    return trees.fit(np.array(rows["x"].to_pylist(), float), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: trees.Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of docs.

    Repeated rows, null ids and empty texts are scored like all others.
    """
    return map_texts(docs, partial(_scores, model=model), "score double")


def document_quality(spark: SparkSession, sf_dir: str,
                     threshold: float = 0.3) -> DataFrame:
    """Quality of all documents, with a fifth of the ids held out of the fit."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
