"""Scoring documents for toxicity by their most toxic passages.

Every word gets the log-odds of standing in a toxic document rather than a clean
one. Counts are smoothed by Dirichlet priors: a word's prior is the rate of its
beginning, whose prior is that of a shorter one, so that rare words lean on their
relatives. A linear-time scan then finds every maximal passage, one that no longer
or shorter neighbour beats. The best passage of a clean text follows an
extreme-value distribution that shifts with the text's length. The distance from
it decides the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.texts import map_texts, slices
from linkrank.sources.tables import read_table

#: Words and their beginnings share this many counters, which bounds the model's size.
SLOTS = 1 << 20
#: Lengths of the beginnings that a word's prior comes from.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Weight of a prior, in words.
PRIOR = 10.0
#: What each word must bring to lengthen a passage.
TOLL = 0.5
#: Labelled documents whose words are counted, at most, chosen by a hash of the id.
SAMPLE_ROWS = 100_000
#: Those of them that calibrate the score, at most.
CALIBRATION_ROWS = 20_000
#: Passages reported are those that at most this share of clean texts reach by chance.
SIGNIFICANCE = 0.01
#: Evidence beyond this makes no difference.
CERTAIN = 20.0
#: Words that a task remembers the log-odds of.
REMEMBERED = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")


def slots_of(words: list[str]) -> np.ndarray:
    """Counters of each word's beginnings, shortest first, and of the word itself."""
    found = np.full((len(words), len(BEGINNINGS) + 1), SLOTS)
    for row, word in enumerate(words):
        keys = [word[:n] for n in BEGINNINGS if n < len(word)]
        for level, key in enumerate([*keys, f"{word} "]):
            found[row, level] = xxhash.xxh64_intdigest(key.encode("utf-8", "replace")) % SLOTS
    return found


def log_odds(toxic: np.ndarray, clean: np.ndarray, overall: float) -> np.ndarray:
    """Log-odds against the overall rate from the counts of :func:`slots_of`' counters."""
    rate = np.full(len(toxic), overall)
    for yes, no in zip(toxic.T, clean.T):
        rate = (yes + PRIOR * rate) / (yes + no + PRIOR)
    return np.log(rate / (1 - rate)) - math.log(overall / (1 - overall))


def passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, first, end), in order.

    Each positive score starts a segment. It swallows an earlier one, and all
    between, where that makes it score more than either. ``back`` leads from a
    segment to the last one before it that began at a lower running total.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        low, high, first = total[at], total[at + 1], at
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][0] >= low:
                back = found[back][4]
            if back < 0 or found[back][1] >= high:
                break
            low, _, first, _, earlier = found[back]
            del found[back:]
            back = earlier
        found.append((low, high, first, at + 1, back))
    return [(float(high - low), first, end) for low, high, first, end, _ in found]


@dataclass
class Toxicity:
    """Word counts of toxic and clean texts, and the calibration of passages.

    A passage of score s in a text of n words has the evidence ``s - log(n) - shift``,
    at most CERTAIN. Scores are logarithms of likelihood ratios, so for the best passage
    of a clean text that follows the standard Gumbel distribution.
    """

    toxic: np.ndarray
    clean: np.ndarray
    overall: float
    shift: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """What each word adds to a passage."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list({word for word in words if word not in self.known}):
            slots = slots_of(new)
            self.known.update(zip(new, (log_odds(self.toxic[slots], self.clean[slots],
                                                 self.overall) - TOLL).tolist()))
        return _once_in_a_row(words, np.array([self.known[word] for word in words], float))

    def scores_without(self, words: list[str], label: int) -> np.ndarray:
        """The same, as if the text with these words had not been counted."""
        place = {word: at for at, word in enumerate(dict.fromkeys(words))}
        slots = slots_of(list(place))
        _, slot = np.unique(slots, return_inverse=True)
        own = np.bincount(slot.ravel())[slot.reshape(slots.shape)]
        own[slots == SLOTS] = 0
        scores = log_odds(self.toxic[slots] - own * label, self.clean[slots] - own * (1 - label),
                          self.overall) - TOLL
        return _once_in_a_row(words, scores[[place[word] for word in words]])

    def evidence(self, score: float, n_words: int) -> float:
        return min(CERTAIN, score - math.log(max(1, n_words)) - self.shift)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Chance that a text with this evidence is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -50, 50)))


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _once_in_a_row(words: list[str], scores: np.ndarray) -> np.ndarray:
    """Let a word that repeats the one before it add nothing but the toll."""
    again = [False, *map(str.__eq__, words, words[1:])][:len(words)]
    return np.where(again, -TOLL, scores)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per counter and label, summed over a slice. A word counts once a text."""
    for batch in batches:
        labels, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, last in slices(texts):
            for label in (0, 1):
                uses = Counter()
                for at in range(first, last):
                    if labels[at] == label:
                        uses.update(set(_words(texts[at])))
                slots = slots_of(list(uses))
                slot, place = np.unique(slots, return_inverse=True)
                count = np.bincount(place.ravel(), np.repeat(
                    np.fromiter(uses.values(), np.int64, len(uses)), slots.shape[1]), len(slot))
                # The spare counter stands for all words of the text.
                count[slot == SLOTS] = sum(uses.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slot), label, np.int32)), pa.array(slot.astype(np.int32)),
                     pa.array(count.astype(np.int64))], ["label", "slot", "uses"])


def _best_without(batches: Iterator[pa.RecordBatch], model: Toxicity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, found = batch.column(0).to_pylist(), []
        for label, text in zip(labels, batch.column(1).to_pylist()):
            words = _words(text)
            scores = model.scores_without(words, label) if words else np.zeros(0)
            found.append((max((s for s, *_ in passages(scores)), default=0.0), len(words)))
        best, count = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels, pa.int32()), pa.array(best, pa.float64()),
             pa.array(count, pa.int64())], ["label", "best", "n_words"])


def _calibrate(model: Toxicity, label: np.ndarray, best: np.ndarray, n_words: np.ndarray) -> None:
    """Fit the clean texts' extreme-value distribution, then the chance of being toxic."""
    evidence = best - np.log(np.maximum(1, n_words))
    if (label == 0).any():
        # The median, unlike the mean, is safe from clean texts with odd passages.
        model.shift = float(np.median(evidence[label == 0]) + math.log(math.log(2)))
    x = np.stack([np.minimum(CERTAIN, evidence - model.shift), np.ones(len(best))], 1)
    weights = np.array([1.0, math.log(model.overall / (1 - model.overall))])
    for _ in range(30):  # Newton's method, with a weak prior that keeps it finite
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        weights = weights + np.linalg.solve(
            (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2,
            x.T @ (label - p) - 1e-2 * (weights - [1.0, 0.0]))
    model.slope, model.intercept = max(0.0, float(weights[0])), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> Toxicity:
    """Count the words of at most ``sample_rows`` labelled documents and calibrate the score.

    Rows of ``labels`` with a null id or label are skipped, and an id with several
    labels takes their rounded mean. Each calibration text is scored without its
    own words. Without labels of both kinds every document gets the same score.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
             .groupBy("doc_id").agg(F.round(F.avg(label_col)).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id"))

    def texts(rows: int) -> DataFrame:
        return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
            F.broadcast(known.limit(rows)), "doc_id").select("label", "text")

    counted = (texts(sample_rows).mapInArrow(_count_words, "label int, slot int, uses long")
        .groupBy("label", "slot").agg(F.sum("uses").alias("uses")).toArrow())
    counts = np.zeros((2, SLOTS + 1), np.float32)
    counts[counted["label"].to_numpy(), counted["slot"].to_numpy()] = counted["uses"].to_numpy()
    clean, toxic = counts[:, SLOTS].tolist()
    counts[:, SLOTS] = 0
    overall = toxic / (clean + toxic) if clean and toxic else 0.5
    model = Toxicity(counts[1], counts[0], overall)
    if not (clean and toxic):
        model.slope = 0.0
        return model
    found = texts(min(sample_rows, CALIBRATION_ROWS)).mapInArrow(
        partial(_best_without, model=model), "label int, best double, n_words long").toArrow()
    _calibrate(model, *np.array(sorted(zip(*(c.to_pylist() for c in found.columns)))).T)
    return model


def toxic_passages(text: str, model: Toxicity) -> tuple[float, list[tuple[int, int]]]:
    """Evidence of the best passage, and all significant ones as code point spans."""
    words = _words(text)
    scored = [(model.evidence(score, len(words)), first, end)
              for score, first, end in passages(model.word_scores(words))]
    limit = -math.log(-math.log(1 - SIGNIFICANCE))
    spans = [(first, end) for evidence, first, end in scored if evidence >= limit]
    if spans:
        # Lower-casing may change a text's length, so words are placed in the text itself.
        places = [m.span() for m in _WORD.finditer(text)]
        if len(places) == len(words):
            spans = [(places[first][0], places[end - 1][1]) for first, end in spans]
        else:
            spans = [(0, len(text))]
    return max((e for e, *_ in scored), default=model.evidence(0.0, len(words))), spans


def _columns(texts: list[str], model: Toxicity) -> list:
    found = [toxic_passages(text, model) for text in texts]
    return [model.probability(np.array([evidence for evidence, _ in found], float)),
            [",".join(f"{start}:{end}" for start, end in spans) for _, spans in found]]


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``passages`` of every row.

    ``passages`` lists ``start:end`` of all significant passages in code points, the
    end exclusive. Repeated rows, null ids and empty texts are scored like all others.
    """
    return map_texts(docs, partial(_columns, model=model), "score double, passages string")


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all documents, with a third of the ids held out of the fit."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
