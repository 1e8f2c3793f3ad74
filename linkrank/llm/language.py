"""Telling a document's language by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, words
padded with a space) of a text, most frequent first. A document belongs to the
language whose profile differs least from its own: the distance sums how far
out of place each of its n-grams is.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.texts import map_texts, slices
from linkrank.sources.tables import read_table

#: N-grams kept of a language and of a document.
PROFILE_SIZE = 400
DOCUMENT_SIZE = 300
#: Documents used for learning the profiles, at most, chosen by a hash of the id.
SAMPLE_ROWS = 20_000
UNDETERMINED = "und"

_LETTER_BITS, _GROUP = 18, 1000


@cache
def _letters() -> np.ndarray:
    """Number of each code point's lower-case letter; 0 for all but letters."""
    codes = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        if unicodedata.category(char := chr(code))[0] == "L":
            codes[code] = ord(char.lower()[0])
    used = np.unique(codes)
    return np.searchsorted(used, codes).astype(np.uint64)


def ngram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, n-gram code, count) of 1 to 1,000 texts, sorted.

    A code packs up to three letter numbers. Other characters end a word.
    """
    data = " " + " ".join(texts) + "  "
    letters = _letters()[np.frombuffer(data.encode("utf-32-le", "replace"), "<u4")]
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(54),
                      [len(text) + 1 for text in texts])
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    bits = np.uint64(_LETTER_BITS)
    pair = (a << bits | b) << bits
    keys = np.concatenate([
        (owner | a)[a > 0],                                    # one letter
        (owner | pair | np.uint64(0x3FFFF))[(a > 0) | (b > 0)],  # two, or a word's edge
        (owner | pair | c)[(b > 0) & ((a > 0) | (c > 0))]])    # three, or two and an edge
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    counts = np.diff(np.append(first, len(keys)))
    found = keys[first]
    return (found >> np.uint64(54)).astype(np.int64), \
        (found & np.uint64((1 << 54) - 1)).astype(np.int64), counts


def ranked(owner: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each owner's ``size`` most frequent entries, and their ranks.

    Entries with equal counts keep their order.
    """
    at = np.arange(len(counts), dtype=np.int64)
    order = (owner << 53) | ((np.int64(1 << 26) - np.minimum(counts, (1 << 26) - 1)) << 26) | at
    order.sort()
    place = order & ((1 << 26) - 1)
    group = order >> 53
    rank = at - np.searchsorted(group, np.arange(group[-1] + 1 if len(at) else 0))[group]
    return place[rank < size], rank[rank < size]


def classify(texts: list[str], languages: list[str],
             profiles: list[np.ndarray]) -> tuple[list[str], list[float]]:
    """Nearest language and a score for each text.

    The score is 1 for a text that fits its profile perfectly and 0 for one
    that shares nothing with it. A text without letters is undetermined.
    """
    names, scores = [], []
    for first in range(0, len(texts), _GROUP):
        part = texts[first:first + _GROUP]
        owner, codes, counts = ngram_counts(part)
        place, rank = ranked(owner, counts, DOCUMENT_SIZE)
        owner, codes = owner[place], codes[place]
        distance = np.ones((len(languages), len(part)))
        total = np.bincount(owner, minlength=len(part))
        for row, profile in zip(distance, profiles):
            by_code = np.argsort(profile)
            at = np.searchsorted(profile, codes, sorter=by_code).clip(0, len(profile) - 1)
            found = profile[by_code[at]] == codes
            off = np.where(found, np.abs(by_code[at] - rank), PROFILE_SIZE)
            row[:] = np.bincount(owner, off.clip(0, PROFILE_SIZE), len(part)) \
                / (np.maximum(total, 1) * PROFILE_SIZE)
        best = distance.argmin(0) if languages else np.zeros(len(part), int)
        names += [languages[k] if languages and n else UNDETERMINED
                  for k, n in zip(best, total)]
        scores += [1 - float(distance[k, i]) if languages and n else 0.0
                   for i, (k, n) in enumerate(zip(best, total))]
    return names, scores


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in a batch of (lang, text)."""
    for batch in batches:
        languages, texts = (column.to_pylist() for column in batch.columns)
        for first, last in slices(texts):
            for name in sorted(set(languages[first:last])):
                joined = " ".join(text for lang, text in zip(
                    languages[first:last], texts[first:last]) if lang == name)
                _, codes, counts = ngram_counts([joined])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(codes), pa.string()),
                     pa.array(codes), pa.array(counts, pa.int64())],
                    names=["lang", "code", "n"])


def learn_profiles(docs: DataFrame, sample_rows: int = SAMPLE_ROWS
                   ) -> tuple[list[str], list[np.ndarray]]:
    """The profile of each language in ``docs`` (columns doc_id, text, lang).

    Learns from at most ``sample_rows`` documents; rows without a text or a
    language are skipped. Equal counts are ordered by n-gram.
    """
    sample = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id", "lang")
              .limit(sample_rows).select("doc_id").distinct())
    counted = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
               .join(F.broadcast(sample), "doc_id", "left_semi").select("lang", "text")
               .mapInArrow(_count_ngrams, "lang string, code long, n long")
               .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = (counted.withColumn("rank", F.row_number().over(by_count))
            .where(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank")
            .select("lang", "code").toArrow())
    languages, codes = rows["lang"].to_numpy(), rows["code"].to_numpy()
    names = sorted(set(languages))
    return names, [codes[languages == name] for name in names]


def identify_language(docs: DataFrame, languages: list[str],
                      profiles: list[np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``lang_pred`` is "und" with score 0 where the text is null or has no
    letter. Repeated rows and null ids are classified like all others.
    """
    return map_texts(docs, partial(_columns, languages=languages, profiles=profiles),
                     "lang_pred string, score double")


def _columns(texts: list[str], languages: list[str], profiles: list[np.ndarray]) -> list:
    return list(classify(texts, languages, profiles))


def held_out_documents():
    """Condition for the quarter of documents that profiles never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all documents, with a quarter of the ids held out of learning."""
    docs = read_table(spark, sf_dir, "documents")
    learned = learn_profiles(docs.where(~held_out_documents()))
    return identify_language(docs, *learned).select(
        "doc_id", held_out_documents().alias("held_out"), "lang_pred", "score")
