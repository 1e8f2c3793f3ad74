"""Removing passages that an earlier document already has.

Every chunk of documents names its word windows by hashes, and the names of all
chunks are compared. Words in a window that also stands in a document with a
smaller id are removed. Neighbouring windows that first occur in the same chunk
are counted as one factor; the count does not decide what is removed.

To compare only windows that can be found again, each window is first reduced to
its smallest word group, and only groups that occur elsewhere are followed up.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.shared import ALONE, Names, Parcel, byte_values, compare, parts, text_bytes
from linkrank.sources.tables import read_table

WINDOW_WORDS = 13
#: Words in the groups that stand for a window in the first round.
GROUP_WORDS = 5
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_NONE = np.uint64(2 ** 64 - 1)


def whole_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two independent hashes of each text."""
    digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in pairwise(offsets)]
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T


def word_names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and the number of its text."""
    names, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in parts(offsets):
        bounds = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = ~_SPACE[part]
        before, after = word[:-2].copy(), word[2:].copy()
        inner = bounds[(bounds > 0) & (bounds < len(part))]
        before[inner], after[inner - 1] = False, False
        starts = np.flatnonzero(word[1:-1] & ~before)
        ends = np.flatnonzero(word[1:-1] & ~after) + 1
        names.append(Names(byte_values(part)).of(starts, ends - starts))
        texts.append(np.searchsorted(bounds, starts, "right") - 1 + first)
    return np.concatenate(names), np.concatenate(texts)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    found = values[:len(values) - width + 1].copy()
    for step in range(1, width):
        pick(found, values[step:len(values) - width + 1 + step], out=found)
    return found


class _Chunk:
    """Documents of a chunk by rising id, with their words and word groups."""

    def __init__(self, texts: pa.Table, slots: int, window: int):
        self.texts, self.slots, self.window = texts.sort_by("id"), slots, window
        self.group = min(GROUP_WORDS, window)
        self.data, self.offsets = text_bytes(self.texts["text"])
        ids = self.texts["id"].to_pylist()
        self.order = np.cumsum([0, *(a != b for a, b in pairwise(ids))])[:len(ids)]
        self.words, self.text = word_names(self.data, self.offsets)
        self.named = Names(self.words)

        whole, self.other = whole_texts(self.data, self.offsets)
        _, first, where = np.unique(whole, return_index=True, return_inverse=True)
        self.copy = self.order[first][where] < self.order
        self.whole = whole

        width = window - self.group + 1
        starts = np.arange(max(0, len(self.words) - window + 1))
        self.valid = self.text[starts] == self.text[starts + window - 1]
        self.valid &= ~self.copy[self.text[starts]]
        self.least = self.chosen = np.zeros(0, np.uint64)
        if len(starts):
            groups = self.named.of(np.arange(len(self.words) - self.group + 1), self.group)
            self.least = sliding(groups, width, np.minimum)
            padded = np.zeros(len(groups) + width - 1, np.uint64)
            padded[width - 1:width - 1 + len(starts)] = np.where(self.valid, self.least, 0)
            self.places = np.flatnonzero(sliding(padded, width, np.maximum) == groups)
            self.groups, self.chosen = groups, groups[self.places]

    def groups_parcel(self) -> Parcel:
        return Parcel(np.concatenate([self.whole, self.chosen]), np.concatenate(
            [self.other, self.chosen >> np.uint64(20)]) % np.uint64(self.slots))

    def windows_parcel(self, chunk: int, answers: pa.Table) -> Parcel:
        """Windows whose smallest group occurs elsewhere, outside of copies."""
        parcel = self.groups_parcel()
        owners = parcel.owners(1, answers)[parcel.where]
        elsewhere = ((owners != ALONE) | parcel.repeated())[len(self.whole):]
        owners = owners[:len(self.whole)]
        self.copy = self.copy | ((owners != ALONE) & (owners < chunk))
        self.starts = np.zeros(0, np.int64)
        if len(self.valid):
            followed = np.full(len(self.groups), _NONE)
            followed[self.places[elsewhere]] = self.chosen[elsewhere]
            found = sliding(followed, self.window - self.group + 1, np.minimum) == self.least
            self.starts = np.flatnonzero(
                found & self.valid & ~self.copy[self.text[:len(self.valid)]])
        return Parcel(self.named.of(self.starts, self.window),
                      self.named.slots(self.starts, self.window, self.slots))


def _parse(chunk: int, table: pa.Table, slots: int, answers: pa.Table, window: int) -> pa.Table:
    """Remove the known windows of a chunk's documents and count their factors."""
    own = _Chunk(table, slots, window)
    parcel = own.windows_parcel(chunk, answers)
    block = parcel.owners(2, answers)[parcel.where]
    place = own.order[own.text[own.starts]]
    here = place[parcel.first][parcel.where] < place
    earlier = (block != ALONE) & (block < chunk)
    starts = own.starts[earlier | here]
    block = np.where(earlier, block, chunk)[earlier | here]

    text = own.text[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(block) != 0) | (np.diff(text) != 0)
    factors = np.bincount(text[new], minlength=len(own.order))
    change = np.zeros(len(own.words) + 1, np.int32)
    change[starts] += 1
    change[starts + window] -= 1
    covered = np.cumsum(change[:-1]) > 0

    bounds = np.searchsorted(own.text, np.arange(len(own.order) + 1))
    removed, digests = [], []
    for k, (a, b) in enumerate(pairwise(bounds)):
        if own.copy[k] and b - a >= window:
            gone, kept, factors[k] = b - a, [], 1
        else:
            kept = own.data[own.offsets[k]:own.offsets[k + 1]].tobytes().split()
            gone = int(np.count_nonzero(covered[a:b]))
            if gone:
                kept = [word for word, out in zip(kept, covered[a:b].tolist()) if not out]
        removed.append(gone)
        digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
    return pa.table({"doc_id": own.texts["id"], "n_words": np.diff(bounds),
                     "n_removed": pa.array(removed, pa.int64()),
                     "kept_sha256": pa.array(digests), "n_factors": factors})


def remove_known_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What stays of each document without passages of documents with smaller ids.

    Every word covered by ``window`` consecutive words that also stand in a
    document with a smaller id is removed. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (kept words joined by one space) and
    ``n_factors``, one row per row of ``docs``. Null texts count as empty.
    Rows that share an id never remove each other's words; null ids count as
    one id that is larger than all others. ``doc_id`` must be a number.
    """
    return compare(
        docs, lambda chunk, texts, slots: _Chunk(texts, slots, window).groups_parcel(),
        lambda chunk, texts, slots, answers:
            _Chunk(texts, slots, window).windows_parcel(chunk, answers),
        partial(_parse, window=window),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "n_removed long, kept_sha256 string, n_factors long")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return remove_known_passages(read_table(spark, sf_dir, "documents"))
