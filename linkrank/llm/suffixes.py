"""Removing long strings that occur more than once in a corpus.

Strings are compared by their hashes, and a difference cover keeps most of them
from being sent. For any two places in texts some small common shift takes both to
places of the cover, so of two equal strings the cover holds a common part. First
only the parts at cover places are compared, one bucket of hashes at a time. Where
such a part occurs again, the strings around it are compared at their full length
in a second round, again by buckets. Memory is bounded by a bucket or a chunk of
documents.

Copies would repeat that work for each of their suffixes. So neighbouring
suffixes also form blocks that begin where the text itself says so, and blocks
that are equal as a whole send only the suffixes of the first.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.shared import ALONE, Names, Parcel, byte_values, compare, parts, text_bytes
from linkrank.sources.tables import read_table

LENGTH = 400
#: Blocks of suffixes begin where a hash of eight bytes has this many leading zeros.
CUT_BITS = 7


def difference_cover(length: int) -> tuple[int, np.ndarray]:
    """A period, and places in it whose differences yield every number below it.

    Uses the Colbourn-Ling construction with the largest period that leaves a
    common part of at least half of ``length``, which passages shorter than
    that never share.
    """
    r = 0
    while 24 * (r + 1) ** 2 + 36 * (r + 1) + 13 <= length // 2:
        r += 1
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) \
        + [2 * r + 2] * (r + 1) + [1] * r
    period = 24 * r * r + 36 * r + 13
    return (period, np.array([0, *accumulate(steps)])) if period <= length else (1, np.array([0]))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places chosen by the eight bytes that follow them."""
    four = np.zeros(max(0, len(data) - 3), np.uint32)
    for step in range(4):
        four |= data[step:step + len(four)].astype(np.uint32) << np.uint32(8 * step)
    mixed = (four[:-4] * np.uint32(0x9E3779B1)) ^ (four[4:] * np.uint32(0x85EBCA6B))
    return np.flatnonzero(mixed * np.uint32(0xC2B2AE35) >> np.uint32(32 - CUT_BITS) == 0)


class _Chunk:
    """Texts of a chunk with their blocks of suffixes and their cover places."""

    def __init__(self, texts: pa.Table, slots: int, length: int):
        self.slots, self.length = slots, length
        self.data, self.offsets = text_bytes(texts["text"])
        self.period, cover = difference_cover(length)
        size, found = length - self.period + 1, []
        for first, last in parts(self.offsets):
            begin, bounds = self.offsets[first], self.offsets[first:last + 1] - self.offsets[first]
            part = self.data[begin:self.offsets[last]]
            names, long = Names(byte_values(part)), np.diff(bounds) >= length
            begins, ends = bounds[:-1][long], bounds[1:][long]

            cuts = _cuts(part)
            text = np.searchsorted(begins, cuts, "right") - 1
            if len(begins):
                cuts = cuts[(text >= 0) & (cuts <= ends[text] - length)]
            starts = np.union1d(begins, cuts if len(begins) else begins).astype(np.int64)
            after = np.append(starts[1:], len(part))
            stops = np.minimum(after, ends[np.searchsorted(begins, starts, "right") - 1]
                               - length + 1) if len(begins) else starts
            blocks = stops - starts + length - 1

            places = [np.zeros(0, np.int64)]
            for a, b in zip(begins, ends):
                at = (np.arange(a, b - size + 1, self.period)[:, None] + cover).ravel()
                places.append(at[at + size <= b])
            places = np.concatenate(places)
            parcel = names.of(starts, blocks), names.slots(starts, blocks, slots), \
                names.of(places, size)
            found.append((starts + begin, stops + begin, places + begin, *parcel))
        self.starts, self.stops, self.places, blocks, block_slots, ranks = \
            (np.concatenate(column) for column in zip(*found))
        self.ranks = Parcel(np.append(blocks, ranks), np.append(
            block_slots, (ranks >> np.uint64(20)) % np.uint64(slots)))

    def spread(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Marks every place from each ``first`` up to before its ``stop``."""
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, first, 1)
        np.add.at(change, stop, -1)
        return np.cumsum(change, dtype=np.int32, out=change)[:-1] > 0

    def suffixes(self, chunk: int, answers: pa.Table) -> Parcel:
        """Suffixes near repeated parts at cover places, but of equal blocks only the first's."""
        blocks = len(self.starts)
        owners = self.ranks.owners(1, answers)[self.ranks.where]
        tied = (owners != ALONE) | self.ranks.repeated()
        self.equal = tied[:blocks]
        first = self.ranks.first[self.ranks.where[:blocks]] == np.arange(blocks)
        first &= (owners[:blocks] == ALONE) | (owners[:blocks] == chunk)

        places = self.places[tied[blocks:]]
        text = np.searchsorted(self.offsets, places, "right") - 1
        near = np.maximum(places - self.period + 1, self.offsets[text]), \
            np.minimum(places, self.offsets[text + 1] - self.length) + 1
        asked = self.spread(*(side[near[0] < near[1]] for side in near))
        asked &= self.spread(self.starts[first], self.stops[first])
        self.asked = np.flatnonzero(asked)
        names, slots = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for a, b in parts(self.offsets):
            begin, end = self.offsets[a], self.offsets[b]
            at = self.asked[slice(*np.searchsorted(self.asked, [begin, end]))] - begin
            if len(at):
                named = Names(byte_values(self.data[begin:end]))
                names.append(named.of(at, self.length))
                slots.append(named.slots(at, self.length, self.slots))
        return Parcel(np.concatenate(names), np.concatenate(slots))


def _remove(chunk: int, texts: pa.Table, slots: int, answers: pa.Table, length: int) -> pa.Table:
    """Cut the repeated strings out of a chunk's texts."""
    own = _Chunk(texts, slots, length)
    parcel = own.suffixes(chunk, answers)
    again = own.asked[(parcel.owners(2, answers)[parcel.where] != ALONE) | parcel.repeated()]
    covered = own.spread(
        np.append(again, own.starts[own.equal]),
        np.append(again + length, own.stops[own.equal] + length - 1))
    rows = []
    for a, b in pairwise(own.offsets):
        gone = covered[a:b]
        rows.append((b - a, np.count_nonzero(gone),
                     np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum()),
                     hashlib.sha256(own.data[a:b][~gone]).hexdigest()))
    n, removed, spans, digests = zip(*rows)
    return pa.table({"doc_id": texts["id"], "n_bytes": pa.array(n, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digests)})


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What stays of each document without strings that occur elsewhere too.

    Every byte covered by a string of ``length`` bytes that also starts at
    another place, in the same document or any other, is removed. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256``, one row per row of ``docs``. Repeated rows are equal
    documents, so they lose all their long strings. Null texts count as empty.
    ``doc_id`` must be a number.
    """
    return compare(
        docs, lambda chunk, texts, slots: _Chunk(texts, slots, length).ranks,
        lambda chunk, texts, slots, answers:
            _Chunk(texts, slots, length).suffixes(chunk, answers),
        partial(_remove, length=length),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the long strings that they share."""
    return remove_repeats(read_table(spark, sf_dir, "documents"))
