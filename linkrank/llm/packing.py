"""Cutting documents into token sequences of balanced attention cost.

Every document becomes its token ids and an end mark. Full-length pieces form
sequences of their own. The rest, longest first, goes to the sequence with the
lowest estimated cost (linear plus quadratic in the length of each piece) that
has room for it. It is cut only where none has, to fill the roomiest. The last,
partly filled length is made up of powers of two, so sequences need no padding.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from linkrank.llm.texts import slices
from linkrank.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Cost of a piece of n tokens: n + QUADRATIC_COST * n * n.
QUADRATIC_COST = 1 / 512

#: Two forms of one vocabulary. Both give the same ids; the first is read several times
#: faster, but its library fails on white space of some 200,000 characters in a row.
RANK_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
LONG_SPACE = 50_000
SPECIAL = {"<|endoftext|>": 50256}
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
            r"|\s+(?!\S)|\s+")

_PIECE = T.StructType([T.StructField(name, T.LongType()) for name in (
    "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


@cache
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL)


@cache
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The text's token ids and the end mark."""
    if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        ids = _tokenizer(folder).encode(text, add_special_tokens=False).ids
        return np.array([*ids, END_OF_DOCUMENT], "<u4")
    encoding = _encoding(folder)
    special = any(mark in text for mark in SPECIAL)
    ids = encoding.encode(text, allowed_special="all") if special \
        else encoding.encode_ordinary(text)
    return np.array([*ids, END_OF_DOCUMENT], "<u4")


def capacities(tokens: int, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of sequences that hold ``tokens`` exactly: full ones, then powers of two."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << b for b in range(size.bit_length() - 1, -1, -1)
                                        if rest >> b & 1]


class _Open:
    """Sequences with room left: a heap by cost for each room, and a tree over the heaps.

    A node of the tree holds the lowest (cost, sequence) of the rooms below it.
    """

    NONE = (float("inf"), -1)

    def __init__(self, size: int):
        self.size, self.roomiest = size, size
        self.heaps = [[] for _ in range(size + 1)]
        self.lowest = [self.NONE] * (2 * size)

    def _update(self, room: int) -> None:
        node = self.size + room - 1
        self.lowest[node] = self.heaps[room][0] if self.heaps[room] else self.NONE
        while node > 1:
            node //= 2
            self.lowest[node] = min(self.lowest[2 * node], self.lowest[2 * node + 1])

    def add(self, cost: float, sequence: int, room: int) -> None:
        heapq.heappush(self.heaps[room], (cost, sequence))
        self._update(room)

    def take(self, length: int, rooms: list[int]) -> tuple[float, int]:
        """Remove the cheapest sequence with room for ``length``, or else of the roomiest."""
        while not self.heaps[self.roomiest]:  # rooms only shrink
            self.roomiest -= 1
        node = self.size + min(length, self.roomiest) - 1
        found = self.lowest[node]
        while node > 1:
            if node % 2 == 0:
                found = min(found, self.lowest[node + 1])
            node //= 2
        room = rooms[found[1]]
        heapq.heappop(self.heaps[room])
        self._update(room)
        return found


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Assign every token to one place: (document, start, length, sequence, offset).

    Sequences of equal cost are filled in order of their number, documents of
    equal length in theirs.
    """
    pieces, rest, sequence = [], [], 0
    for document, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            pieces.append((document, start, size, sequence, 0))
            sequence += 1
        if length % size:
            rest.append((-(length % size), document, length - length % size))
    room = [*[0] * sequence, *capacities(-sum(r[0] for r in rest), size)]
    used = [0] * len(room)
    places = _Open(size)
    for at in range(sequence, len(room)):
        places.add(0.0, at, room[at])
    heapq.heapify(rest)
    while rest:
        length, document, start = heapq.heappop(rest)
        length = -length
        cost, at = places.take(length, room)
        taken = min(length, room[at])
        pieces.append((document, start, taken, at, used[at]))
        used[at] += taken
        room[at] -= taken
        if room[at]:
            places.add(cost + taken + QUADRATIC_COST * taken ** 2, at, room[at])
        if taken < length:
            heapq.heappush(rest, (taken - length, document, start + taken))
    return pieces


def _pack_batches(batches: Iterator[pa.RecordBatch], folder: str,
                  size: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for first, last in slices(texts):
            ids = [token_ids(text, folder) for text in texts[first:last]]
            document, start, length, sequence, offset = np.array(
                pack([len(x) for x in ids], size), np.int64).T
            crc = [zlib.crc32(ids[d][s:s + n].tobytes())
                   for d, s, n in zip(document, start, length)]
            total = np.array([len(x) for x in ids])[document]
            owner = batch.column(0).slice(first, last - first).take(pa.array(document))
            yield pa.RecordBatch.from_arrays(
                [owner, *map(pa.array, (start, length, np.array(crc, np.int64), total,
                                        sequence + number, offset))],
                names=[batch.schema.names[0], *_PIECE.names])
            number += int(sequence.max()) + 1


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece: its document, its place there (``start``, ``length``,
    ``doc_tokens``) and in its sequence (``sequence_id``, ``offset``), and a
    checksum of its ids. An empty or null text is one end mark. Each row of
    ``docs`` is a document of its own, repeated rows and null ids included.
    ``size`` is a power of two. ``tokenizer_dir`` (default: the environment
    variable TOKENIZER_DIR) must be readable on every executor.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    fields = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           *_PIECE.fields])
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))) \
        .mapInArrow(partial(_pack_batches, folder=folder, size=size), fields)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of the corpus, packed for training."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
