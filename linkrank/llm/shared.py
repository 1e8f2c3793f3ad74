"""Finding which pieces of text occur in more than one part of a corpus.

The corpus is cut into chunks of documents by id. Each chunk names its pieces
by 64-bit hashes and sends every distinct name once, sorted into slots. A slot
collects the names of all chunks, sorts them and answers each chunk with the
first chunk that holds the name. A piece that most documents share is thus sent
once per chunk, not once per document, and no task holds more than a slot or a
chunk. Their numbers follow the size of the corpus, so tasks do not grow with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALONE = -1
#: Bytes hashed at once, unless one text is longer.
PART_BYTES = 1 << 20
#: Text in a chunk, about.
CHUNK_BYTES = 4 << 20
#: A small corpus is still cut into four chunks for each of so many slots.
LEAST_SLOTS = 4
_BASE = 0x9E3779B97F4A7C15
#: A random number for each byte value.
_BYTES = np.random.default_rng(2024).integers(0, 2 ** 64, 256, np.uint64)
SENT = "round int, chunk int, slot int, names binary"
ANSWERED = "round int, chunk int, slot int, owners binary"


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full((2, size), 1, np.uint64)
    up[1:], down[1:] = _BASE, pow(_BASE, -1, 2 ** 64)
    return np.cumprod(up), np.cumprod(down)


class Names:
    """Hashes of any stretch of a sequence, from one pass over it.

    They are polynomials modulo 2^64 whose bits are then mixed. Equal stretches
    have equal names wherever they stand.
    """

    def __init__(self, values: np.ndarray):
        size = 1 << max(10, len(values).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])
        self._values = values

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        name = (self._sums[start + length] - self._sums[start]) * self._down[start]
        name ^= name >> np.uint64(32)
        name *= np.uint64(0xD6E8FEB86659FD93)
        return name ^ name >> np.uint64(29)

    def slots(self, start: np.ndarray, length: np.ndarray | int, count: int) -> np.ndarray:
        sums = np.append(np.uint64(0), np.cumsum(self._values ^ self._values >> np.uint64(31)))
        return ((sums[start + length] - sums[start]) >> np.uint64(16)) % np.uint64(count)


def byte_values(data: np.ndarray) -> np.ndarray:
    """Random numbers that stand for the bytes of a text."""
    return _BYTES[data]


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, and where each begins and ends."""
    texts = pa.concat_arrays([part.cast(pa.large_binary()) for part in column.chunks])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def parts(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Runs of texts with about PART_BYTES bytes."""
    cuts, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART_BYTES)))
        last = min(last, len(offsets) - 1)
        cuts.append((first, last))
        first = last
    return cuts


def _packed(batch: pa.RecordBatch) -> bytes:
    """Documents as compressed bytes: texts that travel together take less room."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(chunk: pa.Table) -> pa.Table:
    """``id`` and ``text`` of a chunk's documents, in the same order each time."""
    return pa.concat_tables(pa.ipc.open_stream(part).read_all()
                            for part in sorted(chunk["texts"].to_pylist()))


def document_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``chunk`` and packed ``texts`` of all documents, and the number of slots.

    There are four chunks to a slot, as a chunk's texts take more memory.

    Chunks are ranges of ids, so an id in an earlier chunk is smaller. Null
    ids count as the largest.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = max(LEAST_SLOTS, -(-size // (4 * CHUNK_BYTES)))
    shares = [k / (4 * slots) for k in range(1, 4 * slots)]
    bounds = np.unique(docs.approxQuantile("doc_id", shares, 0.05 / slots))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.float64(), safe=False).fill_null(np.inf)
            chunk = np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False))
            order = np.argsort(chunk, kind="stable")
            numbers, starts = np.unique(chunk[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers.astype(np.int32)),
                 pa.array([_packed(batch.take(pa.array(part))) for part
                           in np.split(order, starts[1:])] if len(order) else [], pa.binary())],
                names=["chunk", "texts"])

    return docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(deal, "chunk int, texts binary").repartition(4 * slots, "chunk"), slots


def to_planes(values: np.ndarray) -> bytes:
    """Numbers stored byte place by byte place, which compresses better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(stored: list[bytes], kind: type) -> np.ndarray:
    """The numbers of several stored arrays, one after the other."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(
        np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(size, -1).T).view(kind).ravel()
        for part in stored)])


class Parcel:
    """The distinct names of a chunk, sorted by slot and name.

    ``first`` is where each name occurs first, and ``where`` leads from each
    occurrence to its name.
    """

    def __init__(self, names: np.ndarray, slots: np.ndarray):
        order = np.lexsort((names, slots))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(names[order]) != 0) | (np.diff(slots[order]) != 0)
        self.first = order[new]
        self.names, self.slots = names[self.first], slots[self.first]
        self.where = np.empty(len(order), np.int64)
        self.where[order] = np.cumsum(new) - 1

    def repeated(self) -> np.ndarray:
        """Whether each occurrence has another one in this chunk."""
        return np.bincount(self.where, minlength=len(self.first))[self.where] > 1

    def send(self, number: int, chunk: int) -> pa.Table:
        """Rows of SENT, one for each slot."""
        slots, starts = np.unique(self.slots, return_index=True)
        return pa.table({
            "round": pa.array(np.full(len(slots), number, np.int32)),
            "chunk": pa.array(np.full(len(slots), chunk, np.int32)),
            "slot": pa.array(slots.astype(np.int32)),
            "names": pa.array([to_planes(part) for part in np.split(self.names, starts[1:])]
                              if len(slots) else [], pa.binary())})

    def owners(self, number: int, answers: pa.Table) -> np.ndarray:
        """First chunk with each name, or ALONE if no other chunk has it."""
        rows = sorted(zip(*(answers[c].to_pylist() for c in ("round", "slot", "owners"))))
        return from_planes([owners for sent, _, owners in rows if sent == number], np.int32)


def _answer(table: pa.Table) -> pa.Table:
    """Compare the names that all chunks sent to one slot."""
    table = table.sort_by("chunk")
    chunks, names = table["chunk"].to_numpy(), table["names"].to_pylist()
    sizes = np.array([len(part) // 8 for part in names])
    names, owner = from_planes(names, np.uint64), np.repeat(chunks, sizes)
    order = np.argsort(names, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(names[order]) != 0))
    counts = np.diff(np.append(edges, len(order)))
    first = np.where(counts > 1, owner[order[edges]], ALONE).astype(np.int32)
    owners = np.empty(len(order), np.int32)
    owners[order] = np.repeat(first, counts)
    return pa.table({
        "round": table["round"], "chunk": table["chunk"], "slot": table["slot"],
        "owners": pa.array([to_planes(part) for part in np.split(owners, np.cumsum(sizes)[:-1])],
                           pa.binary())})


def answered(sent: DataFrame, slots: int) -> DataFrame:
    """For every row of SENT the owners of its names, as rows of ANSWERED."""
    return sent.repartition(slots, "slot").groupBy("slot").applyInArrow(_answer, ANSWERED)


def compare(docs: DataFrame, ask: Callable, ask_again: Callable, finish: Callable,
            schema: str) -> DataFrame:
    """Run a comparison in two rounds over chunks of documents.

    ``ask(chunk, table, slots)`` returns the first round's parcel,
    ``ask_again`` gets the answers too and returns the second's, and
    ``finish`` makes the result's rows from both rounds' answers. All three
    read the same shuffled documents.
    """
    chunks, slots = document_chunks(docs)
    grouped = chunks.groupBy("chunk")

    def number(table: pa.Table) -> int:
        return table["chunk"][0].as_py()

    def second(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return ask_again(number(texts), unpacked(texts), slots, answers) \
            .send(2, number(texts))

    first = answered(grouped.applyInArrow(
        lambda texts: ask(number(texts), unpacked(texts), slots)
        .send(1, number(texts)), SENT), slots)
    again = answered(grouped.cogroup(first.groupBy("chunk")).applyInArrow(second, SENT), slots)
    return grouped.cogroup(first.unionByName(again).groupBy("chunk")).applyInArrow(
        lambda texts, answers: finish(number(texts), unpacked(texts), slots, answers), schema)
