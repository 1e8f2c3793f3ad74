"""Running a function of whole texts over a table of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters of text handed to a function at once, unless one text is longer.
SLICE_CHARS = 1_000_000


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about SLICE_CHARS characters."""
    first = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield first, at + 1
            first, size = at + 1, 0
    if first < len(texts):
        yield first, len(texts)


def map_texts(docs: DataFrame, compute: Callable[[list[str]], list],
              schema: str, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """One output row for each row of ``docs``: its id and computed columns.

    ``compute`` gets a list of texts (null as "") and returns one sequence per
    column of ``schema``. Only the id and the text are read, so other columns
    of ``docs`` may have any name. Rows with a null or repeated id are
    computed like all others.
    """
    id_type = docs.schema[id_col].dataType
    fields = T.StructType([T.StructField(id_col, id_type),
                           *T.StructType.fromDDL(schema).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in slices(texts):
                columns = compute(texts[first:last])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).cast(arrow.types[0]),
                     *(pa.array(c, kind) for c, kind
                       in zip(columns, arrow.types[1:], strict=True))],
                    schema=arrow)

    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))) \
        .mapInArrow(run, fields)
