"""Run a function of texts over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20


def free_name(df: DataFrame, wish: str) -> str:
    """`wish`, with underscores appended until no column of df has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def slices(batches: Iterable[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about `size` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its values in them; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def with_results(df: DataFrame, text: str | Column, fields: StructType, name: str,
                 compute: Callable[..., list[pa.Array]], *also: Column) -> DataFrame:
    """df plus one struct column `name`, whose fields `compute` returns for each slice of texts.

    The values of the columns `also` are passed to `compute` after the texts. There is no shuffle: rows keep
    their partition and all other columns. A `name` that df already has is an error.
    """
    if free_name(df, name) != name:
        raise ValueError(f"the table already has a column {name}")
    columns, names = df.columns, [f.name for f in fields]
    source = df
    for column in (F.col(text) if isinstance(text, str) else text, *also):
        source = source.withColumn(free_name(source, "in_work"), column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = result = None
        for piece in slices(batches, len(columns)):
            result = pa.StructArray.from_arrays(compute(*piece.columns[len(columns) :]), names)
            yield pa.RecordBatch.from_arrays([*piece.columns[: len(columns)], result], [*columns, name])
        del piece, result
        pa.default_memory_pool().release_unused()  # workers are used again, and would keep it

    return source.mapInArrow(run, StructType([*df.schema.fields, StructField(name, fields)]))
