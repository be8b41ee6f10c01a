"""Append columns computed from Arrow batches, and read a text column as plain bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def append_columns(df: DataFrame, inputs: list[str], fields: list[StructField],
                   compute: Callable[..., list]) -> DataFrame:
    """``df`` with ``fields`` appended; ``compute`` gets the input columns of a batch and returns theirs.

    A column of ``df`` that has the name of a new one is replaced.  Rows keep
    their order and their partition; nothing is shuffled.
    """
    new = {f.name.lower() for f in fields}
    kept = [f.name for f in df.schema.fields if f.name.lower() not in new or f.name in inputs]
    source = df.select(*[df[c] for c in kept])
    passed = [f for f in source.schema.fields if f.name.lower() not in new]
    schema = StructType(passed + fields)
    names = [f.name for f in passed]
    types = [f.type for f in to_arrow_schema(StructType(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(*[batch.column(c) for c in inputs])
            made = [m if isinstance(m, pa.Array) else pa.array(m, type=t) for m, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [m.cast(t) for m, t in zip(made, types, strict=True)],
                names=names + [f.name for f in fields])

    return source.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 bounds between them; null texts are empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def cut_segments(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text into runs of ``width`` bytes: (start, end, row) of each run; an empty text has none."""
    lengths = np.diff(bounds)
    counts = -(-lengths // width)
    rows = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[rows] + nth * width
    return starts, np.minimum(starts + width, bounds[rows + 1]), rows


def segment_blocks(starts: np.ndarray, ends: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split the runs into ranges covering at most about ``limit`` bytes each, to bound memory."""
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + limit, side="right")))
        yield first, last
        first = last
