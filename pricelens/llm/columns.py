"""Arrow columns as Python and numpy values, inside mapInArrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def slices(batches: Iterable[pa.RecordBatch], most_bytes: int, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Parts of batches with about ``most_bytes`` of text each, or one longer text.

    What Python makes of a text takes many times its size, so parts bound a task's memory.
    """
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(df: DataFrame, schema: str, make: Callable[[], Callable], most_bytes: int = 1 << 21) -> DataFrame:
    """Apply a batch function that needs costly set-up to an id and a text column.

    ``make`` runs once per task and returns a function from a RecordBatch to a
    dict of columns (or None for no rows), in the order of ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in slices(batches, most_bytes):
            if (out := step(batch)) is not None:
                yield pa.RecordBatch.from_pydict(
                    {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in out.items()})

    return df.mapInArrow(run, schema)


def texts(column: pa.Array) -> list[str]:
    """The column's strings; a null is an empty text."""
    return [t or "" for t in column.to_pylist()]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as one byte array and its row offsets (a null is empty)."""
    empty = b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else ""
    column = column.fill_null(empty)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column from one flat array and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def look_up(split: list[list], known: dict, learn: Callable[[list], None]) -> list[list]:
    """The known value of every item of every list; ``learn`` adds unknown items to ``known``."""
    get = known.get
    found = [list(map(get, items)) for items in split]
    gaps = [k for k, values in enumerate(found) if None in values]
    if new := list({i for k in gaps for i, v in zip(split[k], found[k]) if v is None}):
        learn(new)
        for k in gaps:
            found[k] = [known[i] if v is None else v for i, v in zip(split[k], found[k])]
    return found
