"""Adding columns to a table block by block, in Arrow form."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that a task holds at once in the forms it works on.
BLOCK = 1 << 21


def blocks(sizes: list[int], most: int = BLOCK) -> Iterator[slice]:
    """Slices of neighbouring rows whose sizes add up to about `most`."""
    start = total = 0
    for k, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, k)
            start, total = k, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def text_blocks(texts: pa.Array, most: int = BLOCK) -> Iterator[slice]:
    """Slices of neighbouring texts of about `most` bytes together; a longer text has a slice of its own."""
    return blocks(pc.binary_length(texts).fill_null(0).to_pylist(), most)


def lists(rows: list[np.ndarray], dtype: type = np.int32) -> pa.Array:
    """One list for each array."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.zeros(0, dtype)]).astype(dtype))


Step = Callable[[pa.Array], Iterable[tuple[slice, list[pa.Array]]]]


def with_mapped(df: DataFrame, column: str, added: dict[str, str], step: Step, dropped: tuple[str, ...] = ()) -> DataFrame:
    """df with columns added (name and type), computed from one column; columns of these names are replaced.

    step gets the column of a batch and yields, slice by slice, the arrays of the new columns.
    """
    kept = [c for c in df.columns if c not in added and c not in dropped]
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} {t}" for c, t in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, arrays in step(batch[column]):
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *arrays], [*kept, *added])

    return df.mapInArrow(run, schema)
