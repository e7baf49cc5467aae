"""Row-wise processing of Arrow batches, chunked to limit the number of Python objects in memory."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa

_ROWS_PER_CHUNK = 256

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def iter_row_chunks(rows: Rows) -> Iterator[Rows]:
    """Iterate over consecutive slices of at most `_ROWS_PER_CHUNK` rows."""
    return (
        rows.slice(offset, _ROWS_PER_CHUNK)
        for offset in range(0, len(rows), _ROWS_PER_CHUNK)
    )


def map_values(column: pa.Array, func: Callable, return_type: pa.DataType) -> pa.Array:
    """Apply `func` to each value, including nulls."""
    mapped_chunks = [
        pa.array([func(value.as_py()) for value in chunk], return_type)
        for chunk in iter_row_chunks(column)
    ]
    return pa.chunked_array(mapped_chunks, return_type).combine_chunks()
