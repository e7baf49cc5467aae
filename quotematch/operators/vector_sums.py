"""Grouped sums of embeddings, with map-side partial aggregation before the shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotematch.functions.vectors import (
    as_lists,
    as_matrix,
    row_dot_products,
    chunk_slices,
)
from quotematch.operators.blocks import dictionary_encode

# Unit vectors are quantized to this step so that float64 sums are exact and independent of order.
_QUANTIZATION_STEP = 2.0**-30


def _sum_by_key(
    keys: pa.ChunkedArray, weights: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    """Return `(key, weight, total)` for each key, in order of first appearance."""
    group_ids, distinct_keys = dictionary_encode(keys)
    order = np.argsort(group_ids, kind="stable")
    starts = np.searchsorted(group_ids[order], np.arange(len(distinct_keys)))
    totals = [
        vectors[indices].sum(axis=0).tobytes()
        for indices in np.split(order, starts[1:])
    ]
    weight_sums = np.add.reduceat(weights[order].astype(np.int64), starts)
    return pa.table({"key": distinct_keys, "weight": weight_sums, "total": totals})


def _unpack_totals(totals: pa.Table, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(totals["total"].to_pylist())).reshape(-1, dimension)


def _iter_partial_sums(
    table: pa.Table, key: str, dimension: int, as_units: bool
) -> Iterator[pa.Table]:
    """Yield `_sum_by_key` for each chunk of rows, grouping by key first so that few keys span chunks."""
    order = np.argsort(dictionary_encode(table[key])[0], kind="stable")
    for chunk in chunk_slices(len(table)):
        rows = table.take(order[chunk])
        vectors = as_matrix(rows["embedding"], dimension).astype(np.float64)
        if as_units:
            vectors /= np.sqrt(row_dot_products(vectors, vectors))[:, None]
            vectors = np.rint(vectors / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        weights = rows["weight"].to_numpy()
        yield _sum_by_key(rows[key], weights, vectors * weights[:, None])


def sum_vectors(
    df: DataFrame, key: str, dimension: int, mean_direction: bool = False
) -> DataFrame:
    """Return the total `weight` and the weighted sum of `embedding` for each `key`.

    With `mean_direction`, normalize the vectors to unit length and return their weighted mean instead.
    """
    key_type = df.schema[key].dataType.simpleString()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            for totals in _iter_partial_sums(table, key, dimension, mean_direction):
                yield from totals.to_batches()

    def finalize(totals: pa.Table) -> list[pa.RecordBatch]:
        divisor = totals["weight"].to_numpy()[:, None] if mean_direction else 1
        vectors = as_lists(
            (_unpack_totals(totals, dimension) / divisor).astype(np.float32)
        )
        columns = {key: totals["key"], "weight": totals["weight"], "embedding": vectors}
        return pa.table(columns).to_batches()

    def merge_sorted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.Table] = []
        for table in map(pa.table, batches):
            table = pa.concat_tables([*carryover, table])
            totals = _sum_by_key(
                table["key"],
                table["weight"].to_numpy(),
                _unpack_totals(table, dimension),
            )
            yield from finalize(totals[:-1])
            carryover = [totals[-1:]]
        for totals in carryover:
            yield from finalize(totals)

    return (
        df.select(key, "weight", "embedding")
        .mapInArrow(
            compute_partial_sums, f"key {key_type}, weight bigint, total binary"
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            merge_sorted_sums,
            f"{key} {key_type}, weight bigint, embedding array<float>",
        )
    )
