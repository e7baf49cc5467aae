"""Randomized SVD of a sparse matrix whose rows are distributed across a cluster.

Runs a few power iterations, each multiplying an initially random orthonormal basis by the Gram
matrix A^T A (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011). The product
is a sum over the rows of A, so each iteration is one scan and no per-row data is shuffled or collected.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotematch.llm.task_sums import sum_over_tasks

_OVERSAMPLING = 16

# Sparse entries multiplied per block, chosen so that the gathered dense rows fit in the CPU cache.
_CACHE_BLOCK_ENTRIES = 1024


@dataclass(frozen=True)
class SparseRows:
    """A block of consecutive sparse matrix rows: entry counts per row, column indices and values."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self, width: int) -> "SparseRows":
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(width)), kind="stable"
        )
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return SparseRows(
            np.bincount(self.columns, minlength=width), rows[order], self.values[order]
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        product = np.zeros((len(self.sizes), dense.shape[1]), dense.dtype)
        starts = np.cumsum(self.sizes) - self.sizes
        order = np.argsort(self.sizes, kind="stable")
        boundaries = np.flatnonzero(np.diff(self.sizes[order], prepend=0))
        for same_size_rows in np.split(order, boundaries)[1:]:
            size = self.sizes[same_size_rows[0]]
            batch_size = max(_CACHE_BLOCK_ENTRIES // size, 1)
            for offset in range(0, len(same_size_rows), batch_size):
                rows = same_size_rows[offset : offset + batch_size]
                entries = starts[rows, None] + np.arange(size)
                dense_rows = dense.take(self.columns[entries], axis=0)
                product[rows] = (self.values[entries][:, None] @ dense_rows)[:, 0]
        return product


def right_singular_vectors(
    df: DataFrame,
    to_sparse_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[SparseRows]],
    width: int,
    rank: int,
    local_rows: Sequence[SparseRows] = (),
    num_iterations: int = 2,
    seed: int = 0,
) -> np.ndarray:
    """Return the top `rank` right singular vectors, as columns, of the matrix built by `to_sparse_rows`.

    `local_rows` holds additional row blocks of the same matrix on the driver. `df` is scanned
    `num_iterations` times. Vectors with a numerically zero singular value are omitted.
    """
    shape = (width, min(rank + _OVERSAMPLING, width))

    def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
        broadcast_basis = df.sparkSession.sparkContext.broadcast(
            basis.astype(np.float32, order="C")
        )

        def accumulate(totals: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
            for rows in to_sparse_rows(batches):
                totals += rows.transposed(width) @ (rows @ broadcast_basis.value)

        sketch = sum_over_tasks(df, accumulate, shape, np.float32).astype(np.float64)
        broadcast_basis.destroy()
        for rows in local_rows:
            sketch += rows.transposed(width) @ (rows @ np.ascontiguousarray(basis))
        return sketch

    sketch = np.random.default_rng(seed).standard_normal(shape)
    for _ in range(num_iterations):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_by_gram_matrix(basis)
    # Nystrom approximation: A^T A ~ sketch (basis^T sketch)^-1 sketch^T, whose square root has the same vectors.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-7
    gram_sqrt = sketch @ (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    )
    return (
        np.linalg.svd(gram_sqrt, full_matrices=False)
        .U[:, :rank]
        .astype(np.float32, order="C")
    )
