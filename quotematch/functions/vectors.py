"""Vector operations on embedding columns.

Spark interprets array lambdas element by element, which at hundreds of dimensions is several
times slower than processing whole Arrow batches in NumPy. For the same reason, intermediate
vectors are *packed*: stored as a binary column of their float32 bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's batch size assumes narrow rows, so limit how many vectors are copied at a time.
_VECTORS_PER_CHUNK = 2048


def chunk_slices(num_vectors: int) -> list[slice]:
    """Split `num_vectors` rows into consecutive slices that are small enough to copy cheaply."""
    return [
        slice(start, start + _VECTORS_PER_CHUNK)
        for start in range(0, num_vectors, _VECTORS_PER_CHUNK)
    ]


def view_packed_elements(packed: pa.Array, dtype: type = np.float32) -> np.ndarray:
    """Return a flat, zero-copy view of packed vectors. The input must not contain nulls."""
    if not len(packed):
        return np.empty(0, dtype)
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[int(start) : int(end)], dtype)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert float lists or packed vectors to a float32 matrix. Nulls become rows of zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    non_null = vectors.drop_null()
    if pa.types.is_list(non_null.type):
        invalid_lengths = set(pc.unique(pc.list_value_length(non_null)).to_pylist()) - {
            dimension
        }
        if invalid_lengths:
            raise ValueError(
                f"An embedding has {min(invalid_lengths)} elements instead of {dimension}."
            )
        values = non_null.flatten().to_numpy(zero_copy_only=False)
    else:
        values = view_packed_elements(non_null)
    values = values.astype(np.float32, copy=False).reshape(len(non_null), dimension)
    if not vectors.null_count:
        return values
    matrix = np.zeros((len(vectors), dimension), np.float32)
    matrix[vectors.is_valid().to_numpy(zero_copy_only=False)] = values
    return matrix


def _select_present_rows(matrix: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Select rows where `present` is true, avoiding a copy if the matrix is already filtered."""
    return np.ascontiguousarray(
        matrix if len(matrix) == present.sum() else matrix[present]
    )


def as_lists(matrix: np.ndarray, present: np.ndarray | None = None) -> pa.Array:
    """Convert a float32 matrix to an Arrow list array, with nulls where `present` is false."""
    if present is None:
        present = np.ones(len(matrix), bool)
    offsets = np.concatenate([[0], np.cumsum(present)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        _select_present_rows(matrix, present).ravel(),
        mask=pa.array(~present),
    )


def as_packed(matrix: np.ndarray, present: np.ndarray) -> pa.Array:
    """Convert a float32 matrix to packed vectors, with nulls where `present` is false."""
    values = _select_present_rows(matrix, present)
    end_offsets = np.cumsum(present) * matrix.shape[1] * matrix.itemsize
    offsets = pa.array(np.concatenate([[0], end_offsets]), pa.int32())
    buffers = [
        pa.array(present).buffers()[1],
        offsets.buffers()[1],
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(present), buffers)


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products in double precision."""
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def l2_norm(vectors: Column | str, dimension: int) -> Column:
    """Compute the Euclidean norm, or null for a null vector."""

    @F.arrow_udf("double")
    def norm(column: pa.Array) -> pa.Array:
        matrix = as_matrix(column, dimension)
        null_mask = column.is_null().to_numpy(zero_copy_only=False)
        return pa.array(np.sqrt(row_dot_products(matrix, matrix)), mask=null_mask)

    return norm(vectors)


def row_cosine_similarities(
    left: pa.Array, right: pa.Array, dimension: int
) -> pa.Array:
    """Compute row-wise cosine similarity, with null where either vector is null or all zeros."""
    dot_products, norm_products = np.empty((2, len(left)))
    for chunk in chunk_slices(len(left)):
        a = as_matrix(left[chunk], dimension)
        b = as_matrix(right[chunk], dimension)
        dot_products[chunk], norm_products[chunk] = row_dot_products(a, b), np.sqrt(
            row_dot_products(a, a)
        ) * np.sqrt(row_dot_products(b, b))
    null_mask = ~(norm_products > 0)
    return pa.array(
        (dot_products / np.where(null_mask, 1, norm_products)).clip(-1, 1),
        mask=null_mask,
    )


def cosine_similarity(
    left: Column | str, right: Column | str, dimension: int
) -> Column:
    """Compute cosine similarity in [-1, 1], or null if either vector is null or all zeros."""

    @F.arrow_udf("double")
    def cosine(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return row_cosine_similarities(left_batch, right_batch, dimension)

    return cosine(left, right)


def max_abs_difference(
    left: Column | str, right: Column | str, dimension: int
) -> Column:
    """Compute the maximum element-wise absolute difference, treating null vectors as zeros."""

    @F.arrow_udf("double")
    def max_abs_diff(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        a = as_matrix(left_batch, dimension)
        b = as_matrix(right_batch, dimension)
        return pa.array(np.abs(np.subtract(a, b, dtype=np.float64)).max(axis=1))

    return max_abs_diff(left, right)
