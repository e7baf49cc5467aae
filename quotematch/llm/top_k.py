"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Vectors and queries are quantized and split into blocks of bounded byte size. Each task searches
one block of vectors for one block of queries, shard by shard. A shard stores each dimension as a
list that is sorted once for all of those queries, and the sign of a query's component determines
the scan direction. The scanned entries give lower and upper bounds on every vector's score, and a
query stops early once no other vector can outrank its top k (Fagin, Lotem and Naor, "Optimal
aggregation algorithms for middleware", 2001). Exact scores are then computed for those k only.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotematch.llm.corpus import deduplicate_by_id
from quotematch.operators.skew import top_per_group
from quotematch.session import TuningConfig, run_concurrently, cpu_partition_count

# Scan depths, as fractions of the list length, at which the score bounds are compared.
_CHECKPOINT_FRACTIONS = (1 / 32, 1 / 4, 3 / 4, 15 / 16, 1)

# Number of queries processed together, which limits the size of the score bound matrices.
_QUERY_BATCH_SIZE = 128

_INT64_INFO = np.iinfo(np.int64)


def scan_sorted_lists(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield query indices, their top `k` vector indices and the scan depth as queries finish.

    Components must be integer-valued. Ties are broken by the lower vector index.
    """
    num_vectors = len(vectors)
    k = min(k, len(vectors))
    # Add a negated copy of each list so all weights are non-negative and all scans are descending.
    lists = np.concatenate([vectors.T, -vectors.T])
    tie_break = np.arange(num_vectors)[::-1].astype(vectors.dtype)
    sort_order = np.argsort(-lists, axis=1)
    lists = np.take_along_axis(lists, sort_order, axis=1)

    # An unscanned entry is bounded by its list's minimum and the most recently scanned value.
    entry_lower = np.repeat(lists[:, -1:], num_vectors, axis=1)
    active_queries, depth = np.arange(len(queries)), 0
    for stop in sorted(
        {math.ceil(fraction * num_vectors) for fraction in _CHECKPOINT_FRACTIONS}
    ):
        np.put_along_axis(
            entry_lower, sort_order[:, depth:stop], lists[:, depth:stop], axis=1
        )
        entry_upper = np.maximum(entry_lower, lists[:, stop - 1 : stop])
        depth, pending = stop, []
        for query_idx in np.array_split(
            active_queries, math.ceil(len(active_queries) / _QUERY_BATCH_SIZE)
        ):
            weights = (
                np.maximum(
                    np.concatenate([queries[query_idx], -queries[query_idx]], axis=1), 0
                )
                * num_vectors
            )
            score_lower = weights @ entry_lower + tie_break
            score_upper = (
                weights @ entry_upper + tie_break if stop < num_vectors else score_lower
            )
            is_candidate = score_upper >= np.partition(score_lower, -k, axis=1)[:, [-k]]
            is_done = np.count_nonzero(is_candidate, axis=1) == k
            yield query_idx[is_done], np.nonzero(is_candidate[is_done])[1].reshape(
                -1, k
            ), depth
            pending.append(query_idx[~is_done])
        active_queries = np.concatenate(pending)
        if not len(active_queries):
            return


def _quantize_matrices(
    columns: list[pa.ChunkedArray], scale: float, shard_rows: int
) -> list[np.ndarray]:
    """Quantize columns into equal-width matrices: doubles if all score bounds fit exactly, else Python ints."""

    def quantize(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(length.max() for length in lengths))
    matrices = [np.zeros((len(length), width)) for length in lengths]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
    max_product = math.prod(
        abs(quantize(float(np.abs(matrix).max()))) + 1 for matrix in matrices
    )
    if max_product * int(width) * shard_rows < 2**53:
        return [np.floor(matrix * scale) for matrix in matrices]
    return [
        np.array([[*map(quantize, row)] for row in matrix.tolist()], object)
        for matrix in matrices
    ]


def _top_k_across_shards(
    vectors: np.ndarray, queries: np.ndarray, k: int, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the top `k` vectors for each query."""
    top_idx, scores = np.empty((len(queries), 0), np.int64), np.empty(
        (len(queries), 0), vectors.dtype
    )
    for shard_start in range(0, len(vectors), shard_rows):
        shard = vectors[shard_start : shard_start + shard_rows]
        shard_top_idx = np.empty((len(queries), min(k, len(shard))), np.int64)
        for query_idx, vector_idx, _ in scan_sorted_lists(shard, queries, k):
            shard_top_idx[query_idx] = vector_idx + shard_start
        shard_scores = [
            (queries * vectors[column]).sum(axis=1) for column in shard_top_idx.T
        ]
        top_idx, scores = np.column_stack([top_idx, shard_top_idx]), np.column_stack(
            [scores, *shard_scores]
        )
        top_order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top_idx, scores = (
            np.take_along_axis(matrix, top_order, axis=1)
            for matrix in (top_idx, scores)
        )
    return top_idx, scores


def _build_score_columns(scores: np.ndarray) -> dict[str, pa.Array]:
    """Build `score`, or on int64 overflow the sort keys `extent` (signed byte length) and `digits`."""
    extents = np.zeros(len(scores), np.int32)
    digits = [None] * len(scores)
    for row_idx in np.flatnonzero(
        (scores < _INT64_INFO.min) | (scores > _INT64_INFO.max)
    ):
        num_bytes = scores[row_idx].bit_length() // 8 + 1
        extents[row_idx] = num_bytes if scores[row_idx] > 0 else -num_bytes
        digits[row_idx] = scores[row_idx].to_bytes(num_bytes, signed=True)
    int64_scores = pa.array(
        np.where(extents, 0, scores).astype(np.int64), mask=extents != 0
    )
    return {
        "score": int64_scores,
        "extent": pa.array(extents),
        "digits": pa.array(digits, pa.binary()),
    }


def _usable(df: DataFrame) -> tuple[DataFrame, int, int, float]:
    """Return the valid vectors, their count, their maximum dimension and their maximum absolute component."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = (
        deduplicate_by_id(df, "vec_id", "embedding")
        .select(
            F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
        )
        .where(is_finite)
    )
    max_magnitude = F.max(
        F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    )
    stats = valid_df.agg(
        F.count("*"), F.max(F.size("embedding")), max_magnitude
    ).first()
    return valid_df, *(stat or 0 for stat in stats)


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: float = 256,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns. Each component x is quantized to
    `floor(scale * x)`, and the score is the exact inner product of those integers. Ties are broken
    by the smaller id, and a query never matches the vector with its own id. `tile_rows`, the shard
    size, affects only performance.

    Vectors that are null or have a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Scores that overflow 64 bits are ranked exactly but returned as null. Rows with a
    null id are dropped, rows are deduplicated by id, other columns are ignored, and the result is
    empty if either input is empty.
    """
    spark = vectors.sparkSession
    prepared_inputs = run_concurrently(
        spark, lambda: _usable(queries), lambda: _usable(vectors)
    )
    (query_df, vector_df), row_counts, max_dims, max_magnitudes = zip(*prepared_inputs)
    if max(max_magnitudes) * abs(scale) < 2**15 - 1:
        # Quantize before the shuffle so each component takes two bytes instead of eight.
        quantized = F.transform(
            "embedding", lambda x: F.floor(x * scale).cast("smallint")
        )
        query_df, vector_df = (
            df.withColumn("embedding", quantized) for df in (query_df, vector_df)
        )
        scale = 1
    block_rows = max(
        TuningConfig.BLOCK_BYTES.of(spark) // (8 * (max(max_dims) + 4 * k)), 1
    )
    num_blocks = max(math.ceil(row_counts[0] / block_rows), 1)
    num_shards = max(
        math.ceil(row_counts[1] / block_rows),
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )
    schema = StructType.fromDDL(
        "query_id bigint, vec_id bigint, score bigint, extent int, digits binary"
    )
    empty_result = to_arrow_schema(schema).empty_table()

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return empty_result
        shard = shard.sort_by("vec_id")
        query_matrix, vector_matrix = _quantize_matrices(
            [block["embedding"], shard["embedding"]], scale, tile_rows
        )
        # Keep k + 1 candidates because one may be a self-match, which is filtered out later.
        top_idx, scores = _top_k_across_shards(
            vector_matrix, query_matrix, k + 1, tile_rows
        )
        query_ids = np.repeat(block["vec_id"].to_numpy(), top_idx.shape[1])
        id_columns = {
            "query_id": query_ids,
            "vec_id": shard["vec_id"].take(top_idx.ravel()),
        }
        return pa.table(id_columns | _build_score_columns(scores.ravel()))

    query_df = query_df.withColumn("block", _hash_bucket(num_blocks)).withColumn(
        "shard", _explode_buckets(num_shards)
    )
    vector_df = vector_df.withColumn("shard", _hash_bucket(num_shards)).withColumn(
        "block", _explode_buckets(num_blocks)
    )
    num_tasks = min(cpu_partition_count(spark), num_blocks * num_shards)
    round_robin_task = (
        (F.col("block").cast("bigint") * num_shards + F.col("shard")) % num_tasks
    ).cast("int")
    grouped_queries, grouped_vectors = (
        df.withColumn("task", round_robin_task)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "block", "shard")
        for df in (query_df, vector_df)
    )
    candidates_df = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_tile, schema
    )
    sort_keys = [F.desc("extent"), F.desc("digits"), F.desc("score"), "vec_id"]
    ranked_df = top_per_group(
        candidates_df.where("query_id != vec_id"), ["query_id"], sort_keys, k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
