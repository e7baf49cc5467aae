"""Joins and rankings that keep partitions balanced under key skew.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
rules out the common join against an aggregate. It also detects skew by input size, so it misses
keys whose output is huge. These joins count the keys and salt the hot ones explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotematch.session import TuningConfig, materialize, cpu_partition_count

# Salt at most this many of the hottest keys, to bound the size of the broadcast key list. Any other
# key is joined as usual and accounts for less than 1 / MAX_SALTED_KEYS of its table.
MAX_SALTED_KEYS = 10_000

# A broadcast table can use up to this many times its own size while it is collected and indexed.
_BROADCAST_OVERHEAD = 8


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast, by row count and byte size."""
    max_bytes = TuningConfig.BROADCAST_BYTES.of(df.sparkSession) // _BROADCAST_OVERHEAD
    if df.count() * 8 * (len(df.columns) + 1) >= max_bytes:
        return False
    if all(isinstance(field.dataType, NumericType) for field in df.schema):
        return True
    return (
        df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) < max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame `is_broadcastable`, else a sort-merge join."""
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def _compute_salt_counts(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int,
    counts: DataFrame | None = None,
) -> DataFrame:
    key_hash = F.xxhash64(*keys).alias("_heavy_key")
    key_counts = (
        df.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    hot_keys = (
        key_counts.where(F.col("count") > rows_per_bucket)
        .orderBy(F.desc("count"), "_heavy_key")
        .limit(MAX_SALTED_KEYS)
    )
    num_buckets = F.ceil(F.col("count") / rows_per_bucket).alias("_pieces")
    return F.broadcast(hot_keys.select("_heavy_key", num_buckets))


def _add_salt(
    df: DataFrame, keys: Sequence[str], salt_counts: DataFrame, salt: Column
) -> DataFrame:
    is_hot_key = F.xxhash64(*keys) == F.col("_heavy_key")
    return df.join(salt_counts, is_hot_key, "left").select(*df.columns, salt)


def _hash_salt(df: DataFrame, salt_col: str) -> Column:
    bucket = F.pmod(F.xxhash64(*df.columns), "_pieces")
    return F.when(F.col("_pieces").isNull(), 0).otherwise(bucket).alias(salt_col)


def _explode_salts(salt_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)).alias(
        salt_col
    )


def with_salt_bucket(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Add a salt column `piece` that splits each hot key's distinct rows into buckets of about that size."""
    salt_counts = _compute_salt_counts(df, keys, rows_per_bucket)
    return _add_salt(df, keys, salt_counts, _hash_salt(df, "piece"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df`, with many distinct rows per key, to `lookup_df`, with few per key.

    A hot key's rows are split into salt buckets, and its `lookup_df` rows are replicated per bucket.
    Neither side is broadcast, as Spark's size estimates for derived tables can be far too low.
    Pass `counts`, the keys with their `count` in `df`, to skip the counting pass.
    """
    salt_counts = _compute_salt_counts(
        df, keys, TuningConfig.GROUP_ROWS.of(df.sparkSession), counts
    )
    salted = _add_salt(df, keys, salt_counts, _hash_salt(df, "_piece"))
    replicated = _add_salt(lookup_df, keys, salt_counts, _explode_salts("_piece"))
    return salted.join(replicated.hint("merge"), [*keys, "_piece"], how).drop("_piece")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a typically small `lookup_df` and broadcast join it if it fits, else use `salted_join`."""
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the same key. Each side is scanned twice.

    Hot keys are split into salt buckets on both sides, and each pair of buckets is joined separately.
    Pass `left_counts`, the keys with their `count` in `left`, to skip one scan of that side.
    """
    rows_per_bucket = math.isqrt(TuningConfig.GROUP_ROWS.of(left.sparkSession))
    left_salt_counts = _compute_salt_counts(left, keys, rows_per_bucket, left_counts)
    right_salt_counts = _compute_salt_counts(right, keys, rows_per_bucket)
    left = _add_salt(left, keys, left_salt_counts, _hash_salt(left, "_left_piece"))
    left = _add_salt(left, keys, right_salt_counts, _explode_salts("_right_piece"))
    right = _add_salt(right, keys, right_salt_counts, _hash_salt(right, "_right_piece"))
    right = _add_salt(right, keys, left_salt_counts, _explode_salts("_left_piece"))
    join_keys = [*keys, "_left_piece", "_right_piece"]
    left = left.repartition(cpu_partition_count(left.sparkSession), *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_left_piece", "_right_piece")


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "match_rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task sends at most `limit` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows that are unique on `keys` (default: all columns) across all cores.

    Use this for narrow rows that are expensive to process, which Spark would coalesce into few tasks.
    """
    return df.repartition(
        cpu_partition_count(df.sparkSession), F.xxhash64(*(keys or df.columns))
    )


def sort_into_even_partitions(
    df: DataFrame, *order_by: Column | str, size: int = 0
) -> DataFrame:
    """Range-partition into evenly sized, sorted partitions. A frequent leading value can span several.

    If the total `size` in bytes is given, enough partitions are used to hold at most one block each.
    """
    spark = df.sparkSession
    num_partitions = max(
        cpu_partition_count(spark), math.ceil(size / TuningConfig.BLOCK_BYTES.of(spark))
    )
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key appears in `keys_df`, possibly with false positives.

    If the key hashes are small enough, they are broadcast to filter `df` during the scan.
    Joining `keys_df` to the result then shuffles very little of `df`.
    """
    key_hashes = materialize(keys_df.select(F.xxhash64(*keys).alias("_wanted")))
    if not is_broadcastable(key_hashes):
        return df
    return df.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `left` rows whose key is not in `right`, avoiding a full shuffle of `right` if `left` is small."""
    return left.join(
        prefilter_by_keys(right.select(*keys), left, keys), list(keys), "left_anti"
    )
