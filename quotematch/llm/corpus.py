"""Shared helpers for corpus operators: tokenization, deduplication and joins on `doc_id`."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import null_to_empty
from quotematch.operators.skew import broadcast_if_small, top_per_group
from quotematch.session import materialize

# ASCII whitespace, matching the delimiters used by `bytes.split`.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate bytes of text per batch, chosen to keep each task's arrays small.
_SLICE_BYTES = 1 << 19


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def seeded_uniform(seed: str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by `seed` and `doc_id`."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), 12
    )
    return (bits + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = "_" + name
    return name


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id, keeping the row with the greatest `content_col` value.

    Ids are counted first to avoid shuffling the table in the common case of no duplicates.
    """
    df = df.where(F.col(key).isNotNull())
    if df.select(F.count(key) == F.count_distinct(key)).first()[0]:
        return df
    order = [F.col(content_col).desc_nulls_last(), F.md5(F.struct("*").cast("string"))]
    rank_col = unique_column_name(df, "rank")
    return top_per_group(df, [key], order, 1, rank_col).drop(rank_col)


def join_by_id(
    docs: DataFrame, lookup_df: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join a narrow table with one row per id, broadcasting it if small to avoid shuffling the texts."""
    return docs.join(broadcast_if_small(materialize(lookup_df)), key, how)


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    id_col = unique_column_name(docs, "listed_id")
    distinct_ids = materialize(ids_df.select(F.col("doc_id").alias(id_col)).distinct())
    return docs.join(
        broadcast_if_small(distinct_ids), F.col("doc_id") == F.col(id_col), how
    )


def semi_join_docs(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids_df`, preserving their schema."""
    return _filter_by_ids(docs, ids_df, "left_semi")


def anti_join_docs(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids_df`, preserving their schema."""
    return _filter_by_ids(docs, ids_df, "left_anti")


def as_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` as non-null UTF-8 bytes, the input format for Python tasks."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").cast("binary").alias("text"),
    )


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries based on the cumulative byte size of `column`."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // _SLICE_BYTES
        )
        offsets = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*offsets, len(batch)]):
            yield batch[start:end]
