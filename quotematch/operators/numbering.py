"""Assign sequential ids without moving the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.operators.skew import sort_into_even_partitions
from quotematch.session import materialize
from quotematch.sources.tables import create_literal_df


def get_max_id(df: DataFrame) -> int:
    """Return the maximum `id`, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str], after: int
) -> DataFrame:
    """Add a sequential `id` column that starts at `after + 1` and follows `order_by`.

    Each sorted partition is numbered independently. The ids are materialized, so executor loss
    cannot change them, and are then offset by the row counts of the preceding partitions.
    """
    numbered = materialize(
        sort_into_even_partitions(df, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        numbered.groupBy("_range").agg(F.min("id"), F.count("*")).collect()
    )
    offsets, next_id = [], after + 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets.append({"_range": partition_id, "_shift": next_id - min_id})
        next_id += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return (
        numbered.join(F.broadcast(offsets_df), "_range")
        .withColumn("id", F.col("id") + F.col("_shift"))
        .drop("_range", "_shift")
    )
