"""General-purpose DataFrame helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def existing_columns(df: DataFrame, *columns: str) -> list[str]:
    """Return the given column names that exist in the DataFrame."""
    return [column for column in columns if column in df.columns]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Catalyst would push a plain filter below the projection and recompute the columns for each reference.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def prefix_columns(df: DataFrame, prefix: str, *exclude: str) -> DataFrame:
    """Add a prefix to every column name except those in `exclude`."""
    return df.toDF(*(name if name in exclude else prefix + name for name in df.columns))
