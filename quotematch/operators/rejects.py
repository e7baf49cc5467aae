"""A common quarantine schema for records rejected at ingestion, so bad records never fail a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.operators.frames import filter_without_pushdown


def as_rejects(
    df: DataFrame,
    stage: str,
    source_key_col: str,
    reason: Column,
    record_no_col: str | None = None,
) -> DataFrame:
    """Convert rows with a non-null `reason` to quarantine records.

    A `record_no` of 0 refers to the whole source. Rows read from a directory keep their file `path`.
    """
    return filter_without_pushdown(df, reason.isNotNull()).select(
        F.lit(stage).alias("stage"),
        F.col(source_key_col).cast("string").alias("source_key"),
        (F.col(record_no_col) if record_no_col else F.lit(0)).alias("record_no"),
        reason.alias("reason"),
        (F.col("path") if "path" in df.columns else F.lit(None).cast("string")).alias(
            "path"
        ),
    )
