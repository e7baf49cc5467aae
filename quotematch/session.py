"""Spark session utilities for jobs: size limits, scratch storage and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from enum import Enum
from functools import cache
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotematch.sources.filesystem import HadoopPath

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class TuningConfig(Enum):
    """Session config keys and their defaults. They affect the query plan but never the result."""

    # Maximum size to broadcast; larger inputs use a shuffle join.
    BROADCAST_BYTES = "spark.quotematch.broadcastBytes", 256 << 20
    # Maximum vector data per task from each side of a shuffled vector join.
    BLOCK_BYTES = "spark.quotematch.blockBytes", 128 << 20
    # Maximum rows per key in a single task; larger groups are split.
    GROUP_ROWS = "spark.quotematch.groupRows", 500_000

    def __init__(self, setting: str, default: int):
        self.setting = setting
        self.default = default

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="quotematch-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(_local_scratch_dir().name).as_uri()


def new_scratch_path(
    spark: SparkSession, prefix: str, within: str | None = None
) -> str:
    """A path that nothing has used yet, under the cluster's `spark.checkpoint.dir`."""
    parent = within or _scope.get() or _get_scratch_root(spark)
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the block's scratch files to a new directory, and delete it if the block succeeds."""
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
    HadoopPath(spark, scratch_dir).remove()


def materialize(df: DataFrame, within: str | None = None) -> DataFrame:
    """Compute `df` once and persist it to a scratch table that survives executor loss.

    Parquet is used rather than `checkpoint()` because it allows column pruning downstream, and
    Spark picks join strategies from the table's actual size rather than an estimate. For a table
    that must outlive the current `temporary_scratch`, set `within` to an earlier scratch directory.
    """
    spark = df.sparkSession
    table_path = new_scratch_path(spark, "table", within)
    df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    result_dir = new_scratch_path(spark, "result")
    with temporary_scratch(spark):
        return materialize(build_df(), within=result_dir)


def cpu_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which AQE would otherwise size by bytes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
