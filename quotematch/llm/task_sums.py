"""Aggregate a DataFrame of any size into a fixed-size array by summing per-task partial results."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.session import cpu_partition_count

# Each task's array is shuffled in blocks of this many values.
_VALUES_PER_BLOCK = 1 << 14

# Tree aggregation fan-in: partial sums are first combined in groups, one per this many cluster tasks.
_FAN_IN = 256

_BLOCKS_SCHEMA = pa.schema({"block": pa.int32(), "values": pa.binary()})
_BLOCKS_DDL = "block int, values binary"


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(blocks), [block.tobytes() for block in blocks.values()]],
        schema=_BLOCKS_SCHEMA,
    )


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Run `accumulate(totals, batches)` on a zero-initialized array in each task and sum the arrays.

    The arrays are summed block by block on the executors, in two stages on a large cluster, so
    only the final result is collected to the driver.
    """
    size = math.prod(shape)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, dtype)
        accumulate(totals, batches)
        blocks = np.split(
            totals.ravel(), range(_VALUES_PER_BLOCK, size, _VALUES_PER_BLOCK)
        )
        yield _to_record_batch(
            {block_id: block for block_id, block in enumerate(blocks) if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, values in zip(*batch.to_pydict().values()):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(values, dtype)
        yield _to_record_batch(sums)

    blocks_df = df.mapInArrow(accumulate_partition, _BLOCKS_DDL)
    if (num_groups := math.ceil(cpu_partition_count(df.sparkSession) / _FAN_IN)) > 1:
        group_id = (F.spark_partition_id() % num_groups).alias("group")
        grouped_df = (
            blocks_df.select("*", group_id).repartition("block", "group").drop("group")
        )
        blocks_df = grouped_df.mapInArrow(sum_blocks, _BLOCKS_DDL)
    total = np.zeros(size, dtype)
    for block_id, values in (
        blocks_df.repartition("block").mapInArrow(sum_blocks, _BLOCKS_DDL).collect()
    ):
        total[block_id * _VALUES_PER_BLOCK :][:_VALUES_PER_BLOCK] = np.frombuffer(
            values, dtype
        )
    return total.reshape(shape)
