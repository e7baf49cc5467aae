"""Read a materialized side table that is too large to broadcast from the shared scratch directory.

Its files are grouped into a few *stripes*. Each task streams one stripe, holding one block in
memory at a time, so the table is neither collected to the driver nor shuffled to every task.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from quotematch.sources.filesystem import HadoopPath

_READ_BATCH_ROWS = 512
_READ_BUFFER_BYTES = 1 << 20


def is_arrow_readable(spark: SparkSession, scratch_dir: str) -> bool:
    """Create the scratch directory and check that Arrow can access it; some file systems are Spark-only."""
    location = HadoopPath(spark, scratch_dir)
    location.create_folder()
    try:
        fs, path = FileSystem.from_uri(location.uri)
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def split_into_stripes(df: DataFrame, max_stripes: int) -> list[list[str]]:
    """Distribute a materialized DataFrame's files round-robin into at most `max_stripes` lists."""
    files = sorted(df.inputFiles())
    return [
        files[offset::max_stripes]
        for offset in range(max(min(max_stripes, len(files)), 1))
    ]


def read_stripe(files: list[str]) -> Iterator[pa.RecordBatch]:
    for uri in files:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as file:
            reader = pq.ParquetFile(
                file, buffer_size=_READ_BUFFER_BYTES, pre_buffer=False
            )
            yield from reader.iter_batches(_READ_BATCH_ROWS, use_threads=False)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, emitting each table once it reaches `target_bytes`."""
    remaining = filter(len, batches)

    def next_table() -> pa.Table | None:
        buffered, total_bytes = [], 0
        for batch in remaining:
            buffered.append(batch)
            total_bytes += batch.nbytes
            if total_bytes >= target_bytes:
                break
        return pa.Table.from_batches(buffered) if buffered else None

    return iter(next_table, None)
