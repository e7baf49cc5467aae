"""Landing folder sources and helpers shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import sha256
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotematch.schemas import Table
from quotematch.session import temporary_scratch
from quotematch.sources.files import MailFolder
from quotematch.sources.manifest import resolve_path
from quotematch.sources.store import Store

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, Spark ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}

# A streaming DataFrame, or a directory tree whose files are read whole.
Source = TypeVar("Source", DataFrame, MailFolder, str)


def stream_table(
    spark: SparkSession, folder: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files from a folder regardless of age, up to `max_files` per micro-batch."""
    options = _UNLIMITED_FILE_AGE_OPTIONS | (
        {"maxFilesPerTrigger": max_files} if max_files else {}
    )
    return spark.readStream.schema(table.ddl).options(**options).parquet(str(folder))


def checkpoint_folder(store: Store, name: str) -> str:
    return f"{store.root}/_checkpoints/{name}"


def resumable(
    stream: DataFrame, store: Store, name: str, every: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints inside the store, since the two are only valid together.

    `every` is the trigger interval, e.g. "1 minute". If unset, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_folder(store, name)
    ).trigger(**trigger)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER_KEY)


def _create_poll_writer(
    folder: MailFolder | str, store: Store, name: str, every: str | None
) -> DataStreamWriter:
    """Create a writer whose batches only trigger and number folder polls. Runs once if `every` is unset."""
    uri, _ = resolve_path(store.spark, MailFolder.of(folder).path)
    rate_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = resumable(
        rate_stream, store, f"{name}-{sha256(uri.encode()).hexdigest()[:16]}", every
    )
    return writer if every else writer.trigger(once=True)


def for_each_batch(
    source: Source,
    store: Store,
    name: str,
    every: str | None,
    handler: Callable[[Source, int], None],
    mode: str = "append",
) -> StreamingQuery:
    """Start a `resumable` query. Interrupted batches are replayed, so `handler` must be idempotent.

    For a stream, `handler` receives each micro-batch and its zero-based batch ID. For a folder, it
    receives the folder on each poll and detects new files using the store's file manifest, so neither
    checkpoint size nor driver memory grows with the number of files.

    Small writes are compacted as they accumulate, so the query can run for months.
    """
    is_stream = isinstance(source, DataFrame)

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            handler(batch if is_stream else source, batch_id)
        store.merge_recent_writes()

    writer = (resumable if is_stream else _create_poll_writer)(
        source, store, name, every
    ).outputMode(mode)
    return writer.foreachBatch(process_and_compact).start()
