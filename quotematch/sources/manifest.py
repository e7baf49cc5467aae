"""Distributed listing and reading of a directory tree as a DataFrame of files.

Only the root path is handled on the driver. Every file gets a row regardless of name, age or size,
and an unreadable file gets a `read_error` instead of failing the job.
"""

import posixpath
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotematch.session import materialize, cpu_partition_count
from quotematch.sources.filesystem import HadoopPath
from quotematch.sources.folders import (
    FileEntry,
    Folder,
    stat_entry,
    explain,
    open_folder,
)
from quotematch.sources.tables import create_literal_df

_LISTING_SCHEMA = (
    "path string, raw_path binary, is_folder boolean, byte_count bigint, modified_micros bigint, "
    "stamp string, read_error string"
)

# Number of entries a task visits before deferring the remaining directories to the next pass.
# Also caps stat calls per directory; entries beyond the cap are returned by name only.
_TASK_ENTRIES = 10_000
# Budget cost of listing a directory, in entries, since it takes a round trip on remote storage.
_FOLDER_LISTING_COST = 30
# A task emits a batch once it has buffered this many bytes of file content.
_BATCH_BYTES = 16 << 20

_MAX_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"

# Matches a literal backslash in a file name that could be mistaken for the start of a byte escape.
_AMBIGUOUS_ESCAPE_PATTERN = re.compile(rb"\\(?=x(?:5c|[89a-f][0-9a-f]))")


def has_suffix(suffix: str) -> Column:
    """Return whether `path` ends with `suffix`, ignoring case."""
    return F.lower("path").endswith(suffix.lower())


def is_unlisted_folder() -> Column:
    return F.col("path").endswith("/")


@dataclass(frozen=True)
class Manifest:
    """A listing of `files` under the `folder` URI: `path`, `byte_count`, `modified_at`, `stamp`, `read_error`.

    `path` is relative and unique, with invalid UTF-8 bytes escaped as `\\xNN`; `raw_path` holds the
    original bytes. A subdirectory that cannot be listed also gets a row, with a path ending in `/`.
    """

    folder: str
    files: DataFrame

    def where(self, condition: Column) -> "Manifest":
        return replace(self, files=self.files.where(condition))

    def read(self) -> DataFrame:
        """Read the files, adding `content` and a `file_id` hashed from path and content.

        `content` is null and `read_error` is set if a file cannot be opened, has changed since
        it was listed, or exceeds `spark.sql.sources.binaryFile.maxLength`.
        """
        spark, uri = self.files.sparkSession, self.folder
        max_bytes = int(spark.conf.get(_MAX_LENGTH_KEY))
        passthrough_schema = self.files.drop("read_error").schema.toNullable()
        schema = StructType(
            [
                *passthrough_schema,
                *StructType.fromDDL("content binary, read_error string"),
            ]
        )
        column_names = schema.names

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder = open_folder(uri)
            for batch in batches:
                buffer, buffered_bytes = [], 0
                for end, metadata in enumerate(
                    batch.select(_REQUIRED_READ_COLUMNS).to_pylist(), 1
                ):
                    buffer.append(_read(folder, max_bytes, **metadata))
                    buffered_bytes += len(buffer[-1][0] or b"")
                    if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                        contents, errors = zip(*buffer, strict=True)
                        new_columns = [
                            pa.array(contents, pa.binary()),
                            pa.array(errors, pa.string()),
                        ]
                        batch_slice = batch[end - len(buffer) : end].drop_columns(
                            "read_error"
                        )
                        yield pa.record_batch(
                            batch_slice.columns + new_columns, column_names
                        )
                        buffer, buffered_bytes = [], 0

        files_df = self.files.repartition(
            cpu_partition_count(spark), "raw_path"
        ).mapInArrow(read_partition, schema)
        return files_df.withColumn("file_id", F.xxhash64("path", "content"))


_REQUIRED_READ_COLUMNS = ["raw_path", "byte_count", "stamp", "read_error"]


def _read(
    folder: Folder,
    max_bytes: int,
    raw_path: bytes,
    byte_count: int,
    stamp: str,
    read_error: str | None,
) -> tuple[bytes | None, str | None]:
    if read_error:
        return None, read_error
    try:
        if byte_count > max_bytes:
            raise OSError(f"it has more than {max_bytes} bytes")
        content = folder.read(raw_path)
        if folder.entry(raw_path).stamp != stamp:
            raise OSError("it is still being written")
    except OSError as error:
        return None, explain(error)
    return content, None


def _walk(
    folder: Folder, start_paths: Iterable[bytes], budget: int
) -> Iterator[FileEntry]:
    """List every start path, descending breadth-first within `budget`. Yield files and deferred entries."""
    max_stats_per_dir = budget
    for start_path in start_paths:
        if start_path and not (entry := stat_entry(folder, start_path)).is_folder:
            yield entry
            continue
        pending = deque([start_path])
        while pending and (budget > 0 or pending[0] == start_path):
            current_dir = pending.popleft()
            budget = budget - _FOLDER_LISTING_COST
            try:
                for index, entry in enumerate(folder.entries(current_dir)):
                    budget -= 1
                    if entry.is_folder is None and index < max_stats_per_dir:
                        entry = stat_entry(folder, entry.raw_path)
                    if entry.is_folder and budget > 0:
                        pending.append(entry.raw_path)
                    else:
                        yield entry
            except OSError as error:
                # The driver just resolved the root, so this is an executor problem and the task must fail.
                if not current_dir:
                    raise
                yield FileEntry(current_dir + b"/", read_error=explain(error))
        yield from (FileEntry(path, is_folder=True) for path in pending)


def _to_display_path(raw_path: bytes) -> str:
    escaped_path = (
        _AMBIGUOUS_ESCAPE_PATTERN.sub(rb"\\x5c", raw_path)
        if b"\\" in raw_path
        else raw_path
    )
    return escaped_path.decode(errors="backslashreplace")


def _list_tree(spark: SparkSession, uri: str) -> DataFrame:
    """List the tree in materialized passes, each repartitioning the entries the previous pass deferred."""
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))
    budget = _TASK_ENTRIES

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_paths = (
            path for batch in batches for path in batch["raw_path"].to_pylist()
        )
        entries = _walk(open_folder(uri), start_paths, budget)
        while chunk := list(islice(entries, _TASK_ENTRIES)):
            raw_paths, *metadata = zip(*chunk, strict=True)
            yield pa.record_batch(
                [list(map(_to_display_path, raw_paths)), raw_paths, *metadata],
                schema=schema,
            )

    pending_df = create_literal_df(spark, [{"raw_path": b""}], "raw_path binary")
    files_df = create_literal_df(spark, [], _LISTING_SCHEMA)
    while True:
        listing_df = materialize(pending_df.mapInArrow(list_partition, _LISTING_SCHEMA))
        files_df = files_df.union(listing_df.where("NOT is_folder"))
        deferred_df = listing_df.where("is_folder IS NOT FALSE")
        if deferred_df.isEmpty():
            return files_df
        pending_df = deferred_df.select("raw_path").repartition(
            cpu_partition_count(spark), "raw_path"
        )


def resolve_path(spark: SparkSession, path: str) -> tuple[str, FileEntry]:
    """Return the fully qualified URI and metadata of a file or directory."""
    uri = HadoopPath(spark, path).uri.rstrip("/")
    try:
        return uri, open_folder(uri).entry(b"")
    except (FileNotFoundError, NotADirectoryError):
        raise FileNotFoundError(f"No such file or folder: {path}") from None


def list_files(spark: SparkSession, path: str, suffix: str = "") -> Manifest:
    """Recursively list files ending in `suffix` under `path`. If `path` is a file, `suffix` is ignored."""
    uri, root_entry = resolve_path(spark, path)
    if root_entry.is_folder:
        files_df = _list_tree(spark, uri).where(
            has_suffix(suffix) | is_unlisted_folder()
        )
    else:
        uri, name = posixpath.split(uri)
        raw_path = unquote_to_bytes(name)
        path_fields = {"raw_path": raw_path, "path": _to_display_path(raw_path)}
        files_df = create_literal_df(
            spark, [root_entry._asdict() | path_fields], _LISTING_SCHEMA
        )
    timestamped_df = files_df.withColumn(
        "modified_at", F.timestamp_micros("modified_micros")
    )
    return Manifest(uri, timestamped_df.drop("is_folder", "modified_micros"))
