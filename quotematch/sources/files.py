"""Read and write whole files in directory trees: .eml archives and uploaded price lists.

A file's id is a hash of its relative `path` and its content, so identical names in different
directories do not collide, touching a file keeps its id, and changing its content creates a new
version. Jobs process the files of a run in byte order of `path`.
"""

import posixpath
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.functions.bids import STRUCTURED_SOURCE_TYPE
from quotematch.sources.filesystem import HadoopPath
from quotematch.sources.folders import open_folder
from quotematch.sources.manifest import Manifest, list_files

MAIL_SUFFIX = ".eml"
PRICE_LIST_SUFFIX = ".csv"


class MailFolder(NamedTuple):
    """The location, source channel and file suffix of a mail archive."""

    path: str | Manifest
    source_type: str | None = STRUCTURED_SOURCE_TYPE
    suffix: str = MAIL_SUFFIX

    @classmethod
    def of(cls, source: "MailFolder | Manifest | str") -> "MailFolder":
        return source if isinstance(source, cls) else cls(source)


def to_raw_mail(
    files_df: DataFrame, source_type: str | None = STRUCTURED_SOURCE_TYPE
) -> DataFrame:
    """Map files to the `raw_mail` schema plus `path` and `read_error`. The parent directory is the mailbox."""
    return files_df.select(
        F.col("file_id").alias("mail_id"),
        F.regexp_extract("path", r"([^/]*)/[^/]*\z", 1).alias("mailbox"),
        F.col("modified_at").alias("received_at"),
        F.lit(source_type).cast("string").alias("source_type"),
        F.lit(True).alias("unread"),
        "content",
        "path",
        "read_error",
    )


def to_catalog_files(files_df: DataFrame) -> DataFrame:
    """Map files to the `catalog_files` schema plus `path` and `read_error`."""
    return files_df.select(
        "file_id",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modified_at").alias("uploaded_at"),
        "content",
        "path",
        "read_error",
    )


def get_provenance_columns(df: DataFrame) -> list[str]:
    """Return the optional provenance columns present in a mail or price list DataFrame.

    They also define the processing order: by `arrived_at`, then `path`, with the id as tiebreaker.
    """
    return [column for column in ("arrived_at", "path") if column in df.columns]


def read_mail(
    spark: SparkSession, path: str, source_type: str | None = STRUCTURED_SOURCE_TYPE
) -> DataFrame:
    """Read the .eml files under `path` as raw bytes. Unreadable files get a `read_error`."""
    return to_raw_mail(list_files(spark, path, MAIL_SUFFIX).read(), source_type)


def read_price_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the .csv files under `path` as raw bytes. Unreadable files get a `read_error`."""
    return to_catalog_files(list_files(spark, path, PRICE_LIST_SUFFIX).read())


def add_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's `content` to its relative `path` under `output_dir`, from the executors.

    Each file is written atomically and existing files are skipped, so task and job retries are
    idempotent. The optional `modified_at` column sets the modification time on mounted file systems.
    """
    target = HadoopPath(files_df.sparkSession, output_dir)
    target.create_folder()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(uri)
        for batch in batches:
            for path, content, modified_micros in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if posixpath.normpath(path).split("/")[0] in ("", ".", ".."):
                    raise ValueError(
                        f"A file would land outside the target folder: {path}"
                    )
                folder.add(path.encode(), content, modified_micros)
            yield batch.select(["path"])

    mtime_col = (
        F.unix_micros("modified_at")
        if "modified_at" in files_df.columns
        else F.lit(None).cast("bigint")
    )
    written_df = files_df.select("path", "content", mtime_col).mapInArrow(
        write_partition, "path string"
    )
    written_df.write.format("noop").mode("append").save()


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write files with `add_files`, failing if `output_dir` already exists."""
    if HadoopPath(files_df.sparkSession, output_dir).exists():
        raise FileExistsError(
            f"Refusing to write into an existing folder: {output_dir}"
        )
    add_files(files_df, output_dir)
