"""The `files` ledger table: the current version and processing outcome of every file a job has seen.

A job compares a folder's manifest with this table, so it opens only new or possibly changed files,
and commits their outcomes in the same run as its results. Nothing is assumed about file age or order.

The run also commits a checksum of the processed paths and stamps for each modification hour.
Once the table is large, only hours with a mismatched checksum are compared against it, so a
poll's join size scales with the number of changed hours rather than with the full history.
"""

import time
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.operators.skew import prefilter_by_keys
from quotematch.schemas import FILES, LISTING_CHECKSUMS
from quotematch.session import run_concurrently, materialize
from quotematch.sources.filesystem import HadoopPath
from quotematch.sources.manifest import Manifest, list_files
from quotematch.sources.store import Transaction, Store
from quotematch.sources.tables import conform_to_schema

# Files modified within this many seconds of now may be partially written and are deferred to a later run.
SETTLE_SECONDS = "spark.quotematch.settleSeconds"


class FileChanges(NamedTuple):
    """New and modified `files`, ledger rows of `touched` files (same content), and the folder's checksums.

    Each row of `files` has the file's `content` and, in `known`, the previous ledger row for its path, if any.
    """

    files: DataFrame
    touched: DataFrame
    checksums: DataFrame

    def record(self, run: Transaction, outcomes: DataFrame) -> None:
        """Upsert the checksums and file versions, joining in the `outcomes` columns on `file_id`."""
        versions = self.files.select(
            *FILES.key,
            "stamp",
            "file_id",
            "byte_count",
            F.md5("content").alias("content_md5"),
        )
        processed = versions.join(outcomes.drop("path"), "file_id")
        run_concurrently(
            self.files.sparkSession,
            lambda: run.upsert(
                FILES, conform_to_schema(processed, FILES).unionByName(self.touched)
            ),
            lambda: run.upsert(LISTING_CHECKSUMS, self.checksums),
        )


def _list_stable_files(spark: SparkSession, path: str, suffix: str) -> Manifest:
    settle_seconds = float(spark.conf.get(SETTLE_SECONDS, "0"))
    start_time = time.time()
    manifest = list_files(spark, path, suffix)
    if not settle_seconds:
        return manifest
    is_recent = (
        F.col("modified_at")
        .cast("double")
        .between(start_time - settle_seconds, time.time() + settle_seconds)
    )
    return manifest.where(~is_recent.eqNullSafe(True))


def resolve_manifest(store: Store, files: Manifest | str, suffix: str = "") -> Manifest:
    """Return a manifest as is, or list the files with `suffix` under a path, excluding the store's own.

    Listing skips files modified within SETTLE_SECONDS of now. Files with far-future timestamps are not skipped.
    """
    if isinstance(files, Manifest):
        return files
    manifest = _list_stable_files(store.spark, files, suffix)
    store_uri = HadoopPath(store.spark, store.root).uri
    if not store_uri.startswith(f"{manifest.folder}/"):
        return manifest
    return manifest.where(
        ~F.col("path").startswith(unquote(store_uri[len(manifest.folder) + 1 :]) + "/")
    )


def get_known_files(store: Store, folder: str | None = None) -> DataFrame:
    """Return the ledger rows for one ingested folder, or for all folders if none is given."""
    files = store.read(FILES)
    if folder is None:
        return files
    return files.where(
        F.col("folder") == HadoopPath(store.spark, folder).uri.rstrip("/")
    )


def _with_hour(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "hour", F.expr("coalesce(unix_seconds(modified_at) DIV 3600, 0)")
    )


def _compute_hourly_checksums(files: DataFrame) -> DataFrame:
    """XOR the path and stamp hashes per modification hour. A file that appears twice cancels out."""
    return (
        _with_hour(files)
        .groupBy("hour")
        .agg(F.bit_xor(F.xxhash64("path", "stamp")).alias("checksum"))
    )


def find_possibly_changed_files(
    store: Store, manifest: Manifest, kind: str, retry_files: DataFrame | None = None
) -> DataFrame:
    """Return the listed files from hours that have a changed checksum or contain a `path` in `retry_files`."""
    in_scope = (F.col("folder") == manifest.folder) & (F.col("kind") == kind)
    files = _with_hour(manifest.files)
    stored_checksums = store.read(LISTING_CHECKSUMS).where(in_scope)
    hours = (
        _compute_hourly_checksums(files)
        .join(stored_checksums, ["hour", "checksum"], "left_anti")
        .select("hour")
    )
    if retry_files is not None:
        hours = hours.union(
            prefilter_by_keys(files, retry_files, ["path"]).select("hour")
        ).distinct()
    return prefilter_by_keys(files, hours, ["hour"]).drop("hour")


def fetch_changes(
    store: Store,
    manifest: Manifest,
    retry_files: DataFrame | None = None,
    kind: str = "mail",
) -> FileChanges | None:
    """Read the listed files that are new or have changed content. Return None if there are none.

    Each file is opened at most once, and files with an unchanged stamp are skipped. Unreadable files
    are retried on every call and count as changed again only once a read succeeds. Files in `retry_files`
    (`file_id`, `path`) are treated as new. Jobs that ingest different subsets of one folder each pass their own `kind`.
    """
    folder = F.lit(manifest.folder)
    files = manifest.files
    if (
        store.is_large(FILES)
        and (
            files := find_possibly_changed_files(store, manifest, kind, retry_files)
        ).isEmpty()
    ):
        return None
    keys = files.select(folder.alias("folder"), "path")
    known = store.read_for(FILES, keys, FILES.key).where(F.col("folder") == folder)
    if retry_files is not None:
        known = known.join(retry_files, "file_id", "left_anti")
    listed = files.join(
        known.select("path", F.struct("*").alias("known")), "path", "left"
    )
    candidates = listed.where("known.content_md5 IS NULL OR NOT known.stamp <=> stamp")
    fetched = materialize(replace(manifest, files=candidates).read())
    is_unchanged = F.col("file_id").eqNullSafe(F.col("known.file_id"))
    changed = fetched.where(~is_unchanged).withColumn("folder", folder)
    if changed.isEmpty():
        return None
    known_with_new_stamp = (
        F.col("known").withField("stamp", F.col("stamp")).alias("known")
    )
    unreadable = fetched.where("read_error IS NOT NULL").select(manifest.files.columns)
    checksums = _compute_hourly_checksums(manifest.files.union(unreadable)).withColumns(
        {"folder": folder, "kind": F.lit(kind)}
    )
    return FileChanges(
        changed,
        fetched.where(is_unchanged).select(known_with_new_stamp).select("known.*"),
        checksums,
    )
