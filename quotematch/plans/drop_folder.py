"""Ingest a folder tree containing both mail and price lists, recording an outcome for every file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.operators.embedding import Encoder
from quotematch.plans.catalog import load_catalog
from quotematch.plans.intake import ingest_mail
from quotematch.plans.ledger import resolve_manifest, get_known_files
from quotematch.schemas import FILES
from quotematch.session import temporary_scratch
from quotematch.sources.documents import DEFAULT_READER, DocumentReader
from quotematch.sources.files import MAIL_SUFFIX, PRICE_LIST_SUFFIX
from quotematch.sources.manifest import Manifest, has_suffix, is_unlisted_folder
from quotematch.sources.store import Store


def _record_unsupported_files(manifest: Manifest, store: Store) -> None:
    listed_files = manifest.files.withColumn("folder", F.lit(manifest.folder))
    new_files = listed_files.join(store.read(FILES), list(FILES.key), "left_anti")
    if new_files.isEmpty():
        return
    reason = F.lit(f"the name ends in neither {MAIL_SUFFIX} nor {PRICE_LIST_SUFFIX}")
    with store.run("other-files") as run:
        run.upsert(
            FILES,
            new_files.withColumns({"outcome": F.lit("unknown_kind"), "reason": reason}),
        )


def ingest_drop_folder(
    folder: str, store: Store, encoder: Encoder, reader: DocumentReader = DEFAULT_READER
) -> None:
    """Load the folder's new .csv files into the catalog, and ingest its new .eml files.

    Each file's outcome is committed together with its data, so the job can be rerun or restarted
    after an interruption, and processes only new or modified files. Files of any other type are
    not opened and are recorded with the outcome `unknown_kind`.
    """
    is_mail = has_suffix(MAIL_SUFFIX) | is_unlisted_folder()
    is_price_list = has_suffix(PRICE_LIST_SUFFIX)
    with temporary_scratch(store.spark):
        manifest = resolve_manifest(store, folder)
        _record_unsupported_files(manifest.where(~is_mail & ~is_price_list), store)
        load_catalog(manifest.where(is_price_list), store, encoder)
        ingest_mail(manifest.where(is_mail), store, reader)


def get_file_outcomes(store: Store, folder: str | None = None) -> DataFrame:
    """Return the outcome, reason and `message_id` or `products_added` for the latest version of each `path`.

    Pass `folder` if the store has ingested more than one.
    """
    files = get_known_files(store, folder).fillna(0, ["products_added"])
    return files.select("path", "outcome", "message_id", "products_added", "reason")
