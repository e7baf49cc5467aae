"""Quarantine records that ingestion rejected or could not decode in a single dead-letter table."""

from pyspark.sql import DataFrame

from quotematch.operators import archive
from quotematch.operators.bids import get_item_line_rejects
from quotematch.operators.catalog import (
    clean_records,
    get_record_rejects,
    get_undecodable_file_rejects,
)
from quotematch.operators.frames import union_all
from quotematch.operators.mail import (
    get_attachment_rejects,
    get_unreadable_mail_rejects,
)
from quotematch.schemas import REJECTS
from quotematch.sources.mime import decode_mail
from quotematch.sources.price_lists import read_catalog_csv
from quotematch.sources.store import Store


def filter_new_rejects(store: Store, *rejects: DataFrame) -> DataFrame:
    """Return the rejects that are not yet quarantined, so that reruns are idempotent."""
    incoming = union_all(*rejects)
    return incoming.join(
        store.read_for(REJECTS, incoming, REJECTS.key), list(REJECTS.key), "left_anti"
    )


def quarantine(store: Store, *rejects: DataFrame) -> None:
    with store.run("quarantine") as run:
        run.append(REJECTS, filter_new_rejects(store, *rejects))


def split_rejects(
    mail: DataFrame, price_lists: DataFrame, parts: DataFrame, store: Store
) -> None:
    """Quarantine the records that each ingestion stage would reject, without loading any data."""
    quarantine(
        store,
        get_unreadable_mail_rejects(
            decode_mail(mail.select("mail_id", "content"), headers=False)
        ),
        get_undecodable_file_rejects(price_lists),
        get_record_rejects(clean_records(read_catalog_csv(price_lists))),
        get_attachment_rejects(archive.extract_attachment_text(parts)),
        get_item_line_rejects(archive.select_item_file(parts)),
    )
