"""Ingestion service that processes price lists and mail from a single stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotematch.operators.bids import ALL_STRUCTURED, Router
from quotematch.operators.embedding import Encoder
from quotematch.operators.scoring import DEFAULT_SETTINGS, MatchSettings
from quotematch.plans.catalog import load_catalog
from quotematch.plans.processing import following_matcher, process_mail
from quotematch.sources.documents import DEFAULT_READER, DocumentReader
from quotematch.sources.store import Store
from quotematch.streaming.landing import for_each_batch


def union_arrivals(mail: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Union batch or streaming `raw_mail` and `catalog_files` into the `arrivals` schema."""
    return mail.selectExpr(
        "'mail' AS kind",
        "mail_id AS id",
        "received_at AS arrived_at",
        "source_type",
        "content",
    ).union(
        price_lists.selectExpr(
            "'price_list'", "file_id", "uploaded_at", "NULL", "content"
        )
    )


def stream_mail_and_catalog(
    arrivals: DataFrame,
    store: Store,
    encoder: Encoder,
    settings: MatchSettings = DEFAULT_SETTINGS,
    router: Router = ALL_STRUCTURED,
    reader: DocumentReader = DEFAULT_READER,
    every: str | None = None,
) -> StreamingQuery:
    """Load incoming price lists and match each message against the catalog as of its arrival time.

    If micro-batches arrive in event-time order, the result is equivalent to sequential processing,
    with price lists before mail on ties. Each batch is still processed in bulk: price lists are
    loaded first, and each message's matches exclude products that arrived after it. The catalog index
    is extended incrementally with new products, so a batch without price lists needs no indexing.
    """
    get_matcher = following_matcher(store, encoder, settings)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        price_lists = batch.where("kind = 'price_list'").withColumnRenamed(
            "id", "file_id"
        )
        mail = batch.where("kind = 'mail'").withColumnRenamed("id", "mail_id")
        load_catalog(price_lists, store, encoder)
        if not mail.isEmpty():
            process_mail(mail, store, get_matcher(), router, reader, batch_id)

    return for_each_batch(arrivals, store, "service", every, process_batch)
