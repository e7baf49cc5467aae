"""Streaming jobs for price lists, products and line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotematch.operators.embedding import Encoder
from quotematch.operators.frames import existing_columns
from quotematch.operators.matching import (
    Matcher,
    display_score,
    encode_requests,
    join_to_items,
    region_cell,
)
from quotematch.operators.scoring import DEFAULT_SETTINGS, MatchSettings
from quotematch.operators.skew import anti_join, top_per_group
from quotematch.operators.vector_join import bundle, in_one_cell
from quotematch.plans.catalog import load_catalog
from quotematch.schemas import CURRENT_MATCHES, ITEM_MATCHES, SUPPLIERS
from quotematch.session import materialize
from quotematch.sources.store import Store
from quotematch.streaming.landing import for_each_batch


def stream_load_catalog(
    price_lists: DataFrame | str,
    store: Store,
    encoder: Encoder,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally load price lists from a stream or folder, processing each `file_id` once."""

    def load_batch(batch: DataFrame | str, _batch_id: int) -> None:
        load_catalog(batch, store, encoder)

    return for_each_batch(price_lists, store, "load", every, load_batch)


def stream_match_items(
    items: DataFrame, store: Store, matcher: Matcher, every: str | None = None
) -> StreamingQuery:
    """Append matches for incoming items to `item_matches`, skipping items already in the table."""

    def match_batch(batch: DataFrame, _batch_id: int) -> None:
        batch_items = batch.select(
            "item_id",
            "name",
            "part_number",
            "delivery_region",
            *existing_columns(batch, "as_of")
        )
        new_items = materialize(
            anti_join(batch_items, store.read(ITEM_MATCHES), ["item_id"])
        )
        with store.run("match") as run:
            run.append(ITEM_MATCHES, matcher.match(new_items))

    return for_each_batch(items, store, "match", every, match_batch)


def stream_refresh_matches(
    products: DataFrame,
    items: DataFrame,
    store: Store,
    encoder: Encoder,
    settings: MatchSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each item's top-k matches in `current_matches` as new products arrive.

    Items are encoded once. Each micro-batch is scored against them and merged with the stored
    matches of the affected items, so earlier products are never rescored.
    """
    if settings.top_k is None:
        raise ValueError("Matches can be kept current only for a fixed top_k.")
    requests = encode_requests(items, encoder, compact=True)
    if "embedding" in requests.columns:
        requests = bundle(in_one_cell(requests), encoder.dimension).withColumn(
            "cell", region_cell()
        )
    requests = materialize(requests)
    columns = ["item_id", "product_id", "hybrid_score"]

    def refresh_matches(batch: DataFrame, _batch_id: int) -> None:
        matcher = Matcher(batch, store.read(SUPPLIERS), encoder, settings)
        new_matches = join_to_items(items, ["item_id"], matcher.search(requests))
        new_matches = materialize(new_matches.select(columns))
        existing_matches = (
            store.read(CURRENT_MATCHES)
            .join(new_matches, "item_id", "left_semi")
            .select(columns)
        )
        candidates = new_matches.unionByName(existing_matches).dropDuplicates(
            ["item_id", "product_id"]
        )
        order_by = [F.desc("hybrid_score"), "product_id"]
        ranked = top_per_group(candidates, ["item_id"], order_by, settings.top_k)
        with store.run("refresh") as run:
            run.upsert(CURRENT_MATCHES, ranked.withColumn("score", display_score()))

    return for_each_batch(products, store, "refresh", every, refresh_matches)
