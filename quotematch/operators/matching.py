"""Match line items to supplier products.

Items with the same name, part number and region are deduplicated into one *request*. Each request
is encoded and scored once, and the results are joined back to its items as the last step.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotematch.functions.text import null_to_empty
from quotematch.functions.trigrams import pad_words
from quotematch.operators.catalog import join_product_suppliers, filter_known_suppliers
from quotematch.operators.embedding import Encoder, embed_probes, summed_vectors
from quotematch.operators.frames import existing_columns
from quotematch.operators.scoring import (
    DEFAULT_SETTINGS,
    SCORE_COLUMNS,
    HybridSearch,
    MatchSettings,
)
from quotematch.operators.skew import (
    two_sided_salted_join,
    salted_join,
    prefilter_by_keys,
    sort_into_even_partitions,
)
from quotematch.operators.vector_join import VectorIndex, cell_for_name
from quotematch.session import run_concurrently, materialize

DISPLAY_PLACES = 4

# The hash key is truncated because it is on every item and match row and does not compress. At this
# length, the probability of any collision among a trillion requests is below 1e-14.
_KEY_BYTES = 16


def request_key(*extra_cols: str) -> Column:
    request = F.struct(
        "name",
        "part_number",
        null_to_empty("delivery_region").alias("region"),
        *extra_cols,
    )
    return (
        F.unhex(F.sha2(F.to_json(request), 256))
        .substr(1, _KEY_BYTES)
        .alias("request_key")
    )


def _item_request_key(items: DataFrame) -> Column:
    return request_key(*existing_columns(items, "as_of"))


def distinct_requests(items: DataFrame) -> DataFrame:
    region = null_to_empty("delivery_region").alias("delivery_region")
    return items.select(
        "name", "part_number", region, *existing_columns(items, "as_of")
    ).distinct()


def encode_requests(
    items: DataFrame, encoder: Encoder, compact: bool = False, by_name: bool = True
) -> DataFrame:
    """Encode the items' distinct requests as input for `Matcher.search`.

    `compact` allows `terms` in place of an `embedding`, for a matcher with `takes_terms` set.
    `by_name` co-locates requests with the same name, at the cost of a shuffle.
    """
    named_requests = distinct_requests(items.where(F.col("name").isNotNull()))
    requests = (
        sort_into_even_partitions(named_requests, *named_requests.columns)
        if by_name
        else named_requests
    ).select(
        _item_request_key(items),
        "name",
        pad_words("part_number").alias("part_words"),
        F.col("delivery_region").alias("region"),
        *existing_columns(items, "as_of"),
    )
    if compact:
        return embed_probes(encoder, requests, "name").drop("name")
    return encoder.embed_text(requests, "name", packed=True).drop("name")


def region_cell() -> Column:
    """Return a request bundle's index cell: its region's if it has only one, else the common cell.

    For a name requested in several regions, it is cheaper to search the whole catalog once.
    """
    regions = F.array_distinct("members.region")
    return cell_for_name(F.when(F.size(regions) == 1, regions[0]).otherwise(""))


def _add_origin_cell(offers: DataFrame) -> DataFrame:
    cells = F.array(cell_for_name(F.lit("")), cell_for_name(F.col("origin")))
    return offers.withColumn("cells", F.array_distinct(cells))


def build_offers(
    products: DataFrame, suppliers: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Select the scoring columns and `carried` columns of products with a known supplier."""
    return filter_known_suppliers(products, suppliers).select(
        F.col("id").alias("product_id"),
        pad_words("part_number").alias("part_words"),
        "origin",
        F.col("boost") if "boost" in products.columns else F.lit(0.0).alias("boost"),
        *existing_columns(products, "offered_at"),
        *carried,
        "embedding",
    )


def _count_rows_per_request(items: DataFrame) -> DataFrame:
    """Count rows per request key, including duplicates.

    Skipping deduplication avoids a shuffle of the items and at worst over-salts a key.
    """
    return items.groupBy(_item_request_key(items)).count()


def join_to_items(
    items: DataFrame,
    columns: Sequence[str],
    request_results: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join the distinct `columns` of the items to `request_results` on the request key."""
    keyed_items = items.select(*columns, _item_request_key(items)).distinct()
    return salted_join(
        keyed_items,
        request_results,
        ["request_key"],
        how,
        _count_rows_per_request(items),
    ).drop("request_key")


def join_product_attributes(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join the matches to `attributes`, which has one row per `product_id`.

    With a left join Spark may broadcast the attributes, whose size it knows, but never the matches.
    """
    return matches.join(attributes, "product_id", "left")


class Matcher:
    """An indexed product catalog that can be reused to match any number of item tables.

    Items require `name`, `part_number` and `delivery_region`. An item with a region is compared only
    with products of that origin. If the products have a `boost` column, it is added to the score
    for ranking but does not count toward the threshold. If they have `offered_at` and the items have
    `as_of`, both non-null numbers, an item matches only products offered by that point in time.

    `stored_bundles` are the products' precomputed, persisted offers, all in one index cell.
    `carried` lists narrow product columns to pass through to each match, which avoids a join.
    If provided, `stored_bundles` must include these columns.
    """

    takes_terms = True

    def __init__(
        self,
        products: DataFrame,
        suppliers: DataFrame,
        encoder: Encoder,
        settings: MatchSettings = DEFAULT_SETTINGS,
        stored_bundles: DataFrame | None = None,
        carried: Sequence[str] = (),
    ):
        self.products = products
        self.suppliers = suppliers
        self.encoder = encoder
        self.settings = settings
        self._is_stored = stored_bundles is not None
        if stored_bundles is None:
            offers = build_offers(products, suppliers, carried)
            self._cell = region_cell()
            self.index = VectorIndex(
                offers, encoder.dimension, _add_origin_cell, all_in_common=True
            )
        else:
            self.index = VectorIndex(stored_bundles, encoder.dimension)
            self._cell = None
        self._kernel = partial(HybridSearch, settings, "request_key", carried=carried)
        self._schema = StructType.fromDDL(f"request_key binary, {SCORE_COLUMNS}")
        for name in carried:
            self._schema.add(name, products.schema[name].dataType)

    def search(self, requests: DataFrame) -> DataFrame:
        """Return matches for encoded requests: `request_key`, `product_id`, scores and rank."""
        word_vectors = summed_vectors(self.encoder)
        matches = self.index.search(
            requests,
            self._kernel,
            self._schema,
            bundle_cell=self._cell,
            word_vectors=word_vectors,
        )
        return self.index.merge_ranks(
            matches, "request_key", match_rank_order(), self.settings.top_k
        )

    def by_request(self, items: DataFrame) -> DataFrame:
        """Return matches for the items' distinct requests."""
        word_vectors, _ = run_concurrently(
            items.sparkSession,
            partial(summed_vectors, self.encoder),
            self.index.prepare,
        )
        # When the index `is_swept`, the search already co-locates identical terms.
        search_groups_terms = (
            self.takes_terms
            and word_vectors
            and self._is_large()
            and self.index.is_swept
        )
        return self.search(
            encode_requests(
                items, self.encoder, self.takes_terms, by_name=not search_groups_terms
            )
        )

    def _is_large(self) -> bool:
        return isinstance(self.index.prepare(), DataFrame)

    def project_matches(self, matches: DataFrame) -> DataFrame:
        """Add display columns: product and supplier details and a rounded `score`."""
        products = self.products
        if self._is_stored and self._is_large():
            # A stored index is reused across batches, so avoid shuffling all product details for each.
            matches = materialize(matches)
            products = prefilter_by_keys(
                products, matches.select(F.col("product_id").alias("id")), ["id"]
            )
        details = join_product_suppliers(products, self.suppliers)
        return join_product_attributes(matches, details).withColumn(
            "score", display_score()
        )

    def match(
        self,
        items: DataFrame,
        key_cols: Sequence[str] = ("item_id",),
        details: bool = True,
    ) -> DataFrame:
        """Return one row per item and match. Items are identified by `key_cols` and deduplicated."""
        matches = self.by_request(items)
        if details:
            matches = self.project_matches(matches)
        if self.settings.top_k:
            return join_to_items(items, key_cols, matches)
        # Without `top_k` there is no rank, and a request key may be skewed on both sides of the join.
        keyed_items = items.select(*key_cols, _item_request_key(items)).distinct()
        matches = materialize(matches.drop("match_rank"))
        return two_sided_salted_join(
            keyed_items, matches, ["request_key"], _count_rows_per_request(items)
        ).drop("request_key")


def match_rank_order() -> list[Column]:
    return [F.desc("boosted_score"), F.col("product_id")]


def display_score() -> Column:
    return F.round("hybrid_score", DISPLAY_PLACES)
