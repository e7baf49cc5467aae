"""Build sales outputs from matches: shortlists, unmatched items, decisions, quotes and leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.values import is_usable_price
from quotematch.functions.vectors import l2_norm
from quotematch.operators.matching import (
    Matcher,
    distinct_requests,
    join_to_items,
    request_key,
    join_product_attributes,
)
from quotematch.operators.offers import compute_region_counts
from quotematch.operators.skew import broadcast_or_salted_join, repartition_across_cores

NESTED_FIELDS = (
    "product_id",
    "product_name",
    "part_number",
    "supplier_name",
    "email",
    "origin",
    "price",
    "score",
)


def nest_matches(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each item with an array of its ranked `matches`, which is empty if it has none."""
    ranked_match = F.struct("match_rank", F.struct(*NESTED_FIELDS).alias("match"))
    # Repartition first: the product join spreads a request's matches across partitions, so partial
    # aggregation would only increase the shuffle size.
    nested = (
        matcher.project_matches(matcher.by_request(items))
        .repartition("request_key")
        .groupBy("request_key")
        .agg(F.sort_array(F.collect_list(ranked_match))["match"].alias("matches"))
    )
    matches = F.coalesce("matches", F.array())
    return join_to_items(
        items, ["item_id", "message_id", "name"], nested, "left"
    ).select(
        "item_id",
        "message_id",
        F.col("name").alias("line_item"),
        F.size(matches).alias("match_count"),
        matches.alias("matches"),
    )


def unmatched_items(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the unmatched items, each with the first `reason` that applies.

    `no_vector`: the name's embedding is null or zero. `no_candidates`: no product originates in the
    delivery region. `below_threshold`: no candidate meets the score threshold.
    """
    requests = distinct_requests(items).select(
        request_key(), "name", F.col("delivery_region").alias("region")
    )
    region_counts = compute_region_counts(matcher.products, matcher.suppliers).select(
        "region", "product_count"
    )
    unmatched = broadcast_or_salted_join(
        requests, region_counts, ["region"], "left"
    ).join(matcher.by_request(items).hint("merge"), "request_key", "left_anti")
    norm = l2_norm("embedding", matcher.encoder.dimension)
    reason = (
        F.when(F.coalesce(norm, F.lit(0.0)) == 0, "no_vector")
        .when(F.col("product_count").isNull(), "no_candidates")
        .otherwise("below_threshold")
    )
    encoded = matcher.encoder.embed_text(
        repartition_across_cores(unmatched), "name", packed=True
    )
    reasons = encoded.select("request_key", reason.alias("reason"))
    return join_to_items(items, ["item_id", "message_id"], reasons)


def auto_select_matches(
    items: DataFrame, matcher: Matcher, min_confidence: float = 0.9
) -> DataFrame:
    """Return each item's top match and a `decision`.

    The decision is `auto` at or above `min_confidence`, `review` below it and `none` if unmatched.
    """
    top_matches = matcher.by_request(items).where(F.col("match_rank") == 1)
    score = F.col("hybrid_score")
    decision = F.when(score >= min_confidence, "auto").when(score.isNotNull(), "review")
    return join_to_items(items, ["item_id"], top_matches, "left").select(
        "item_id",
        decision.otherwise("none").alias("decision"),
        "product_id",
        "hybrid_score",
    )


def draft_quotes(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute two quote totals per message, from its items' best-ranked and cheapest matches.

    An item is priced if its quantity is positive and it has a match with a usable price.
    """
    prices = matcher.products.where(is_usable_price(F.col("price"))).selectExpr(
        "id AS product_id", "CAST(price AS double) AS price"
    )
    rank_if_priced = F.when(F.col("price").isNotNull(), F.col("match_rank"))
    unit_prices = (
        join_product_attributes(matcher.by_request(items), prices)
        .groupBy("request_key")
        .agg(
            F.min_by("price", rank_if_priced).alias("best"),
            F.min("price").alias("cheapest"),
        )
    )
    quantity = F.when(F.col("quantity") > 0, F.col("quantity"))
    return (
        join_to_items(items, ["item_id", "message_id", "quantity"], unit_prices, "left")
        .groupBy("message_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count(quantity * F.col("best")).alias("priced_items"),
            F.coalesce(F.sum(quantity * F.col("best")), F.lit(0.0)).alias("best_total"),
            F.coalesce(F.sum(quantity * F.col("cheapest")), F.lit(0.0)).alias(
                "cheapest_total"
            ),
        )
        .withColumn("complete", F.col("priced_items") == F.col("item_count"))
    )


def matches_with_supplier(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return matches for the items' requests, each with its product's `supplier_id`."""
    product_suppliers = matcher.products.selectExpr("id AS product_id", "supplier_id")
    return join_product_attributes(matcher.by_request(items), product_suppliers)


def supplier_leads(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Count the matched items, messages, products and top-ranked matches for every supplier."""
    leads = (
        join_to_items(
            items, ["item_id", "message_id"], matches_with_supplier(items, matcher)
        )
        .groupBy("supplier_id")
        .agg(
            F.count_distinct("item_id").alias("matched_items"),
            F.count_distinct("message_id").alias("matched_requests"),
            F.count_distinct("product_id").alias("matched_products"),
            F.count_if(F.col("match_rank") == 1).alias("first_places"),
        )
    )
    all_suppliers = matcher.suppliers.selectExpr("id AS supplier_id")
    return all_suppliers.join(leads, "supplier_id", "left").fillna(0)
