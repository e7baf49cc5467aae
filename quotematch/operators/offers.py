"""Candidate counts and exact part number offers for each line item, before any scoring.

The catalog is pre-aggregated by region, so each item joins to one row instead of every candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import null_to_empty, normalize_part_number
from quotematch.functions.values import is_usable_price
from quotematch.operators.catalog import explode_served_regions, filter_known_suppliers
from quotematch.operators.skew import salted_join, broadcast_or_salted_join


def compute_region_counts(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return `product_count` and `supplier_count` for each `region` with at least one product."""
    return (
        filter_known_suppliers(products, suppliers)
        .select("supplier_id", explode_served_regions())
        .groupBy("region")
        .agg(
            F.count("*").alias("product_count"),
            F.count_distinct("supplier_id").alias("supplier_count"),
        )
    )


def count_region_candidates(
    items: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Count the candidate products and suppliers for each item's delivery region."""
    item_regions = items.select(
        "item_id", null_to_empty("delivery_region").alias("region")
    ).distinct()
    candidate_counts = broadcast_or_salted_join(
        item_regions, compute_region_counts(products, suppliers), ["region"], "left"
    )
    return candidate_counts.drop("region").fillna(
        0, ["product_count", "supplier_count"]
    )


def find_exact_part_offers(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each item's offer count and cheapest offer, by normalized part number and region."""
    part_code = normalize_part_number("part_number").alias("code")
    priced_offer = F.when(is_usable_price(F.col("price")), F.struct("price", "id"))
    offers = (
        products.select("id", "price", part_code, explode_served_regions())
        .where(F.col("code") != "")
        .groupBy("code", "region")
        .agg(F.count("*").alias("offer_count"), F.min(priced_offer).alias("cheapest"))
    )
    requested_parts = items.select(
        "item_id", part_code, null_to_empty("delivery_region").alias("region")
    ).distinct()
    return salted_join(requested_parts, offers, ["code", "region"], "left").selectExpr(
        "item_id",
        "coalesce(offer_count, 0) AS offer_count",
        "cheapest.id AS cheapest_product_id",
        "cheapest.price AS cheapest_price",
    )
