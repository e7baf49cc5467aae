"""Queries that match line items to the catalog and derive results from the matches."""

from pyspark.sql import DataFrame, SparkSession

from quotematch.operators import cover, offers, quoting
from quotematch.operators.approximate import ApproximateMatcher
from quotematch.queries.dataset import Dataset
from quotematch.schemas import ITEM_MATCHES, MATCH_EXPORT
from quotematch.session import new_scratch_path


def match_suppliers(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Return each line item's top five products in its delivery region. See MatchSettings for options."""
    data = Dataset(spark, folder)
    return data.stored(ITEM_MATCHES, data.matcher(**settings).match(data.items))


def approx_match_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate `match_suppliers` with high recall by searching only the nearest catalog clusters."""
    data = Dataset(spark, folder)
    matcher = ApproximateMatcher(data.spread_products, data.suppliers, data.encoder)
    matches = matcher.match(data.items, details=False)
    return matches.select("item_id", "product_id", "match_rank", "hybrid_score")


def score_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product that meets the score threshold for each line item, with no top-k limit."""
    data = Dataset(spark, folder)
    pairs = data.matcher(top_k=None).match(data.items, details=False)
    return pairs.select(
        "item_id", "product_id", "vector_similarity", "pn_score", "hybrid_score"
    )


def nest_matches(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Export each line item with its nested matches as JSON Lines to a new folder, and read it back."""
    data = Dataset(spark, folder)
    export_path = export_path or new_scratch_path(spark, MATCH_EXPORT.name)
    quoting.nest_matches(data.items, data.matcher()).write.json(
        export_path, ignoreNullFields=False
    )
    return spark.read.schema(MATCH_EXPORT.ddl).json(export_path, mode="FAILFAST")


def unmatched_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line items that have no catalog match, with the reason for each."""
    data = Dataset(spark, folder)
    return quoting.unmatched_items(data.items, data.matcher(top_k=1))


def auto_select_matches(
    spark: SparkSession, folder: str, confidence: float = 0.9
) -> DataFrame:
    """Auto-select each item's best match if it meets the confidence threshold, else queue it for review."""
    data = Dataset(spark, folder)
    return quoting.auto_select_matches(data.items, data.matcher(top_k=1), confidence)


def draft_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Price every request using both its top-ranked matches and its cheapest matches."""
    data = Dataset(spark, folder)
    return quoting.draft_quotes(data.items, data.matcher())


def supplier_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the demand matched by each supplier's products."""
    data = Dataset(spark, folder)
    return quoting.supplier_leads(data.items, data.matcher())


def supplier_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Find a small set of suppliers that covers all matched items of each request."""
    data = Dataset(spark, folder)
    return cover.compute_supplier_cover(data.items, data.matcher())


def region_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidate products and suppliers in each item's delivery region."""
    data = Dataset(spark, folder)
    return offers.count_region_candidates(data.items, data.products, data.suppliers)


def exact_part_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the offers for each item's exact part number in its region, and return the cheapest."""
    data = Dataset(spark, folder)
    return offers.find_exact_part_offers(data.items, data.products)
