"""Queries for catalog search, entity resolution and clustering."""

from pyspark.sql import DataFrame, SparkSession

from quotematch.operators import clustering, part_numbers, resolution, search
from quotematch.queries.dataset import Dataset
from quotematch.schemas import CLUSTER_CENTRES, PRODUCT_CLUSTERS


def semantic_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by semantic similarity for every requested name."""
    data = Dataset(spark, folder)
    return search.semantic_top_k(data.items, data.products, data.encoder)


def part_number_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five fuzzy matches for every requested part number, tolerating typos and punctuation."""
    data = Dataset(spark, folder)
    return part_numbers.part_number_top_k(data.items, data.products)


def autofill_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return autocomplete suggestions for every partially typed name or part number."""
    data = Dataset(spark, folder)
    return search.autofill_suggestions(
        data.lookups, data.products, data.suppliers, data.encoder
    )


def similar_products(
    spark: SparkSession, folder: str, threshold: float = 0.85
) -> DataFrame:
    """Find pairs of products that are duplicates or close variants."""
    return resolution.similar_products(
        Dataset(spark, folder).spread_products, threshold
    )


def product_groups(
    spark: SparkSession, folder: str, threshold: float = 0.85
) -> DataFrame:
    """Resolve the catalog into groups of identical or closely related products."""
    return resolution.group_similar_products(
        Dataset(spark, folder).spread_products, threshold
    )


def approx_part_number_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate part numbers in the catalog, such as variants and typos."""
    return part_numbers.approx_part_number_pairs(Dataset(spark, folder).products)


def cluster_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster similar products, store the centroids and assignments, and return the assignments."""
    data = Dataset(spark, folder)
    centroids, assignments = clustering.cluster_catalog(data.spread_products)
    store = data.new_store()
    with store.run("cluster") as run:
        run.append_all({CLUSTER_CENTRES: centroids, PRODUCT_CLUSTERS: assignments})
    return store.read(PRODUCT_CLUSTERS)
