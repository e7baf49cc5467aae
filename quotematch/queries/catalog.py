"""Queries on suppliers, price lists and products."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.functions.vectors import l2_norm
from quotematch.operators import catalog
from quotematch.operators.embedding import SentenceModel, SentenceModelEncoder
from quotematch.operators.frames import union_all
from quotematch.plans import catalog as jobs
from quotematch.plans import suppliers
from quotematch.plans.quarantine import quarantine
from quotematch.queries.dataset import Dataset
from quotematch.schemas import EMBEDDING_DIMENSION, PRODUCTS, SUPPLIERS
from quotematch.session import materialize, cpu_partition_count
from quotematch.sources.price_lists import CATALOG_COLUMNS, read_catalog_csv
from quotematch.sources.store import Store


def register_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Register signups and return each with its supplier id, or -1 if its name or email is missing."""
    data = Dataset(spark, folder)
    return suppliers.register_suppliers(
        data.signups, data.new_store({SUPPLIERS: data.suppliers})
    )


def seed_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Try to seed the existing supplier table and an empty one from the signups, and return both."""
    data = Dataset(spark, folder)
    stores = {
        "existing": data.new_store({SUPPLIERS: data.suppliers}),
        "fresh": data.new_store(),
    }
    tables = []
    for name, store in stores.items():
        suppliers.seed_if_empty(data.signups, store)
        tables.append(store.read(SUPPLIERS).select(F.lit(name).alias("store"), "*"))
    return union_all(*tables)


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid price list records, trimmed and cast, and quarantine the invalid ones."""
    data = Dataset(spark, folder)
    cleaned = materialize(catalog.clean_records(read_catalog_csv(data.price_lists)))
    quarantine(data.new_store(), catalog.get_record_rejects(cleaned))
    return catalog.filter_valid_records(cleaned)


def check_supplier_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report which price lists a load would accept and which it would reject for unknown supplier ids."""
    data = Dataset(spark, folder)
    return catalog.check_supplier_keys(data.price_lists, data.suppliers)


def _embedding_norm() -> Column:
    return l2_norm("embedding", EMBEDDING_DIMENSION).alias("embedding_norm")


def get_loaded_products(store: Store) -> DataFrame:
    """Return the products loaded from price lists, with the L2 norm of each embedding."""
    loaded = store.read(PRODUCTS).where(F.col("file_id").isNotNull())
    return loaded.select("id", "file_id", "row_no", *CATALOG_COLUMNS, _embedding_norm())


def load_catalog(
    spark: SparkSession, folder: str, upload_dir: str | None = None
) -> DataFrame:
    """Load the price lists, or the CSV files in `upload_dir` if given, and return the added products."""
    data = Dataset(spark, folder)
    store = data.store_with_catalog()
    jobs.load_catalog(upload_dir or data.price_lists, store, data.encoder)
    return get_loaded_products(store)


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the price lists into the catalog and return every product with its outcome."""
    data = Dataset(spark, folder)
    store = data.store_with_catalog()
    changes = jobs.upsert_catalog(data.price_lists, store, data.encoder)
    merged = store.read(PRODUCTS).select("id", *CATALOG_COLUMNS)
    return merged.join(changes, "id", "left").fillna("kept", ["outcome"])


def reembed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh product embeddings with the current encoder and return each product's outcome."""
    data = Dataset(spark, folder)
    store = data.new_store({PRODUCTS: data.spread_products})
    changes = jobs.reembed_catalog(store, data.encoder)
    norms = store.read(PRODUCTS).select("id", _embedding_norm())
    return norms.join(changes, "id", "left").selectExpr(
        "id AS product_id", "coalesce(outcome, 'kept') AS outcome", "embedding_norm"
    )


def embed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Embed every distinct line item name with the catalog's encoder."""
    data = Dataset(spark, folder)
    names = (
        data.items.select("name")
        .dropna()
        .distinct()
        .repartition(cpu_partition_count(spark), "name")
    )
    return data.encoder.embed_and_count(names, "name")


def embed_with_sentence_model(
    spark: SparkSession,
    folder: str,
    load_model: Callable[[], SentenceModel] | None = None,
) -> DataFrame:
    """Embed every distinct product and item name with a sentence model, and flag where it occurs.

    Falls back to the folder's word vectors without `load_model`. Names that cannot be embedded get null.
    """
    data = Dataset(spark, folder)
    names = (
        data.products.selectExpr("name", "true AS in_catalog")
        .unionByName(data.items.selectExpr("name", "false AS in_catalog").dropna())
        .groupBy("name")
        .agg(
            F.max("in_catalog").alias("in_catalog"),
            (~F.min("in_catalog")).alias("requested"),
        )
    )
    encoder = SentenceModelEncoder(load_model) if load_model else data.encoder
    return encoder.embed_text(names, "name")


def product_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each product to its supplier's name and email address."""
    data = Dataset(spark, folder)
    return catalog.join_product_suppliers(data.products, data.suppliers)


def duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate offers created by repeated loads."""
    return catalog.find_duplicate_products(Dataset(spark, folder).products)
