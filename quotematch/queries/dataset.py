"""Access to a folder's input tables and the encoders, matchers and stores built from them."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quotematch import schemas
from quotematch.operators.embedding import WordVectorEncoder
from quotematch.operators.matching import Matcher
from quotematch.operators.scoring import MatchSettings
from quotematch.schemas import Table
from quotematch.session import new_scratch_path
from quotematch.sources.store import Store
from quotematch.sources.tables import read_table


def _lazy_table(table: Table, spread_by: str | None = None) -> cached_property:
    return cached_property(
        lambda data: read_table(data.spark, data.folder, table, spread_by)
    )


class Dataset:
    """A folder's input tables, loaded lazily so that only those a query reads need to exist."""

    mail = _lazy_table(schemas.RAW_MAIL, spread_by="mail_id")
    parts = _lazy_table(schemas.MAIL_PARTS)
    log = _lazy_table(schemas.MESSAGE_LOG)
    replies = _lazy_table(schemas.MODEL_REPLIES)
    items = _lazy_table(schemas.REQUEST_ITEMS)
    price_lists = _lazy_table(schemas.CATALOG_FILES, spread_by="file_id")
    products = _lazy_table(schemas.SUPPLIER_PRODUCTS)
    spread_products = _lazy_table(schemas.SUPPLIER_PRODUCTS, spread_by="id")
    suppliers = _lazy_table(schemas.SUPPLIERS)
    signups = _lazy_table(schemas.SUPPLIER_SIGNUPS)
    word_vectors = _lazy_table(schemas.WORD_VECTORS)
    reviews = _lazy_table(schemas.MATCH_REVIEWS)
    lookups = _lazy_table(schemas.TYPED_LOOKUPS)
    worded_items = _lazy_table(schemas.WORDED_ITEMS)
    notes = _lazy_table(schemas.BUYER_NOTES)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def encoder(self) -> WordVectorEncoder:
        return WordVectorEncoder(self.word_vectors)

    def matcher(self, **settings) -> Matcher:
        return Matcher(
            self.products, self.suppliers, self.encoder, MatchSettings(**settings)
        )

    def new_store(
        self, initial_tables: Mapping[Table, DataFrame] | None = None
    ) -> Store:
        return Store(self.spark, new_scratch_path(self.spark, "store"), initial_tables)

    def store_with_log(self) -> Store:
        return self.new_store({schemas.MESSAGE_LOG: self.log})

    def store_with_catalog(self) -> Store:
        return self.new_store(
            {schemas.PRODUCTS: self.products, schemas.SUPPLIERS: self.suppliers}
        )

    def store_with_catalog_and_log(self) -> Store:
        catalog = {schemas.PRODUCTS: self.products, schemas.SUPPLIERS: self.suppliers}
        return self.new_store(catalog | {schemas.MESSAGE_LOG: self.log})

    def stored(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` to `table` in a new store and read it back."""
        with self.new_store().run("publish") as run:
            return run.replace(table, df)
