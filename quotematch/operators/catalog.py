"""Price list cleaning and validation, and simple views of the product table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import null_to_empty, strip
from quotematch.functions.values import parse_integer, parse_price
from quotematch.operators.frames import (
    filter_without_pushdown,
    existing_columns,
    union_all,
)
from quotematch.operators.rejects import as_rejects
from quotematch.operators.skew import salted_join
from quotematch.session import materialize
from quotematch.sources.files import get_provenance_columns
from quotematch.sources.price_lists import CATALOG_COLUMNS, read_catalog_csv

# Used when a price list has no origin column.
DEFAULT_ORIGIN = "United States"

_NOT_UTF8_REASON = "the file is not valid UTF-8"

# Deduplication key for offers. `with_offer_key` adds the derived `offer_part_number` column.
OFFER_KEY = ("supplier_id", "name", "offer_part_number", "origin")


class PriceListValidation(NamedTuple):
    """Result of price list validation: accepted records, rejects and per-file outcomes."""

    accepted: DataFrame
    rejects: DataFrame
    outcomes: DataFrame


def clean_records(records: DataFrame) -> DataFrame:
    """Trim and parse raw records, adding a rejection `reason` that is null for valid records."""
    origin = F.when(F.col("has_origin"), F.col("origin")).otherwise(DEFAULT_ORIGIN)
    trimmed_cols = {column: strip(column) for column in CATALOG_COLUMNS} | {
        "origin": strip(origin)
    }
    null_checks = [
        F.when(F.col(column).isNull(), f"no {column} cell")
        for column in CATALOG_COLUMNS
    ]
    typed = records.withColumns(trimmed_cols).withColumns(
        {
            "supplier_id": parse_integer(F.col("supplier_id")),
            "price": parse_price(F.col("price")),
            "reason": F.coalesce(*null_checks),
        }
    )
    reason = F.coalesce(
        "reason",
        F.when(F.col("supplier_id").isNull(), "supplier_id is not an integer"),
        F.when(F.col("price").isNull(), "price is not a finite number"),
    )
    file_cols = ["file_id", *get_provenance_columns(records)]
    return typed.select(*file_cols, "row_no", *CATALOG_COLUMNS, reason.alias("reason"))


def filter_valid_records(cleaned: DataFrame) -> DataFrame:
    return filter_without_pushdown(cleaned, F.col("reason").isNull()).drop("reason")


def get_record_rejects(cleaned: DataFrame) -> DataFrame:
    return as_rejects(cleaned, "catalog_row", "file_id", F.col("reason"), "row_no")


def get_undecodable_file_rejects(files: DataFrame) -> DataFrame:
    undecodable = files.where(~F.is_valid_utf8(F.col("content").cast("string")))
    return as_rejects(undecodable, "catalog_file", "file_id", F.lit(_NOT_UTF8_REASON))


def _count_records_per_file(
    valid_records: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Count each file's valid records and how many of them reference an unknown supplier."""
    supplier_counts = valid_records.groupBy("file_id", "supplier_id").count()
    is_unknown = F.col("id").isNull()
    return (
        supplier_counts.join(
            suppliers.select("id"), F.col("supplier_id") == F.col("id"), "left"
        )
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("valid_rows"),
            F.sum(F.when(is_unknown, F.col("count")).otherwise(0)).alias(
                "unknown_rows"
            ),
            F.min(F.when(is_unknown, F.col("supplier_id"))).alias("lowest_unknown_id"),
        )
    )


def check_supplier_keys(files: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Flag each price list as `loadable` if it has valid records and no unknown suppliers."""
    counts = _count_records_per_file(
        filter_valid_records(clean_records(read_catalog_csv(files))), suppliers
    )
    return (
        files.select("file_id")
        .join(counts, "file_id", "left")
        .fillna(0, ["valid_rows", "unknown_rows"])
        .withColumn(
            "loadable", (F.col("valid_rows") > 0) & (F.col("unknown_rows") == 0)
        )
    )


def _get_file_outcomes(files: DataFrame, counts: DataFrame) -> DataFrame:
    def build_outcome(outcome: str, reason: Column | str | None) -> Column:
        return F.struct(
            F.lit(outcome).alias("outcome"),
            F.lit(reason).cast("string").alias("reason"),
        )

    unknown_supplier_reason = F.format_string(
        "the file names unknown supplier %d", "lowest_unknown_id"
    )
    file_outcome = (
        F.when(
            F.col("is_utf8").isNull(), build_outcome("unreadable", F.col("read_error"))
        )
        .when(~F.col("is_utf8"), build_outcome("not_utf8", _NOT_UTF8_REASON))
        .when(
            F.col("unknown_rows") > 0,
            build_outcome("unknown_supplier", unknown_supplier_reason),
        )
        .when(
            F.col("valid_rows").isNull(),
            build_outcome("no_records", "the file has no valid record"),
        )
        .otherwise(build_outcome("loaded", None))
    )
    products_added = F.when(
        F.col("judged.outcome") == "loaded", F.col("valid_rows")
    ).otherwise(0)
    file_cols = ["file_id", *get_provenance_columns(files)]
    read_error = F.coalesce(
        *existing_columns(files, "read_error"), F.lit("the file has no content")
    )
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    return (
        files.select(
            *file_cols, read_error.alias("read_error"), is_utf8.alias("is_utf8")
        )
        .join(counts, "file_id", "left")
        .withColumn("judged", file_outcome)
        .select(
            *file_cols,
            "judged.*",
            products_added.alias("products_added"),
            "lowest_unknown_id",
        )
    )


def validate_price_lists(files: DataFrame, suppliers: DataFrame) -> PriceListValidation:
    """Split price lists into accepted records and rejects. Any unknown supplier rejects the whole file.

    A file's outcome is `unreadable`, `not_utf8`, `unknown_supplier`, `no_records` or else `loaded`.
    """
    cleaned = materialize(clean_records(read_catalog_csv(files)))
    valid_records = cleaned.where(F.col("reason").isNull()).drop("reason")
    counts = _count_records_per_file(valid_records, suppliers)
    outcomes = _get_file_outcomes(files, counts)
    reject_reason = F.when(F.col("outcome") != "no_records", F.col("reason"))
    rejects = union_all(
        as_rejects(outcomes, "catalog_file", "file_id", reject_reason),
        get_record_rejects(cleaned),
    )
    accepted = valid_records.join(
        counts.where("unknown_rows > 0"), "file_id", "left_anti"
    )
    return PriceListValidation(accepted, rejects, outcomes)


def filter_known_suppliers(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    supplier_ids = suppliers.select(F.col("id").alias("supplier_id"))
    return products.join(supplier_ids, "supplier_id", "left_semi")


def join_product_suppliers(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join each product with its supplier's name and email address."""
    contacts = suppliers.selectExpr(
        "id AS supplier_id", "name AS supplier_name", "email"
    )
    return products.join(contacts, "supplier_id").selectExpr(
        "id AS product_id",
        "name AS product_name",
        "part_number",
        "price",
        "origin",
        "supplier_id",
        "supplier_name",
        "email",
    )


def with_offer_key(products: DataFrame) -> DataFrame:
    return products.withColumn("offer_part_number", null_to_empty("part_number"))


def find_duplicate_products(products: DataFrame) -> DataFrame:
    """Return products with a duplicate offer key, flagging all but the latest as `superseded`."""
    keyed = with_offer_key(products).select("id", *OFFER_KEY)
    duplicate_keys = (
        keyed.groupBy(*OFFER_KEY)
        .agg(F.max("id").alias("latest_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return salted_join(keyed, duplicate_keys, OFFER_KEY).selectExpr(
        "id AS product_id", "latest_id", "copies", "id < latest_id AS superseded"
    )


def explode_served_regions() -> Column:
    """Explode a product into one row per `region` it serves: its origin and the empty-string wildcard."""
    return F.explode(F.array_distinct(F.array("origin", F.lit("")))).alias("region")
