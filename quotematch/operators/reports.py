"""Aggregate reports on demand, prices, due dates and ingestion, for dashboards and audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotematch.functions.mail import content_hash
from quotematch.functions.text import null_to_empty, normalize_part_number
from quotematch.functions.values import is_usable_price, utc_date
from quotematch.operators.mail import with_message_id
from quotematch.sources.tables import create_literal_df

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _month_start() -> Column:
    return F.trunc(utc_date("requested_at"), "month")


def _null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def compute_part_demand(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly demand by normalized part number and flag parts that are in the catalog."""
    part_code = normalize_part_number("part_number").alias("part_code")
    demand = (
        items.select(
            "item_id",
            "message_id",
            "quantity",
            part_code,
            _month_start().alias("month_start"),
        )
        .where(F.col("part_code") != "")
        .distinct()
        .groupBy("part_code", "month_start")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("message_id").alias("request_count"),
            F.try_sum(F.greatest("quantity", F.lit(0))).alias("total_quantity"),
        )
    )
    catalog_parts = products.select(
        part_code, F.lit(True).alias("in_catalog")
    ).distinct()
    return demand.join(catalog_parts, "part_code", "left").fillna(False, ["in_catalog"])


def approx_distinct_demand(items: DataFrame) -> DataFrame:
    """Estimate distinct counts of requests, parts and names per month and for the period `all`.

    The table is scanned once; the overall row merges the monthly HyperLogLog sketches.
    """
    sketch_inputs = {
        "request_count": F.concat(
            F.lit("#"), "message_id"
        ),  # Sketches ignore empty strings.
        "part_count": F.lower("part_number"),
        "name_count": F.lower("name"),
    }
    monthly_sketches = items.groupBy(_month_start().alias("month")).agg(
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        )
    )
    period = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))).alias(
        "period"
    )

    # After a union the estimate depends only on the registers, not on row order.
    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(F.hll_union(name, name))).alias(
            name
        )

    period_counts = (
        monthly_sketches.select(period, *sketch_inputs)
        .groupBy("period")
        .agg(*map(estimate_distinct, sketch_inputs))
    )
    overall = create_literal_df(
        items.sparkSession, [{"period": "all"}], "period string"
    )
    return period_counts.join(overall, "period", "full").fillna(0)


def approx_price_quantiles(products: DataFrame) -> DataFrame:
    """Compute approximate quantiles of usable prices by origin and lowercased category."""
    quantiles = F.percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        products.where(is_usable_price(F.col("price")))
        .groupBy(F.lower(null_to_empty("category")).alias("category"), "origin")
        .agg(
            F.count("*").alias("product_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def build_due_date_calendar(bids: DataFrame) -> DataFrame:
    """Count bids and items by due date. Bids with a null due date are grouped into one row."""
    regional_items = F.filter("items", lambda item: item["delivery_region"] != "")
    return bids.groupBy("due_date").agg(
        F.count("*").alias("bid_count"),
        F.count_if(F.col("item_count") == 0).alias("empty_bids"),
        F.sum("item_count").alias("item_count"),
        F.sum(F.size(regional_items)).alias("regional_items"),
    )


def compute_daily_intake(log: DataFrame) -> DataFrame:
    """Count log entries and distinct senders by UTC day and status, with each status's daily share."""
    counts = log.groupBy(utc_date("logged_at").alias("log_day"), "status").agg(
        F.count("*").alias("messages"),
        F.count_distinct(_null_if_empty("email_from")).alias("senders"),
    )
    daily_total = F.sum("messages").over(Window.partitionBy("log_day"))
    return counts.withColumn("day_share", F.col("messages") / daily_total)


def duplicate_mail_report(mail: DataFrame, log: DataFrame) -> DataFrame:
    """Report message ids that were delivered more than once or are already logged.

    `versions` is the number of distinct content hashes per id.
    """
    deliveries = with_message_id(mail).withColumn(
        "version", content_hash(F.col("content"))
    )
    message_stats = deliveries.groupBy("message_id").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("mailbox").alias("mailboxes"),
        F.count_distinct("version").alias("versions"),
        F.min("mail_id").alias("first_mail_id"),
    )
    return (
        message_stats.join(
            log.select("message_id", F.lit(True).alias("logged")), "message_id", "left"
        )
        .fillna(False, ["logged"])
        .where("deliveries > 1 OR logged")
    )
