"""Queries for dashboards and audits."""

from pyspark.sql import DataFrame, SparkSession

from quotematch.operators import reports
from quotematch.operators.archive import consolidate_text
from quotematch.operators.bids import assemble_bids
from quotematch.queries.dataset import Dataset


def part_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly demand per part and flag whether the part is in the catalog."""
    data = Dataset(spark, folder)
    return reports.compute_part_demand(data.items, data.products)


def approx_distinct_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of requests, parts and names, per month and overall."""
    return reports.approx_distinct_demand(Dataset(spark, folder).items)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price quantiles by category and origin."""
    return reports.approx_price_quantiles(Dataset(spark, folder).products)


def due_date_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count the archived bids and line items due on each day."""
    return reports.build_due_date_calendar(
        assemble_bids(consolidate_text(Dataset(spark, folder).parts))
    )


def daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the audit log by day and status."""
    return reports.compute_daily_intake(Dataset(spark, folder).log)


def duplicate_mail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate messages and whether copies with the same id differ in content."""
    data = Dataset(spark, folder)
    return reports.duplicate_mail_report(data.mail, data.log)
