"""Queries on the text and attachments of archived messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotematch.operators import archive, bodies, entities
from quotematch.operators.answers import BRIEF_PROMPT, read_template, render_prompts
from quotematch.queries.dataset import Dataset


def assemble_body(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each message's body from its parts, preferring HTML to plain text."""
    return archive.assemble_body(Dataset(spark, folder).parts)


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every HTML part to plain text."""
    return archive.html_to_text(Dataset(spark, folder).parts)


def clean_body(spark: SparkSession, folder: str) -> DataFrame:
    """Strip markup, reply headers, signature delimiters and empty lines from each body."""
    return archive.clean_body(Dataset(spark, folder).parts)


def collect_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """List each message's attachments in order, deduplicated by filename, with size and MD5."""
    return archive.collect_attachments(Dataset(spark, folder).parts)


def _extract_documents(
    spark: SparkSession, folder: str, suffix: str, extent_alias: str
) -> DataFrame:
    return archive.extract_attachment_text(
        Dataset(spark, folder).parts, suffix
    ).selectExpr(
        "message_id",
        "att_seq",
        "error IS NULL AS readable",
        f"extent AS {extent_alias}",
        "file_text",
    )


def pdf_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text and page count of every attached PDF."""
    return _extract_documents(spark, folder, ".pdf", "page_count")


def sheet_text(spark: SparkSession, folder: str) -> DataFrame:
    """Render the first sheet of every attached workbook as text with right-aligned columns."""
    return _extract_documents(spark, folder, ".xlsx", "row_count")


def attachment_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text of every attachment. Unsupported file extensions yield empty text."""
    return archive.extract_attachment_text(Dataset(spark, folder).parts).drop(
        "extent", "error"
    )


def consolidate_text(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each message's cleaned body and attachment text into one searchable string."""
    return archive.consolidate_text(Dataset(spark, folder).parts).drop("item_file")


def render_prompt(
    spark: SparkSession, folder: str, template: str = BRIEF_PROMPT
) -> DataFrame:
    """Render the chat prompt for every message from a template file."""
    return render_prompts(consolidate_text(spark, folder), read_template(template))


def request_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the `Key : value` fields from every body."""
    return bodies.extract_request_fields(clean_body(spark, folder))


def detect_delivery_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the catalog origins mentioned in each body, as candidate delivery regions."""
    data = Dataset(spark, folder)
    return bodies.detect_delivery_regions(archive.clean_body(data.parts), data.products)


def extract_entities(
    spark: SparkSession,
    folder: str,
    load_tagger: Callable[[], entities.Tagger] | None = None,
) -> DataFrame:
    """Extract places, organizations, people and dates from every body, using rules if no tagger is given."""
    cleaned = clean_body(spark, folder)
    return (
        entities.tag_entities(cleaned, load_tagger)
        if load_tagger
        else entities.extract_entities_by_rules(cleaned)
    )
