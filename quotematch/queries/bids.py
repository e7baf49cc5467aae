"""Queries that extract bids with the structured parser or from chat model responses."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotematch.functions import bids as rules
from quotematch.operators import answers, archive, bids, units
from quotematch.plans import inference
from quotematch.plans.inference import ExtractionFailed, ModelParser
from quotematch.plans.structured import parse_archive
from quotematch.queries.dataset import Dataset
from quotematch.schemas import BIDS
from quotematch.sources.tables import create_literal_df


def extract_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the due date of every archived request from its body or attachments."""
    messages = archive.consolidate_text(Dataset(spark, folder).parts)
    return messages.select(
        "message_id", rules.extract_due_date("clean_text").alias("due_date")
    )


def pick_item_file(spark: SparkSession, folder: str) -> DataFrame:
    """Select the attachment that contains each request's line items."""
    return archive.select_item_file(Dataset(spark, folder).parts)


def explode_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the part number, name and quantity of every valid line in the item files."""
    return bids.explode_item_rows(pick_item_file(spark, folder))


def attach_region(spark: SparkSession, folder: str) -> DataFrame:
    """Extract line items from the item files, attaching each region marker to the preceding item."""
    return bids.explode_items(
        pick_item_file(spark, folder), rules.line_items("file_text")
    )


def parse_structured_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Parse one bid per archived request, with its due date and ordered line items."""
    data = Dataset(spark, folder)
    store = data.new_store()
    parse_archive(data.parts, store)
    return store.read(BIDS).select("message_id", "due_date", "item_count", "items")


def validate_bid_json(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every recorded model response as a bid and report the reason for any failure."""
    return answers.validate_replies(Dataset(spark, folder).replies)


def model_reply_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed line items from each message's accepted model response."""
    validated = answers.with_verdicts(Dataset(spark, folder).replies)
    return bids.explode_items(answers.accepted_answers(validated))


def normalize_units(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the free-text quantities and units of items in accepted model responses."""
    return units.normalize_units(Dataset(spark, folder).replies)


def normalize_worded_items(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each item's free-text quantity into a number and a standard unit."""
    items = Dataset(spark, folder).worded_items
    return units.parse_quantities(
        items.selectExpr(
            "entry_id", "name", "quantity AS written_quantity", "unit AS written_unit"
        )
    )


def _extract_bids_leniently(
    data: Dataset, make_parser: Callable[..., ModelParser]
) -> DataFrame:
    store = data.store_with_log()
    inference.infer_bids(data.mail, store, make_parser(store, strict=False))
    return store.read(BIDS).drop("route")


def infer_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a bid from every new free-form message by replaying recorded chat model responses."""
    data = Dataset(spark, folder)
    return _extract_bids_leniently(
        data, partial(ModelParser.replaying, replies=data.replies)
    )


def infer_bids_live(
    spark: SparkSession, folder: str, make_client: Callable[[], answers.ChatClient]
) -> DataFrame:
    """Extract a bid from every new free-form message using a live chat client created per task."""
    make_parser = partial(ModelParser, responder=answers.live_chat(make_client))
    return _extract_bids_leniently(Dataset(spark, folder), make_parser)


def strict_bid_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages whose recorded responses cause strict extraction to abort without publishing."""
    data = Dataset(spark, folder)
    store = data.new_store()
    # Recorded responses are looked up by message id, so replay does not need the message text.
    messages = data.replies.selectExpr("message_id", "'' AS clean_text").distinct()
    failures = create_literal_df(spark, [], "message_id string, verdicts array<string>")
    try:
        parser = ModelParser.replaying(store, data.replies, strict=True)
        inference.publish_bids(messages, store, parser)
    except ExtractionFailed as error:
        failures = error.failures
    return failures.selectExpr(
        "message_id", "verdicts[0] AS first_verdict", "verdicts[1] AS second_verdict"
    )
