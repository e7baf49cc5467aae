"""Parse messages into bids, each with a due date and an ordered list of line items."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions import bids as rules
from quotematch.operators.frames import union_all
from quotematch.operators.rejects import as_rejects
from quotematch.schemas import BIDS
from quotematch.sources.files import get_provenance_columns
from quotematch.sources.tables import conform_to_schema

STRUCTURED = "structured"
MODEL_ROUTE = "model"


class ParseResult(NamedTuple):
    """Parsed bids, one `(message_id, due_date, items)` row per message, and the rejected records."""

    bids: DataFrame
    rejects: DataFrame


class ParserRoute(NamedTuple):
    """A named parser for messages with `message_id`, `clean_text` and `attachments` columns."""

    name: str
    parse: Callable[[DataFrame], ParseResult]


def assemble_bids(messages: DataFrame) -> DataFrame:
    """Build bids from `clean_text` and `item_file`. Due date and item parsing fail independently."""
    bids = messages.select(
        "message_id",
        rules.extract_due_date("clean_text").alias("due_date"),
        rules.line_items("item_file").alias("items"),
    )
    return bids.select(
        "message_id", "due_date", F.size("items").alias("item_count"), "items"
    )


def explode_item_rows(files: DataFrame, text_col: str = "file_text") -> DataFrame:
    """Return one row per valid line of each message's item file, including region markers."""
    return files.select(
        "message_id",
        F.inline(rules.filter_valid_lines(rules.parse_item_lines(text_col))),
    )


def get_item_line_rejects(files: DataFrame, text_col: str = "file_text") -> DataFrame:
    """Return rejects for lines with three fields but no integer quantity, including headers."""
    skipped_lines = F.inline(
        rules.filter_skipped_lines(rules.parse_item_lines(text_col))
    )
    lines = files.select("message_id", *get_provenance_columns(files), skipped_lines)
    reason = F.lit("the last field is not an integer quantity")
    return as_rejects(lines, "item_line", "message_id", reason, "line_no")


def explode_items(bids: DataFrame, items: Column | str = "items") -> DataFrame:
    """Return one row per line item, with a 1-based `item_seq`."""
    exploded = bids.select("message_id", F.posexplode(items).alias("index", "item"))
    return exploded.select(
        "message_id", (F.col("index") + 1).alias("item_seq"), "item.*"
    )


def parse_structured(messages: DataFrame) -> ParseResult:
    with_item_file = messages.withColumn(
        "item_file", rules.get_item_file_text(F.col("attachments"))
    )
    return ParseResult(
        assemble_bids(with_item_file),
        get_item_line_rejects(with_item_file, "item_file"),
    )


STRUCTURED_ROUTE = ParserRoute(STRUCTURED, parse_structured)


def resolve_route_name(
    source_type: Column | str, route_names: Mapping[str, str], default: str
) -> Column:
    """Map a source type to its route name, ignoring case. Unmapped and null types get `default`."""
    cases = [
        F.when(F.upper(source_type) == source.upper(), name)
        for source, name in route_names.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def default_route_name(source_type: Column | str) -> Column:
    """Return `structured` for the structured source type and `model` for all other mail."""
    return resolve_route_name(
        source_type, {rules.STRUCTURED_SOURCE_TYPE: STRUCTURED}, MODEL_ROUTE
    )


class Router:
    """Dispatches each message to the route for its `source_type`, or to the fallback route."""

    def __init__(
        self, fallback: ParserRoute, routes: Mapping[str, ParserRoute] | None = None
    ):
        self._fallback = fallback
        self._routes = {rules.STRUCTURED_SOURCE_TYPE: STRUCTURED_ROUTE}
        self._routes |= {
            source.upper(): route for source, route in (routes or {}).items()
        }

    def route_bids(self, messages: DataFrame) -> ParseResult:
        """Parse messages by route and union the results, tagging each bid with its `route` name."""
        route_names = {source: route.name for source, route in self._routes.items()}
        resolved_route = resolve_route_name(
            "source_type", route_names, self._fallback.name
        )
        bids, rejects = [], []
        for name, parse in dict([self._fallback, *self._routes.values()]).items():
            parsed = parse(messages.where(resolved_route == name))
            tagged_bids = parsed.bids.withColumns(
                {"route": F.lit(name), "item_count": F.size("items")}
            )
            bids.append(conform_to_schema(tagged_bids, BIDS))
            rejects.append(parsed.rejects)
        return ParseResult(union_all(*bids), union_all(*rejects))


ALL_STRUCTURED = Router(STRUCTURED_ROUTE)
