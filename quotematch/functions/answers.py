"""Prompt rendering for a chat model, and validation and parsing of its JSON responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotematch.functions.values import let, parse_date

# Placeholder for the message text in a prompt template.
TEXT_MARKER = "{{RFQ_TEXT}}"

VALID = "valid"
NO_REPLY = "no_reply"

_HOUR_PATTERN = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND_PATTERN = "[0-5][0-9]"
_TIME_PATTERN = f"{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}(?::{_MINUTE_OR_SECOND_PATTERN}(?:[.,][0-9]+)?)?(?:Z|[+-]{_HOUR_PATTERN}(?::?{_MINUTE_OR_SECOND_PATTERN})?)?"
_ISO_DATE_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})" + rf"(?:[T ]{_TIME_PATTERN})?\z"

# Required keys for each item in an answer.
_ITEM_KEYS = ("name", "quantity", "part_number")


def render_prompt(template: str, text: Column | str) -> Column:
    """Replace every placeholder in the template with the text, without escaping or truncation."""
    return F.replace(F.lit(template), F.lit(TEXT_MARKER), text)


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content. To detect it, the text is wrapped in a JSON array
    with its own hash as a sentinel second element, which is only reached if the whole text parses.
    """
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return let(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def get_json_field(value: Column, key: str, data_type: str = "variant") -> Column:
    """Extract a JSON field. As a variant, a missing field is SQL null but a JSON null is not."""
    return F.try_variant_get(value, f"$.{key}", data_type)


def get_typed_json_field(value: Column, key: str, data_type: str) -> Column:
    """Extract a JSON field only if it has the given type (`string` or `bigint`), without coercion."""
    type_matches = F.schema_of_variant(get_json_field(value, key)) == data_type.upper()
    return F.when(type_matches, get_json_field(value, key, data_type))


def get_answer_items(answer: Column) -> Column:
    return get_json_field(answer, "items", "array<variant>")


def typed_item(item: Column) -> Column:
    return F.struct(
        get_typed_json_field(item, "name", "string").alias("name"),
        get_typed_json_field(item, "quantity", "bigint").alias("quantity"),
        get_typed_json_field(item, "part_number", "string").alias("part_number"),
        get_typed_json_field(item, "delivery_region", "string").alias(
            "delivery_region"
        ),
    )


def _has_missing_keys(value: Column, *keys: str) -> Column:
    return F.greatest(*(get_json_field(value, key).isNull() for key in keys))


def validate_answer(response: Column) -> Column:
    """Validate a model response and return a `(verdict, due_date, items)` struct.

    `due_date` and `items` are null unless the response is valid.
    """

    def validate(answer: Column) -> Column:
        raw_due_date = get_json_field(answer, "due_date", "string")
        due_date = parse_date(
            F.regexp_extract(raw_due_date, _ISO_DATE_PATTERN, 1), "yyyy-MM-dd"
        )
        items = get_answer_items(answer)
        verdict_expr = (
            F.when(response.isNull(), NO_REPLY)
            .when(answer.isNull(), "not_json")
            .when(_has_missing_keys(answer, "due_date", "items"), "missing_key")
            .when((raw_due_date != "") & due_date.isNull(), "bad_date")
            .when(items.isNull(), "bad_items")
            .when(
                F.exists(items, lambda item: _has_missing_keys(item, *_ITEM_KEYS)),
                "bad_item",
            )
            .otherwise(VALID)
        )
        return let(
            verdict_expr,
            lambda verdict: F.struct(
                verdict.alias("verdict"),
                F.when(verdict == VALID, due_date).alias("due_date"),
                F.when(verdict == VALID, F.transform(items, typed_item)).alias("items"),
            ),
        )

    return let(parse_strict_json(response), validate)
