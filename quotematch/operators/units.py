"""Parse free-text quantities from buyers and models, such as "a dozen" or "3 boxes", into numbers.

A quantity is a single number, optionally followed by a unit and then by "of" and a pack size.
Anything else, such as a range or an estimate, is unsupported and parses to null.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.answers import (
    get_answer_items,
    get_json_field,
    parse_strict_json,
    get_typed_json_field,
)
from quotematch.functions.text import WHITE_SPACE
from quotematch.functions.values import let
from quotematch.operators.answers import accepted_answers, with_verdicts

_BELOW_TWENTY = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen"
).split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()

# Additive number words, scale words that multiply the preceding value, and counting units.
_NUMBER_WORDS = (
    {word: value for value, word in enumerate(_BELOW_TWENTY)}
    | {word: 10 * value for value, word in enumerate(_TENS, 2)}
    | {"half": 0.5}
)
_SCALES = {"hundred": 100, "thousand": 1_000, "k": 1_000, "million": 1_000_000}
_FACTORS = {"couple": 2, "pair": 2, "pairs": 2, "dozen": 12, "dozens": 12, "gross": 144}

# Common aliases of each unit. Container units are not converted, even if a pack size is given.
EACH = "each"
_UNITS = {
    EACH: "each ea piece pieces pc pcs unit units",
    "box": "box boxes bx",
    "case": "case cases carton cartons",
    "pack": "pack packs pk package packages",
    "pallet": "pallet pallets",
    "set": "set sets kit kits",
    "lot": "lot lots",
    "license": "license licenses licence licences seat seats",
    "hour": "hour hours hr hrs",
    "day": "day days",
    "month": "month months",
    "year": "year years yr yrs",
    "metre": "m metre metres meter meters",
}
_UNIT_ALIASES = {
    alias: unit for unit, aliases in _UNITS.items() for alias in aliases.split()
}

# Tokens that can appear in the unit position but are not units.
_NULL_PLACEHOLDERS = ("", "n/a", "na", "none", "-", "--")
_VAGUE_WORDS = (
    "a an and or to of plus few more less fewer min max minimum maximum tops maybe perhaps about around "
    "circa ca approx approximate est estimate estimated guess tbd tbc so some ish "
    r"(?!assembly|supply|ply)\p{L}+ly"
).split()
# Words that modify the preceding number in a way the parser does not support.
_UNSUPPORTED_NUMBER_WORDS = (
    r"\p{L}*illi(?:on|ard)s? tens hundreds thousands lakhs? crores? mn mln mio bn grand scores? couples "
    "halves thirds? quarters? fourths? fifths? sixths? eighths? tenths? hundredths? thousandths? percent"
).split()
_TEXT_KEYS = ("name", "part_number", "delivery_region")


def _regex_alternation(*words: str) -> str:
    return rf"(?:{'|'.join(words)})\b"


_BELOW_HUNDRED = rf"(?:{_regex_alternation(*_TENS)}(?:[ -]{_regex_alternation(*_BELOW_TWENTY[1:10])})?|{_regex_alternation(*_BELOW_TWENTY)})"
_HUNDREDS = rf"(?:(?:(?:{_BELOW_HUNDRED}|a) )?hundred(?:(?: and)? {_BELOW_HUNDRED})?|{_BELOW_HUNDRED})"
_THOUSANDS = rf"(?:(?:{_HUNDREDS}|a) thousand(?:(?: and)? {_HUNDREDS})?|{_HUNDREDS})"
_SPELLED_NUMBER = (
    rf"(?:(?:{_HUNDREDS}|a|half a) million(?:(?: and)? {_THOUSANDS})?|{_THOUSANDS})"
)
_DECIMAL = r"(?:[0-9]++(?:\.[0-9]++)?|\.[0-9]++)(?:e[+-]?[0-9]++)?"
_FRACTION = r"[0-9]++/0*+[0-9]++"
_NUMBER = rf"(?:[0-9]++ )?{_FRACTION}|-?{_DECIMAL}(?: ?{_regex_alternation(*_SCALES)})?|{_SPELLED_NUMBER}"
_ARTICLE = rf"(?:a half|half(?: an?)?)\b|an?(?= {_regex_alternation(*_FACTORS, *_UNIT_ALIASES)})"
_UNIT = rf"(?!{_regex_alternation(*_NUMBER_WORDS, *_SCALES, *_FACTORS, *_VAGUE_WORDS, *_UNSUPPORTED_NUMBER_WORDS)})\p{{L}}++"
_QUANTITY = (
    rf"\A({_NUMBER}|{_ARTICLE})(?: and a half)?(?: ({_regex_alternation(*_FACTORS)})(?: and a half| of(?= ))?)?"
    rf"(?:(?: |(?<=[0-9]))({_UNIT})\.?(?: of ({_NUMBER}))?)?\z"
)
_THOUSANDS_COMMA = r"(?<=\b[0-9]{1,3}),(?=[0-9]{3}(?![0-9]))"


def _map_lookup(mapping: dict, value_type: str, key: Column) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), f"map<string,{value_type}>"), key
    )


def _normalize_text(text: Column | str) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), f"[{WHITE_SPACE}]+", " "))


def _parse_number(number: Column) -> Column:
    """Parse a well-formed number or article into a double. Return null for an empty string."""

    def make_state(subtotal: Column, current: Column) -> Column:
        return F.struct(subtotal.alias("closed"), current.alias("rest"))

    def finalize(acc: Column) -> Column:
        return F.coalesce(acc["closed"] + acc["rest"], acc["closed"], acc["rest"], one)

    def parse_fraction(parts: Column) -> Column:
        numerator, denominator = (F.get(parts, i).try_cast("double") for i in (0, 1))
        return F.try_divide(numerator, F.coalesce(denominator, one))

    def merge_token(acc: Column, token: Column) -> Column:
        value = F.coalesce(
            _map_lookup(_NUMBER_WORDS, "double", token),
            let(F.split(token, "/"), parse_fraction),
        )
        scale = _map_lookup(_SCALES, "double", token)
        scaled = F.coalesce(acc["rest"], one) * scale
        current = F.coalesce(scaled, acc["rest"] + value, value, acc["rest"])
        flushed_state = make_state(finalize(make_state(acc["closed"], scaled)), null)
        return F.when(scale >= 1_000, flushed_state).otherwise(
            make_state(acc["closed"], current)
        )

    one, null = F.lit(1.0), F.lit(None).cast("double")
    tokens = F.regexp_extract_all(number, F.lit(rf"{_FRACTION}|-?{_DECIMAL}|[a-z]+"), 0)
    return F.when(
        number != "", F.aggregate(tokens, make_state(null, null), merge_token, finalize)
    )


def parse_quantities(items: DataFrame) -> DataFrame:
    """Add `amount`, `quantity`, `unit` and `pack_size`, parsed from `written_quantity` and `written_unit`.

    `quantity` is the amount rounded up, since goods are sold in whole units. A unit in the quantity
    text takes precedence over `written_unit`, and unrecognized units are passed through.
    """
    text = F.regexp_replace(_normalize_text("written_quantity"), _THOUSANDS_COMMA, "")
    group_cols = ("_number", "_factor", "_unit", "_pack")
    captures = {
        name: F.regexp_extract("_text", _QUANTITY, group)
        for group, name in enumerate(group_cols, 1)
    }
    raw_unit = F.when(~F.col("_given").isin(*_NULL_PLACEHOLDERS), F.col("_given"))
    inline_factor, unit_factor = (
        _map_lookup(_FACTORS, "double", col) for col in (F.col("_factor"), raw_unit)
    )
    unit_factor = F.coalesce(unit_factor, _map_lookup(_SCALES, "double", raw_unit))
    unit = F.coalesce(
        F.nullif("_unit", F.lit("")), F.when(unit_factor.isNull(), raw_unit)
    )
    half_scale = _map_lookup(
        _SCALES, "double", F.regexp_extract("_text", "([a-z]++) and a half", 1)
    )
    half = F.when(
        F.col("_text").contains(" and a half"), F.coalesce(half_scale, F.lit(1)) / 2
    ).otherwise(0)
    count = _parse_number(F.col("_number")) + half
    exact_int = F.col("_text").try_cast("bigint")
    amount = F.col("amount")
    quantity = F.when(exact_int == amount, exact_int).when(
        F.abs(amount) < 2.0**53, F.ceil(F.round(amount, 9))
    )
    return (
        items.withColumns({"_text": text, "_given": _normalize_text("written_unit")})
        .withColumns(captures)
        .withColumn("amount", count * F.coalesce(inline_factor, unit_factor, F.lit(1)))
        .withColumns(
            {
                "quantity": quantity,
                "unit": F.coalesce(
                    _map_lookup(_UNIT_ALIASES, "string", unit), unit, F.lit(EACH)
                ),
                "pack_size": _parse_number(F.col("_pack")),
            }
        )
        .drop("_text", "_given", *group_cols)
    )


def normalize_units(replies: DataFrame) -> DataFrame:
    """Extract the items from accepted model answers and parse their quantities with `parse_quantities`."""
    exploded_item = F.posexplode(
        get_answer_items(parse_strict_json(F.col("response")))
    ).alias("index", "item")
    exploded = accepted_answers(with_verdicts(replies)).select(
        "message_id", exploded_item
    )
    item = F.col("item")
    raw_items = exploded.select(
        "message_id",
        (F.col("index") + 1).alias("item_seq"),
        *(get_typed_json_field(item, key, "string").alias(key) for key in _TEXT_KEYS),
        get_json_field(item, "quantity", "string").alias("written_quantity"),
        get_typed_json_field(item, "unit", "string").alias("written_unit"),
    )
    return parse_quantities(raw_items)
