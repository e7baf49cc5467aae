"""Conversion of HTML to plain text."""

import json
from functools import cache
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotematch.functions.values import let

# Patterns for the text after `<`: a whole comment, script or style block, and any other tag.
_NON_TEXT_BLOCK_PATTERN = r"!--.*?-->|(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*+>"
_TAG_PATTERN = r"[a-z/!?][^>]*+>"
_MARKUP_PATTERN = rf"<(?is:{_NON_TEXT_BLOCK_PATTERN}|{_TAG_PATTERN})"
# As above, but the first unclosed construct consumes the rest of the input, with its `<` in group 2.
_CLOSED_MARKUP_PATTERN = rf"<(?is:{_NON_TEXT_BLOCK_PATTERN}|(?!!--|(?:script|style)[\s/>]){_TAG_PATTERN}|(?<=(<))[a-z/!?].*+)"
# Maps each closing delimiter to the part of its opener to remove so that it matches as a plain tag.
_OPENER_BY_CLOSER = {
    "-->": "(?<=<!)-++",
    r"</script\s*+>": r"(?<=<s)cript(?=[\s/>])",
    r"</style\s*+>": r"(?<=<s)tyle(?=[\s/>])",
}

# HTML interprets the character references &#128; to &#159; as Windows-1252 bytes.
_CONTROL_BYTES = range(0x80, 0xA0)
_CONTROL_CHARS = "".join(map(chr, _CONTROL_BYTES))
_CP1252_CHARS = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in _CONTROL_BYTES
)


@cache
def _build_named_references_json() -> str:
    """Serialize all HTML5 entities as JSON, common ones first since Spark map lookups are linear."""
    entities = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
    sorted_names = sorted(
        entities, key=lambda name: (name not in name2codepoint, entities[name])
    )
    return json.dumps({name: entities[name] for name in sorted_names})


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    hex_digits = F.lpad(F.hex(F.when(is_valid, code_point).otherwise(0xFFFD)), 8, "0")
    bytes_with_bom = F.unhex(F.concat(F.lit("0000FEFF"), hex_digits))
    return F.translate(
        F.decode(bytes_with_bom, "UTF-32"), _CONTROL_CHARS, _CP1252_CHARS
    )


def _resolve_reference(name: Column) -> Column:
    """Decode `&name;`, returning null if it is not a recognized character reference."""
    decimal = F.substr(name, F.lit(2)).try_cast("bigint")
    hexadecimal = F.conv(F.substr(name, F.lit(3)), 16, 10).try_cast("bigint")
    entity_map = F.from_json(
        F.lit(_build_named_references_json()), "map<string,string>"
    )
    return (
        F.when(name.rlike(r"\A[A-Za-z0-9]++\z"), F.try_element_at(entity_map, name))
        .when(name.rlike(r"\A#[0-9]++\z"), _decode_code_point(decimal))
        .when(
            name.rlike(r"\A#[xX]0*\p{XDigit}{1,8}\z"), _decode_code_point(hexadecimal)
        )
    )


def _decode_after_ampersand(segment: Column) -> Column:
    def decode(semicolon_pos: Column) -> Column:
        return F.concat(
            _resolve_reference(F.left(segment, semicolon_pos - 1)),
            F.substr(segment, semicolon_pos + 1),
        )

    return F.coalesce(let(F.instr(segment, ";"), decode), F.concat(F.lit("&"), segment))


def decode_references(text: Column) -> Column:
    """Decode named and numeric character references that end in `;`, each exactly once."""
    segments = F.transform(
        F.split(text, "&"),
        lambda segment, index: F.when(index == 0, segment).otherwise(
            _decode_after_ampersand(segment)
        ),
    )
    return F.array_join(segments, "")


def _strip_unclosed_markup(html: Column) -> Column:
    """Strip markup after neutralizing unclosed openers, which would each scan the remaining text."""

    def strip_prefix_markup(prefix: Column) -> Column:
        sanitized = prefix
        for closer, opener in _OPENER_BY_CLOSER.items():
            sanitized = F.regexp_replace(
                sanitized, rf"(?is)(\A.*{closer})|{opener}", "$1"
            )
        return F.concat(
            F.regexp_replace(sanitized, _MARKUP_PATTERN, ""),
            F.substr(html, F.length(prefix) + 1),
        )

    return let(F.regexp_extract(html, r"(?s)\A.*>", 0), strip_prefix_markup)


def strip_markup(html: Column) -> Column:
    """Remove tags and entire comment, script and style blocks in linear time.

    For an unclosed comment, script or style, only the opening tag is removed. A `<` with no later
    `>` is treated as text. The common case, where all markup is closed, takes a single pass.
    """

    def strip_with_fallback(raw_html: Column) -> Column:
        return let(
            F.regexp_replace(raw_html, _CLOSED_MARKUP_PATTERN, "$2"),
            lambda text: F.when(
                text.contains("<"), _strip_unclosed_markup(raw_html)
            ).otherwise(text),
        )

    return let(html, strip_with_fallback)


def html_to_text(html: Column) -> Column:
    """Strip markup without inserting separators, then decode character references."""
    return decode_references(strip_markup(html))
