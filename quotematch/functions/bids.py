"""Parsing of structured requests: a reply-by date in the text and a pipe-delimited item file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotematch.functions.text import WHITE_SPACE, strip
from quotematch.functions.values import let, parse_date, parse_integer

# Source type of the emails that use this format.
STRUCTURED_SOURCE_TYPE = "SEWP"

# Item names that mark a row as the delivery region of the preceding item.
REGION_MARKERS = ("services delivery region", "selected region for services delivery")

# Matches the labelled due date, e.g. "Reply by Date : 03-FEB-2026".
_WHITESPACE_PATTERN = f"[{WHITE_SPACE}]*+"
_DUE_DATE_PATTERN = (
    f"Reply by Date{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}"
    + "([0-9]{2}-[A-Z]{3}-[0-9]{4})"
)

# Matches any Unicode line terminator, plus the ASCII file, group and record separators.
_LINE_END_PATTERN = r"\R|[\x1c-\x1e]"


def extract_due_date(text: Column | str) -> Column:
    """Extract the first reply-by date. If it is invalid, return null and ignore later matches."""
    return parse_date(F.regexp_extract(text, _DUE_DATE_PATTERN, 1), "dd-MMM-yyyy")


def is_item_file(file: Column) -> Column:
    filename_matches = F.lower(file["filename"]).contains("line_items")
    return filename_matches & F.is_valid_utf8(file["payload"].cast("string"))


def get_item_file_text(files: Column) -> Column:
    """Return the text of the first item file attached to a message, or null if there is none."""
    return F.get(F.filter(files, is_item_file), 0)["payload"].cast("string")


def parse_item_lines(file_text: Column | str) -> Column:
    """Parse each line with at least three fields into `(line_no, part_number, name, quantity)`.

    Only the last three fields are used. A non-integer quantity, as in a header row, becomes null.
    """

    def parse_line(fields: Column, index: Column) -> Column:
        line = F.struct(
            (index + 1).alias("line_no"),
            strip(F.element_at(fields, -3)).alias("part_number"),
            strip(F.element_at(fields, -2)).alias("name"),
            parse_integer(strip(F.element_at(fields, -1))).alias("quantity"),
        )
        return F.when(F.size(fields) >= 3, line)

    lines = F.split(F.coalesce(file_text, F.lit("")), _LINE_END_PATTERN)
    return F.array_compact(
        F.transform(F.transform(lines, lambda line: F.split(line, r"\|")), parse_line)
    )


def filter_valid_lines(lines: Column | str) -> Column:
    return F.filter(lines, lambda line: line["quantity"].isNotNull())


def filter_skipped_lines(lines: Column | str) -> Column:
    return F.filter(lines, lambda line: line["quantity"].isNull())


def attach_region(rows: Column) -> Column:
    """Convert valid rows to items, taking each region from the last marker before the next item.

    The first row is always treated as an item, since a marker there has no preceding item.
    """

    def group_rows(rows: Column) -> Column:
        def get_start_index(row: Column, index: Column) -> Column:
            return F.when(
                (index == 0) | ~F.lower(row["name"]).isin(*REGION_MARKERS), index
            )

        def build_items(start_indices: Column) -> Column:
            def build_item(start: Column, index: Column) -> Column:
                end = F.coalesce(F.get(start_indices, index + 1), F.size(rows)) - 1
                return F.struct(
                    rows[start]["name"].alias("name"),
                    rows[start]["quantity"].alias("quantity"),
                    rows[start]["part_number"].alias("part_number"),
                    F.when(end > start, rows[end]["part_number"]).alias(
                        "delivery_region"
                    ),
                )

            return F.transform(start_indices, build_item)

        return let(F.array_compact(F.transform(rows, get_start_index)), build_items)

    return let(rows, group_rows)


def line_items(file_text: Column | str) -> Column:
    """Extract the line items of an item file in order. Null text yields an empty array."""
    return attach_region(filter_valid_lines(parse_item_lines(file_text)))
