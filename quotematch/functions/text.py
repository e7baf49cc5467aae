"""Text cleaning and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotematch.functions.markup import html_to_text

# Regex character classes. Unicode whitespace includes non-breaking spaces; adding the four ASCII
# separators gives the set of characters that `str.strip` removes.
UNICODE_SPACE = r"\p{IsWhite_Space}"
WHITE_SPACE = UNICODE_SPACE + r"\x1c-\x1f"
LETTER_OR_NUMBER = r"\p{L}\p{N}"


def strip(text: Column | str, whitespace: str = WHITE_SPACE) -> Column:
    """Trim all leading and trailing whitespace; Spark's `trim` only removes ASCII spaces."""
    return F.regexp_extract(text, f"(?s)[^{whitespace}](?:.*[^{whitespace}])?", 0)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{LETTER_OR_NUMBER}]+"), 0)


def normalize_part_number(part_number: Column | str) -> Column:
    """Lowercase a part number and remove non-alphanumerics so formatting variants compare equal."""
    return F.regexp_replace(
        F.lower(null_to_empty(part_number)), f"[^{LETTER_OR_NUMBER}]+", ""
    )


def escape_regex(text: Column) -> Column:
    """Escape the text so that it matches literally in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


# The next three functions treat only LF as a line terminator (Java's `d` flag, UNIX_LINES).


def strip_reply_headers(text: Column) -> Column:
    """Blank out the `From:` and `Sent:` lines found in quoted replies."""
    return F.regexp_replace(text, r"(?imd)^(?:From|Sent):.*", "")


def strip_after_double_hyphen(text: Column) -> Column:
    """Truncate each line at its first double hyphen, which marks signatures and dividers."""
    return F.regexp_replace(text, r"(?d)--.*", "")


def collapse_newlines(text: Column) -> Column:
    """Remove empty lines and trim leading and trailing whitespace."""
    return strip(F.regexp_replace(text, r"\n{2,}", "\n"))


def clean_body(body: Column) -> Column:
    """Remove markup, reply headers, signature delimiters and empty lines from an email body."""
    return collapse_newlines(
        strip_after_double_hyphen(strip_reply_headers(html_to_text(body)))
    )
