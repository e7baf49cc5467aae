"""Column expressions that extract an email's message ID, body, attachments and searchable text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotematch.functions.text import clean_body, null_to_empty, strip
from quotematch.functions.values import let

# Matches the leading header lines and their continuations, stopping at the first other line.
_HEADER_BLOCK = r"\A(?:(?:From |[!-9;-~]*+:|[ \t])[^\n]*+\n?)*+"
_MESSAGE_ID_HEADER = r"(?imd)^message-id:.*+(?:\n[ \t].*+)*+"


def normalize_line_endings(content: Column) -> Column:
    """Convert CRLF and lone CR to LF. All other bytes are preserved, including invalid UTF-8."""
    text = F.replace(content.cast("string"), F.lit("\r\n"), F.lit("\n"))
    return F.replace(text, F.lit("\r"), F.lit("\n"))


def content_hash(content: Column) -> Column:
    """Compute the MD5 hash of a raw email, ignoring differences in line endings."""
    return F.md5(normalize_line_endings(content).cast("binary"))


def extract_message_id(content: Column) -> Column:
    """Extract the first Message-ID header of the top-level message, or null if there is none."""
    header_section = F.substring_index(normalize_line_endings(content), "\n\n", 1)
    header = F.regexp_extract(
        F.regexp_extract(header_section, _HEADER_BLOCK, 0), _MESSAGE_ID_HEADER, 0
    )
    return let(
        header,
        lambda line: F.when(
            line != "", strip(F.regexp_replace(line, r"\A[^:]*:|\n", ""))
        ),
    )


def message_id(content: Column) -> Column:
    """Return an email's deduplication key: its Message-ID, falling back to its content hash."""
    return F.coalesce(extract_message_id(content), content_hash(content))


def is_attachment(part: Column) -> Column:
    return null_to_empty(part["disposition"]).contains("attachment")


def is_html(part: Column) -> Column:
    """Check whether a part is HTML, which is treated as body even when sent as an attachment."""
    return part["content_type"] == "text/html"


def is_plain_body(part: Column) -> Column:
    return (part["content_type"] == "text/plain") & ~is_attachment(part)


def is_attached_file(part: Column) -> Column:
    has_filename_and_payload = (part["filename"] != "") & (
        F.length(part["payload"]) > 0
    )
    return (
        is_attachment(part)
        & ~is_html(part)
        & F.coalesce(has_filename_and_payload, F.lit(False))
    )


def assemble_body(parts: Column) -> Column:
    """Build `(body, from_html)` from a message's ordered parts, preferring HTML over plain text."""

    def concat_parts(predicate) -> Column:
        return F.array_join(F.filter(parts, predicate)["body_text"], "")

    def select_body(html: Column) -> Column:
        body = F.when(html != "", html).otherwise(concat_parts(is_plain_body))
        return F.struct(body.alias("body"), (html != "").alias("from_html"))

    return let(concat_parts(is_html), select_body)


def build_clean_body(parts: Column) -> Column:
    return clean_body(assemble_body(parts)["body"])


def extract_attachments(parts: Column) -> Column:
    """Extract a message's attachments as `(filename, payload)` structs, in order.

    Duplicate filenames keep the position of the first occurrence and the payload of the last.
    """

    def deduplicate_by_filename(files: Column) -> Column:
        def get_last_attachment(filename: Column) -> Column:
            last_file = F.element_at(
                F.filter(files, lambda file: file["filename"] == filename), -1
            )
            return F.struct(
                filename.alias("filename"), last_file["payload"].alias("payload")
            )

        return F.transform(F.array_distinct(files["filename"]), get_last_attachment)

    return let(F.filter(parts, is_attached_file), deduplicate_by_filename)


def consolidate_text(body: Column, files: Column) -> Column:
    """Append each attachment's `file_text` to the cleaned body, under a `filename` header."""

    def format_attachment(file: Column) -> Column:
        return F.concat(
            F.lit("\n\n\n--- BEGIN ATTACHMENT: "),
            file["filename"],
            F.lit(" ---\n"),
            file["file_text"],
        )

    return strip(
        F.concat(body, F.array_join(F.transform(files, format_attachment), ""))
    )
