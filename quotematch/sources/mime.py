"""Parse raw email into headers and MIME parts, and encode plain-text drafts, with the `email` package."""

from collections.abc import Iterator, Mapping
from contextlib import suppress
from email import policy
from email.charset import Charset
from email.message import EmailMessage, Message
from email.parser import BytesParser
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotematch.functions.batches import iter_row_chunks, map_values

_HEADERS = {
    "subject": "subject",
    "email_from": "from",
    "email_to": "to",
    "date_header": "date",
}
_PART_COLUMNS = (
    "parts array<struct<content_type:string,disposition:string,filename:string,"
    "body_text:string,payload:binary>>, error string"
)

# Maximum bytes per email line, and maximum characters per encoded word.
_MAX_LINE_BYTES = 998
_ENCODED_WORD_LENGTH = 60


def _sanitize_surrogates(text: str | None) -> str | None:
    """Replace the lone surrogates that a charset such as UTF-7 can produce."""
    return text and text.encode("utf-8", "replace").decode("utf-8")


def _decode_header_value(value: str) -> str:
    """Unfold a header value and decode RFC 2047 encoded words, leaving other text unchanged."""
    value = value.replace("\n", "").lstrip(" \t")
    if "=?" in value or not value.isascii():
        with suppress(UnicodeError):
            return _sanitize_surrogates(
                str(policy.default.header_factory("comments", value))
            )
    return _sanitize_surrogates(value)


def _get_header(message: Message, name: str) -> str | None:
    return next(
        (value for key, value in message.raw_items() if key.lower() == name), None
    )


def _get_filename(part: Message) -> str | None:
    header_text = (
        f"{_get_header(part, 'content-disposition')}{_get_header(part, 'content-type')}"
    )
    if header_text.isascii() and "=?" not in header_text and "\n" not in header_text:
        return part.get_filename()
    # Only the slower `policy.default` parser unfolds filenames and decodes their encoded words.
    headers = Message(policy.default)
    for key, value in part.raw_items():
        headers.set_raw(key, value)
    return headers.get_filename()


def _leaf(part: Message) -> dict:
    content_type = part.get_content_type()
    disposition = _decode_header_value(_get_header(part, "content-disposition") or "")
    filename = _sanitize_surrogates(_get_filename(part))
    metadata = {
        "content_type": content_type,
        "disposition": disposition,
        "filename": filename,
    }
    content = part.get_payload(decode=True) or b""
    is_plain_body = content_type == "text/plain" and "attachment" not in disposition
    if not is_plain_body and content_type != "text/html":
        return metadata | {"payload": content}
    charset = part.get_content_charset("ascii")
    "".encode(
        charset
    )  # Validate the charset, since decoding an empty part would not detect an unknown one.
    return metadata | {
        "body_text": _sanitize_surrogates(content.decode(charset, "replace"))
    }


def _decode_message(
    content: bytes, headers: Mapping[str, str], default: str | None, parts: bool
) -> dict:
    record = dict.fromkeys(headers, default)
    try:
        content = content.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
        message = BytesParser().parsebytes(content, headersonly=not parts)
        for column, name in headers.items():
            if (value := _get_header(message, name.lower())) is not None:
                record[column] = _decode_header_value(value)
        if parts:
            record["parts"] = [
                _leaf(part) for part in message.walk() if not part.is_multipart()
            ]
    except (
        Exception
    ) as error:  # Email is untrusted input; one bad message must not fail the job.
        record["error"] = ascii(error)
    return record


def decode_mail(
    mail_df: DataFrame,
    *,
    headers: bool | Mapping[str, str] = True,
    default: str | None = "",
    parts: bool = True,
) -> DataFrame:
    """Replace the `content` column with its parsed fields; all other columns pass through.

    `headers=True` adds subject, email_from, email_to and date_header; pass a mapping of column
    names to header names to choose others. Missing headers are filled with `default`.
    `parts` adds the leaves of the MIME tree in depth-first order, and `error`, which is null
    unless the message fails to parse (usually because a body has an unknown charset).
    """
    headers = _HEADERS if headers is True else headers or {}
    column_ddls = [f"{column} string" for column in headers] + [_PART_COLUMNS] * parts
    decoded_schema = StructType.fromDDL(", ".join(column_ddls))
    schema = StructType([*mail_df.drop("content").schema, *decoded_schema])
    decoded_arrow_schema = to_arrow_schema(decoded_schema)
    column_names = schema.names

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk for input_batch in batches for chunk in iter_row_chunks(input_batch)
        ):
            records = [
                _decode_message(raw.as_py(), headers, default, parts)
                for raw in batch["content"]
            ]
            decoded = pa.RecordBatch.from_pylist(records, decoded_arrow_schema)
            yield pa.record_batch(
                batch.drop_columns("content").columns + decoded.columns, column_names
            )

    return mail_df.mapInArrow(decode_partition, schema)


def _encode_header(name: str, value: str) -> bytes:
    """Encode a header so that its value round-trips exactly and line breaks cannot inject headers.

    Addresses and ids must not be encoded words, so they use raw UTF-8 (RFC 6532) where possible.
    """
    line = f"{name}: {value}".encode()
    is_plain = (
        value.isprintable() and "=?" not in value and len(line) <= _MAX_LINE_BYTES
    )
    if not is_plain or (name == "Subject" and not value.isascii()):
        encoded_words = Charset("utf-8").header_encode_lines(
            value, repeat(_ENCODED_WORD_LENGTH)
        )
        line = f"{name}: ".encode() + "\r\n ".join(encoded_words).encode()
    return line + b"\r\n"


def _encode_draft(headers: Mapping[str, str | None], body: str) -> bytes:
    message = EmailMessage(policy.SMTP)
    message["X-Unsent"] = (
        "1"  # Tells email clients to open the file as an editable draft.
    )
    message.set_content(body, cte="quoted-printable")
    header_lines = [
        _encode_header(name, value)
        for name, value in headers.items()
        if value is not None
    ]
    return b"".join(header_lines) + message.as_bytes()


def encode_drafts(drafts_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Add a `content` column with a plain-text email built from each row's `body` and non-null `headers`."""
    header_names = list(headers.values())

    def encode_row(fields: list[str | None]) -> bytes:
        return _encode_draft(
            dict(zip(header_names, fields[1:], strict=True)), fields[0]
        )

    @F.arrow_udf("binary")
    def encode(fields: pa.Array) -> pa.Array:
        return map_values(fields, encode_row, pa.binary())

    return drafts_df.withColumn(
        "content", encode(F.array(*map(F.make_valid_utf8, ["body", *headers])))
    )
