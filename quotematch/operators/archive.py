"""Operators for archived mail that is already split into MIME parts, one row per part.

Parts may be duplicated and spread across partitions. Every operator deduplicates before its shuffle,
and file payloads are grouped by message and file name, never by message alone. At most one
message's text is aggregated into a row, and the result has to hold that text anyway.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotematch.functions import mail as rules
from quotematch.functions import markup
from quotematch.functions.bids import is_item_file
from quotematch.functions.text import null_to_empty
from quotematch.session import materialize
from quotematch.sources.documents import DEFAULT_READER, DocumentReader, is_document

# Number of consecutive parts of a message whose attachments are numbered by a single task.
_PARTS_PER_BUCKET = 100_000


def _part_struct() -> Column:
    return F.struct("content_type", "disposition", "filename", "payload")


def _sortable_body_part() -> Column:
    """Return a body part as a struct that sorts by `part_seq`, or null for any other part."""
    is_body = rules.is_html(_part_struct()) | rules.is_plain_body(_part_struct())
    return F.when(
        is_body, F.struct("part_seq", "content_type", "disposition", "body_text")
    )


def _collect_body_parts(parts: DataFrame) -> DataFrame:
    sorted_parts = F.sort_array(F.collect_set(_sortable_body_part()))
    return parts.groupBy("message_id").agg(sorted_parts.alias("parts"))


def assemble_body(parts: DataFrame) -> DataFrame:
    """Return each message's `body` and `from_html` flag."""
    bodies = _collect_body_parts(parts).withColumn(
        "assembled", rules.assemble_body(F.col("parts"))
    )
    return bodies.select("message_id", "assembled.*")


def clean_body(parts: DataFrame) -> DataFrame:
    """Return each message's `cleaned_body`."""
    cleaned_body = rules.build_clean_body(F.col("parts"))
    return _collect_body_parts(parts).select(
        "message_id", cleaned_body.alias("cleaned_body")
    )


def html_to_text(parts: DataFrame) -> DataFrame:
    """Convert each HTML part to `plain_text`."""
    html_parts = parts.where(rules.is_html(_part_struct())).select(
        "message_id", "part_seq", "body_text"
    )
    plain_text = markup.html_to_text(null_to_empty("body_text"))
    return html_parts.distinct().select(
        "message_id", "part_seq", plain_text.alias("plain_text")
    )


def _get_latest_per_filename(parts: DataFrame, *value_cols: Column) -> DataFrame:
    """Deduplicate attachments by message and file name.

    Keep the first part's `part_seq` as `position`, and take `value_cols` from the last part.
    """
    return (
        parts.where(rules.is_attached_file(_part_struct()))
        .groupBy("message_id", "filename")
        .agg(
            F.min("part_seq").alias("position"),
            F.max_by(F.struct(*value_cols), "part_seq").alias("latest"),
        )
        .select("message_id", "filename", "position", "latest.*")
    )


def _assign_attachment_seq(files: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace `position` with `att_seq`, splitting very long messages into buckets to avoid skew.

    Column statistics on `part_seq` show whether any such message exists. Only then is `files`
    materialized, to compute each bucket's offset.
    """
    if not parts.where(F.col("part_seq") >= _PARTS_PER_BUCKET).count():
        att_seq = F.row_number().over(
            Window.partitionBy("message_id").orderBy("position")
        )
        return files.withColumn("att_seq", att_seq).drop("position")
    files = materialize(files)
    bucket = F.greatest(F.floor(F.col("position") / _PARTS_PER_BUCKET), F.lit(0)).alias(
        "stretch"
    )
    cumulative_window = Window.partitionBy("message_id").orderBy("stretch")
    offsets = (
        files.groupBy("message_id", bucket)
        .count()
        .withColumn("offset", F.sum("count").over(cumulative_window) - F.col("count"))
    )
    seq_in_bucket = F.row_number().over(
        Window.partitionBy("message_id", "stretch").orderBy("position")
    )
    att_seq = (
        (F.col("within") + F.coalesce("offset", F.lit(0))).cast("int").alias("att_seq")
    )
    return (
        files.select("*", bucket)
        .withColumn("within", seq_in_bucket)
        .join(offsets, ["message_id", "stretch"], "left")
        .select(*files.drop("position").columns, att_seq)
    )


def _read_document(reader: DocumentReader) -> Column:
    return reader.read(F.array(F.struct("filename", "payload")))[0]


def collect_attachments(parts: DataFrame) -> DataFrame:
    """Return each attachment's sequence number, size and MD5. Payloads are not shuffled."""
    files = _get_latest_per_filename(
        parts,
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.md5("payload").alias("payload_md5"),
    )
    return _assign_attachment_seq(files, parts).select(
        "message_id", "att_seq", "filename", "payload_bytes", "payload_md5"
    )


def extract_attachment_text(
    parts: DataFrame, suffix: str = "", reader: DocumentReader = DEFAULT_READER
) -> DataFrame:
    """Return `file_text`, `extent` and `error` for each attachment whose name ends in `suffix`."""
    has_suffix = F.col("filename").endswith(suffix)
    payload = F.when(has_suffix & is_document(F.col("filename")), F.col("payload"))
    files = _get_latest_per_filename(parts, payload.alias("payload"))
    documents = files.withColumn("document", _read_document(reader)).drop("payload")
    matching_documents = _assign_attachment_seq(documents, parts).where(has_suffix)
    return matching_documents.select("message_id", "att_seq", "filename", "document.*")


def select_item_file(parts: DataFrame) -> DataFrame:
    """Return the first item file and its `file_text` for each message that has one."""
    file_text = F.when(is_item_file(_part_struct()), F.col("payload").cast("string"))
    files = _assign_attachment_seq(
        _get_latest_per_filename(parts, file_text.alias("file_text")), parts
    )
    return (
        files.where(F.col("file_text").isNotNull())
        .groupBy("message_id")
        .agg(F.min(F.struct("att_seq", "filename", "file_text")).alias("first"))
        .select("message_id", "first.*")
    )


def consolidate_text(
    parts: DataFrame, reader: DocumentReader = DEFAULT_READER
) -> DataFrame:
    """Return each message's `attachment_count`, `clean_text` and `item_file` text (null if none)."""
    needs_payload = is_document(F.col("filename")) | is_item_file(_part_struct())
    files = _get_latest_per_filename(
        parts, F.when(needs_payload, F.col("payload")).alias("payload")
    )
    item_file = F.when(
        is_item_file(F.struct("filename", "payload")),
        F.struct("position", F.col("payload").cast("string").alias("text")),
    )
    file_struct = F.struct(
        "position", "filename", _read_document(reader)["file_text"].alias("file_text")
    )
    contents = files.select(
        "message_id", file_struct.alias("file"), item_file.alias("item_file")
    )
    contents = contents.unionByName(
        parts.select("message_id", _sortable_body_part().alias("body_part")),
        allowMissingColumns=True,
    )
    messages = contents.groupBy("message_id").agg(
        F.sort_array(F.collect_set("body_part")).alias("parts"),
        F.sort_array(F.collect_list("file")).alias("files"),
        F.min("item_file")["text"].alias("item_file"),
    )
    clean_text = rules.consolidate_text(
        rules.build_clean_body(F.col("parts")), F.col("files")
    )
    return messages.select(
        "message_id",
        F.size("files").alias("attachment_count"),
        clean_text.alias("clean_text"),
        "item_file",
    )
