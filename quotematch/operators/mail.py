"""Parse raw mail, one row per delivery, into deduplicated, cleaned messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions import mail as rules
from quotematch.operators.frames import existing_columns
from quotematch.operators.rejects import as_rejects
from quotematch.operators.skew import salted_join, top_per_group
from quotematch.sources.documents import DEFAULT_READER, DocumentReader
from quotematch.sources.files import get_provenance_columns
from quotematch.sources.mime import decode_mail


def with_message_id(mail: DataFrame) -> DataFrame:
    return mail.withColumn("message_id", rules.message_id(F.col("content")))


def _with_identity(mail: DataFrame) -> DataFrame:
    content = F.col("content")
    identity_cols = {
        "message_id": F.coalesce("declared", rules.content_hash(content)),
        "hashed": F.col("declared").isNull(),
    }
    with_header_id = mail.withColumn("declared", rules.extract_message_id(content))
    return with_header_id.withColumns(identity_cols).drop("declared")


def get_message_identity(mail: DataFrame) -> DataFrame:
    """Return each mail's `message_id`, flagged `hashed` if a content hash replaces a missing header."""
    return _with_identity(mail).select("mail_id", "message_id", "hashed")


def extract_message_headers(mail: DataFrame) -> DataFrame:
    """Extract each mail's subject, sender, recipient and date. Bodies never leave the JVM."""
    headers = F.substring_index(
        rules.normalize_line_endings(F.col("content")), "\n\n", 1
    )
    return decode_mail(
        mail.select("mail_id", headers.cast("binary").alias("content")), parts=False
    )


def explode_mail(decoded: DataFrame) -> DataFrame:
    """Return one row per leaf MIME part, with a 1-based `part_seq`. Unreadable mail yields no rows."""
    leaf_parts = decoded.select("mail_id", F.posexplode("parts").alias("index", "part"))
    return leaf_parts.select(
        "mail_id",
        (F.col("index") + 1).alias("part_seq"),
        rules.is_attachment(F.col("part")).alias("is_attachment"),
        "part.*",
    )


def filter_readable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def get_unreadable_mail_rejects(decoded: DataFrame) -> DataFrame:
    return as_rejects(decoded, "mail", "mail_id", F.col("error"))


def deduplicate_mail(mail: DataFrame, message_log: DataFrame) -> DataFrame:
    """Keep the first mail, by provenance columns and `mail_id`, for each `message_id` not in the log.

    Duplicates are pruned before the shuffle, and the anti-join with the log reuses its partitioning.
    """
    order_cols = [*get_provenance_columns(mail), "mail_id"]
    deduplicated = top_per_group(mail, ["message_id"], order_cols, 1, "_copy").drop(
        "_copy"
    )
    return deduplicated.join(
        message_log.select("message_id"), "message_id", "left_anti"
    )


def parse_new_mail(
    mail: DataFrame, message_log: DataFrame, reader: DocumentReader = DEFAULT_READER
) -> DataFrame:
    """Return new messages with `clean_text` and `attachments`, and unreadable mail with its `error`.

    Each mail is parsed once and shuffled once. Documents are decoded only for new messages, and
    each message stays in a single row, so no aggregation is needed to reassemble it.
    """
    read_error_cols = existing_columns(mail, "read_error")
    projected = mail.select(
        "mail_id",
        *get_provenance_columns(mail),
        "source_type",
        "content",
        *read_error_cols
    )
    decoded = decode_mail(_with_identity(projected)).withColumn(
        "error", F.coalesce(*read_error_cols, "error")
    )

    # Real ids never contain a newline, so this surrogate keeps unreadable mail from displacing a valid copy.
    surrogate_id = F.concat(F.lit("\n"), F.col("mail_id"))
    dedup_key = F.when(F.col("error").isNull(), F.col("message_id")).otherwise(
        surrogate_id
    )
    deduplicated = deduplicate_mail(
        decoded.withColumn("message_id", dedup_key), message_log
    )

    with_files = deduplicated.withColumn(
        "files", rules.extract_attachments(F.col("parts"))
    )
    attachments = F.zip_with(
        "files",
        "documents",
        lambda file, document: F.struct(
            file["filename"].alias("filename"),
            file["payload"].alias("payload"),
            document["file_text"].alias("file_text"),
            document["error"].alias("error"),
        ),
    )
    messages = with_files.withColumn(
        "documents", reader.read(F.col("files"))
    ).withColumn("attachments", attachments)
    clean_text = rules.consolidate_text(
        rules.build_clean_body(F.col("parts")), F.col("attachments")
    )
    return messages.withColumns(
        {"clean_text": clean_text, "attachment_count": F.array_size("attachments")}
    ).drop("parts", "files", "documents")


def get_mail_outcomes(
    mail: DataFrame, ingested: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return each mail file's `message_id` and `outcome`, with a `reason` unless it was ingested.

    `ingested` maps each `message_id` to its source `path`. A file is `unreadable` if it was rejected,
    `seen` if its message is not in `ingested`, and `duplicate` if it was ingested from another path.
    """
    errors = rejects.where("stage = 'mail'").selectExpr(
        "try_cast(source_key AS bigint) AS mail_id", "reason AS error"
    )
    outcome = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("kept_path").isNull(), "seen")
        .when(F.col("kept_path") != F.col("path"), "duplicate")
        .otherwise("ingested")
    )
    reason = (
        F.when(F.col("outcome") == "seen", "the message is in the log already")
        .when(
            F.col("outcome") == "duplicate",
            F.concat(F.lit("the same message as "), "kept_path"),
        )
        .otherwise(F.col("error"))
    )
    files = (
        with_message_id(mail)
        .select("mail_id", "path", "message_id")
        .join(errors, "mail_id", "left")
    )
    return (
        salted_join(
            files,
            ingested.withColumnRenamed("path", "kept_path"),
            ["message_id"],
            "left",
        )
        .withColumn("outcome", outcome)
        .select("mail_id", "message_id", "outcome", reason.alias("reason"))
    )


def explode_attachments(messages: DataFrame) -> DataFrame:
    """Explode `attachments` into one row per attachment, with a 1-based `att_seq`."""
    message_cols = ["message_id", *get_provenance_columns(messages)]
    exploded = messages.select(
        *message_cols, F.posexplode("attachments").alias("index", "file")
    )
    return exploded.select(
        *message_cols, (F.col("index") + 1).alias("att_seq"), "file.*"
    )


def get_attachment_rejects(attachments: DataFrame) -> DataFrame:
    return as_rejects(
        attachments, "attachment", "message_id", F.col("error"), "att_seq"
    )
