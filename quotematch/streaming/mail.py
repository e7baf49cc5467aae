"""Streaming jobs for raw mail. None uses a watermark: IDs never expire and late mail is always accepted."""

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotematch.functions.values import utc_date
from quotematch.operators.bids import ALL_STRUCTURED, Router
from quotematch.operators.mail import filter_readable, with_message_id
from quotematch.operators.matching import Matcher
from quotematch.plans.intake import Mail, ingest_mail
from quotematch.plans.processing import process_mail
from quotematch.schemas import INTAKE_ALERTS, INTAKE_COUNTS, MESSAGE_LOG, Table
from quotematch.session import run_concurrently, materialize
from quotematch.sources.documents import DEFAULT_READER, DocumentReader
from quotematch.sources.files import MailFolder
from quotematch.sources.filesystem import HadoopPath
from quotematch.sources.mime import decode_mail
from quotematch.sources.store import Store
from quotematch.streaming.landing import (
    checkpoint_folder,
    for_each_batch,
    resumable,
    state_on_disk,
    stream_table,
)

DEDUPLICATED_MAIL_SCHEMA = "message_id string, mail_id bigint"

_LOGGED_IDS = Table("logged_ids", "message_id string")


def poll_mailbox(
    mail: DataFrame | MailFolder | str,
    store: Store,
    reader: DocumentReader = DEFAULT_READER,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest unread mail on each poll, recording IDs in the message log shared with batch jobs.

    `mail` is a `raw_mail` stream, or a folder in which every unprocessed file counts as unread.
    """

    def ingest_batch(batch: Mail, poll_no: int) -> None:
        ingest_mail(batch, store, reader, poll_no)

    unread = mail.where("unread") if isinstance(mail, DataFrame) else mail
    return for_each_batch(unread, store, "poll", every, ingest_batch)


def watch_mail_folder(
    folder: str,
    store: Store,
    reader: DocumentReader = DEFAULT_READER,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest every file that lands in a directory tree exactly once, regardless of name, age or size.

    The `files` table records which poll processed each file and its outcome: `ingested`, a `duplicate`
    of an earlier file, `seen` by another job, `unreadable`, or `rewritten` after its message was
    ingested. A file that cannot be opened is quarantined, then processed by the first poll that can
    open it. A poll that finds no changes writes nothing.
    """
    return poll_mailbox(MailFolder(folder, suffix=""), store, reader, every)


def stream_process_mail(
    mail: DataFrame | MailFolder | str,
    store: Store,
    matcher: Matcher | Callable[[], Matcher],
    router: Router = ALL_STRUCTURED,
    reader: DocumentReader = DEFAULT_READER,
    every: str | None = None,
) -> StreamingQuery:
    """Run `process_mail` on a stream or folder of mail, reusing one matcher across micro-batches.

    If the catalog changes while the query runs, pass a `following_matcher` instead.
    """

    def process_batch(batch: Mail, poll_no: int) -> None:
        current_matcher = matcher() if callable(matcher) else matcher
        process_mail(batch, store, current_matcher, router, reader, poll_no)

    return for_each_batch(mail, store, "process", every, process_batch)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deduplicated = (
            pa.table(batch).group_by("message_id").aggregate([("mail_id", "min")])
        )
        yield from deduplicated.rename_columns(batch.schema.names).to_batches()


def stream_dedup(
    mail: DataFrame, store: Store, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Append one DEDUPLICATED_MAIL_SCHEMA row per readable, unlogged message to a Parquet folder.

    Known IDs are kept in Spark's on-disk state store, so a micro-batch never reads the message log and
    its cost depends only on its input. Logged IDs seed that state through a second stream, once each.
    If the log has new entries at startup, this blocks until one micro-batch has loaded them.

    Streaming deduplication has no map-side combine, so each task deduplicates locally before the shuffle.
    """
    spark = mail.sparkSession
    seed_folder = f"{checkpoint_folder(store, 'dedup')}/{_LOGGED_IDS.name}"
    mail_with_ids = with_message_id(mail.select("mail_id", "content"))
    incoming_ids = (
        filter_readable(decode_mail(mail_with_ids, headers=False))
        .select("message_id", "mail_id")
        .mapInArrow(_deduplicate_within_batches, DEDUPLICATED_MAIL_SCHEMA)
    )

    def start_query(candidates: DataFrame, interval: str | None) -> StreamingQuery:
        ids = stream_table(spark, seed_folder, _LOGGED_IDS).unionByName(
            candidates, allowMissingColumns=True
        )
        deduplicated = ids.dropDuplicates(["message_id"]).where("mail_id IS NOT NULL")
        with state_on_disk(spark):
            return (
                resumable(deduplicated, store, "dedup", interval)
                .format("parquet")
                .start(str(output_path))
            )

    log_parts = store.parts(MESSAGE_LOG)
    seeded_parts_json = HadoopPath(spark, seed_folder).exists() and store.note(
        _LOGGED_IDS.name
    )
    if seeded_parts_json != json.dumps(log_parts):
        logged_ids = store.read_beyond(
            MESSAGE_LOG, json.loads(seeded_parts_json or "[]")
        ).select("message_id")
        logged_ids.write.mode("append").parquet(seed_folder)
        # A message could precede its log entry within a micro-batch, so anti-join the seeding batch.
        _await_first_source_rows(
            start_query(incoming_ids.join(logged_ids, "message_id", "left_anti"), None)
        )
        with store.run("seed") as run:
            run.notes[_LOGGED_IDS.name] = json.dumps(log_parts)
    return start_query(incoming_ids, every)


def _await_first_source_rows(query: StreamingQuery) -> None:
    """Wait for the query to terminate, stopping it once a batch has read rows from its first source."""
    while not query.awaitTermination(1):
        if any(progress.sources[0].numInputRows for progress in query.recentProgress):
            query.stop()


def stream_intake_errors(
    mail: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert `intake_counts` by mailbox and day, and append unreadable mail to `intake_alerts`.

    Mail is decoded once and both tables are committed together. Incrementing counts is not
    idempotent, so each batch ID is recorded in the store and a replayed batch is skipped.
    """
    key_columns = list(INTAKE_COUNTS.key)

    def update_counts_and_alerts(batch: DataFrame, batch_id: int) -> None:
        if batch_id == store.note("counted_batch"):
            return
        mail_with_size = batch.withColumn(
            "total_bytes", F.length("content").cast("bigint")
        )
        deliveries = materialize(
            decode_mail(mail_with_size, headers=False).drop("parts")
        )
        alerts = deliveries.where(F.col("error").isNotNull()).withColumnRenamed(
            "error", "reason"
        )
        increments = deliveries.select(
            "mailbox",
            utc_date("received_at").alias("received_day"),
            F.lit(1).alias("deliveries"),
            "total_bytes",
            F.col("error").isNotNull().cast("int").alias("unreadable"),
        )
        existing_counts = store.read(INTAKE_COUNTS).join(
            increments.select(key_columns).distinct(), key_columns, "left_semi"
        )
        sum_exprs = [
            F.sum(column).alias(column)
            for column in increments.drop(*key_columns).columns
        ]
        counts = (
            increments.unionByName(existing_counts).groupBy(key_columns).agg(*sum_exprs)
        )
        with store.run("count") as run:
            run.notes["counted_batch"] = batch_id
            run_concurrently(
                store.spark,
                lambda: run.upsert(INTAKE_COUNTS, counts),
                lambda: run.append(INTAKE_ALERTS, alerts),
            )

    return for_each_batch(mail, store, "intake", every, update_counts_and_alerts)
