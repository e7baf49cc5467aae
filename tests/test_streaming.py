"""Tests that each streaming job matches its batch equivalent despite restarts, failed batches and duplicate rows."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotematch import schemas
from quotematch.queries.catalog import get_loaded_products
from quotematch.streaming import catalog, mail, retries
from quotematch.streaming.landing import stream_table
from tests.brute_force.catalog import loadable_records
from tests.brute_force.jobs import intake_counts, message_rows
from tests.brute_force.mail import new_messages
from tests.builders import build_eml
from tests.support import assert_same_rows, group_rows, to_tuples


@pytest.fixture
def deliver(spark, tables, tmp_path, stopping_at):
    """Provide a function that lands a table in two batches and runs the streaming job after each.

    If ``failing_table`` is set, the second batch fails once at that table and is then retried.
    The second file's modification time is years older than the first's, as can happen with copied files.
    """

    def land_and_run(table, start_query, split_batches, failing_table=None):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_id, batch in enumerate(
            split_batches(pq.read_table(f"{tables.folder}/{table.name}.parquet"))
        ):
            pq.write_table(batch, landing_dir / f"{batch_id}.parquet")
            os.utime(
                landing_dir / f"{batch_id}.parquet", (10**9 // (batch_id + 1),) * 2
            )
            if batch_id and failing_table:
                with stopping_at(failing_table):
                    start_query(
                        stream_table(spark, landing_dir, table)
                    ).awaitTermination()
            start_query(stream_table(spark, landing_dir, table)).awaitTermination()

    return land_and_run


def among_copies(table: pa.Table) -> list[pa.Table]:
    """Sort by mail ID and split into two batches after the first copy of the most duplicated email."""
    table = table.sort_by("mail_id")
    contents = table["content"].to_pylist()
    split_index = contents.index(max(contents, key=contents.count)) + 1
    return [table[:split_index], table[split_index:]]


def alternately(table: pa.Table) -> list[pa.Table]:
    return [table[1::2], table[::2]]


def with_repeats(table: pa.Table) -> list[pa.Table]:
    return [table[1::2], pa.concat_tables([table[::2], table[1::6]])]


def await_next_poll(query) -> None:
    """Block until a poll that starts after this call has completed."""

    def count_completed_batches() -> int:
        return query.lastProgress.batchId + 1 if query.lastProgress else 0

    target_count = count_completed_batches() + 2
    while count_completed_batches() < target_count:
        assert query.isActive, query.exception()
        time.sleep(0.1)


def test_poll_mailbox(deliver, data, tables):
    store = data.store_with_log()
    deliver(
        schemas.RAW_MAIL,
        lambda stream_df: mail.poll_mailbox(stream_df, store),
        among_copies,
        schemas.MESSAGE_LOG,
    )
    unread = [m for m in tables.mails if m.row["unread"]]
    expected = message_rows(new_messages(unread, tables["message_log"]))
    assert_same_rows(store.read(schemas.MESSAGES).drop("hashed"), expected)


def test_poll_mailbox_reads_eml_directory(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "later").mkdir(parents=True)
    (inbox / "1.eml").write_bytes(build_eml("<a@x.example>", "first"))
    query = mail.poll_mailbox(str(inbox), store, every="1 second")
    try:
        await_next_poll(query)
        for name, message_id in (("2", "<a@x.example>"), ("new mail", "<b@x.example>")):
            (tmp_path / name).write_bytes(build_eml(message_id, "second"))
            (tmp_path / name).rename(inbox / "later" / f"{name}.eml")
        await_next_poll(query)
    finally:
        query.stop()
    messages_df = store.read(schemas.MESSAGES).select("message_id", "clean_text")
    assert_same_rows(
        messages_df, [("<a@x.example>", "first"), ("<b@x.example>", "second")]
    )


def test_stream_dedup(spark, deliver, data, tables, tmp_path):
    store = data.store_with_log()
    output_dir = str(tmp_path / "output")
    queries = []

    def start_query(stream_df):
        queries.append(mail.stream_dedup(stream_df, store, output_dir))
        return queries[-1]

    deliver(schemas.RAW_MAIL, start_query, with_repeats)
    output_rows = to_tuples(spark.read.parquet(output_dir))
    (state,) = queries[-1].lastProgress.stateOperators
    assert state.numRowsTotal == len(output_rows) + len(tables["message_log"])
    assert "rocksdbSstFileSize" in state.customMetrics
    assert sorted(message_id for message_id, _ in output_rows) == sorted(
        m.message_id for m in tables.new_messages
    )
    assert set(output_rows) <= {
        (m.message_id, m.mail_id) for m in tables.mails if m.parts is not None
    }


def test_stream_intake_errors(deliver, store, tables, tmp_path, spark):
    def start_query(stream_df):
        return mail.stream_intake_errors(stream_df, store)

    deliver(schemas.RAW_MAIL, start_query, alternately, schemas.INTAKE_ALERTS)
    # Delete the last batch's commit file so Spark replays it, even though the store has already committed it.
    for commit_file in (tmp_path / "store/_checkpoints/intake/commits").glob("*1*"):
        commit_file.unlink()
    start_query(
        stream_table(spark, tmp_path / "landing", schemas.RAW_MAIL)
    ).awaitTermination()

    assert_same_rows(store.read(schemas.INTAKE_COUNTS), intake_counts(tables.mails))
    unreadable_ids = [(m.mail_id,) for m in tables.mails if m.parts is None]
    assert_same_rows(
        store.read(schemas.INTAKE_ALERTS).select("mail_id"), unreadable_ids
    )


def test_stream_load_catalog(deliver, data, tables):
    store = data.store_with_catalog()
    deliver(
        schemas.CATALOG_FILES,
        lambda stream_df: catalog.stream_load_catalog(stream_df, store, data.encoder),
        with_repeats,
        schemas.REJECTS,
    )
    valid_records = loadable_records(tables["catalog_files"], tables["suppliers"])
    expected = [
        (*record, tables.vocabulary.norm(record[2])) for record in valid_records
    ]
    assert_same_rows(get_loaded_products(store).drop("id"), expected)
    first_id = max(product["id"] for product in tables["supplier_products"]) + 1
    assert_same_rows(
        get_loaded_products(store).select("id"),
        zip(range(first_id, first_id + len(valid_records))),
    )


def test_stream_match_items(deliver, data, store, tables, at_any_size):
    matcher = data.matcher()
    deliver(
        schemas.REQUEST_ITEMS,
        lambda stream_df: catalog.stream_match_items(stream_df, store, matcher),
        with_repeats,
        schemas.ITEM_MATCHES,
    )
    assert_same_rows(store.read(schemas.ITEM_MATCHES), tables.sql("match_suppliers"))


def test_stream_refresh_matches(deliver, data, tables, at_any_size):
    store = data.new_store({schemas.SUPPLIERS: data.suppliers})
    deliver(
        schemas.SUPPLIER_PRODUCTS,
        lambda stream_df: catalog.stream_refresh_matches(
            stream_df, data.items, store, data.encoder
        ),
        with_repeats,
    )
    matches_df = store.read(schemas.CURRENT_MATCHES).drop("hybrid_score")
    assert_same_rows(
        matches_df, tables.sql("match_suppliers").select(matches_df.columns)
    )


def test_stream_model_retries(deliver, store, tables):
    deliver(
        schemas.MODEL_REPLIES,
        lambda stream_df: retries.stream_model_retries(stream_df, store),
        with_repeats,
        schemas.RETRY_STATUS,
    )
    answers, expected = tables.recordings.answers, []
    for key, calls in group_rows(
        sorted(c for c in answers if c[1] in (1, 2)), lambda c: c[0]
    ).items():
        valid_replies = [
            (c[1], answers[c][1], len(answers[c][2]))
            for c in calls
            if answers[c][0] == "valid"
        ]
        outcome = (
            "accepted" if valid_replies else "failed" if len(calls) == 2 else "pending"
        )
        expected.append(
            (key, len(calls), outcome, *(valid_replies or [(None,) * 3])[0])
        )
    assert {row[2] for row in expected} == {"accepted", "failed", "pending"}
    assert_same_rows(store.read(schemas.RETRY_STATUS), expected)
