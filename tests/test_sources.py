"""Tests for file I/O, document decoders, scratch space and the table store."""

import base64
import random
import zlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotematch.operators.archive import extract_attachment_text
from quotematch.operators.mail import parse_new_mail
from quotematch.schemas import MESSAGE_LOG, Table
from quotematch.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from quotematch.sources.documents import DocumentReader
from quotematch.sources.files import read_mail, write_files
from quotematch.sources.store import Store
from quotematch.sources.workbook import first_sheet
from tests.builders import build_pdf, build_workbook
from tests.support import assert_same_rows

NOTES = Table("notes", "id int, note string", ("id",))


def test_files_round_trip_through_nested_directories(spark, tmp_path):
    emails = {
        "1.eml": b"a\r\n\xff",
        "x y/ü+%41/2.eml": b"",
        "x y/3.eml": b"b",
        "k=v/4.eml": b"b",
    }
    emails |= {"x y/ü+%41/5.eml": b"c"}
    files_df = spark.createDataFrame(
        [*emails.items(), ("6.txt", b"no")], "path string, content binary"
    )
    mail_dir = str(tmp_path / "the mail")
    write_files(files_df, mail_dir)
    assert_same_rows(
        read_mail(spark, mail_dir + "/").select("path", "content"), emails.items()
    )
    assert_same_rows(read_mail(spark, f"{mail_dir}/1.eml").select("path"), [("1.eml",)])
    with pytest.raises(FileExistsError):
        write_files(files_df, mail_dir)


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame([("../a.eml", b"")], "path string, content binary")
    with pytest.raises(Exception, match="outside the target folder"):
        write_files(files_df, str(tmp_path / "mail"))


LINES_STRATEGY = st.lists(
    st.sampled_from([*"a()\\é€ ", "ET", "T*", "endobj", "endstream", "1 0 obj"]),
    min_size=1,
)


CELLS_STRATEGY = (
    st.none() | st.integers(0, 999) | st.text("a <&é𝐀", min_size=1, max_size=4)
)


@given(
    st.lists(st.lists(CELLS_STRATEGY, min_size=2, max_size=2), max_size=4),
    st.booleans(),
)
def test_workbook_round_trip_preserves_cell_positions(rows, inline):
    rows = [[None, "header"], *rows]
    text_rows = [[None if cell is None else str(cell) for cell in row] for row in rows]
    assert first_sheet(build_workbook(rows, inline)) == [
        row for row in text_rows if any(row)
    ]


def test_corrupt_mail_does_not_fail_the_job(spark, store, tables):
    # Fuzz the parser with deliberately corrupted copies of synthetic emails.
    rng = random.Random(4)
    fuzz_tokens = (
        b"\xff",
        b"\0",
        b"\n",
        b'"',
        b";",
        b"=?utf-7?q?+2AA-?=",
        b"; name*=utf-7''+2AA-",
        b"=?x?b?",
    )
    rows = []
    for mail_id, mail in enumerate(rng.choices(tables["raw_mail"], k=2_000)):
        content = bytearray(mail["content"] + b" ")
        for offset in rng.choices(range(len(content)), k=8):
            content[offset : offset + rng.randrange(3)] = rng.choice(fuzz_tokens)
        rows.append((mail_id, None, b"Message-ID: <%d>\n" % mail_id + bytes(content)))
    mail_df = spark.createDataFrame(
        rows, "mail_id bigint, source_type string, content binary"
    )
    parsed_rows = parse_new_mail(mail_df, store.read(MESSAGE_LOG)).toArrow().to_pylist()
    assert len(parsed_rows) == len(rows)
    assert all(row["error"] or row["clean_text"] is not None for row in parsed_rows)


def test_document_reader_accepts_custom_pdf_parser(data):
    texts_df = extract_attachment_text(
        data.parts, ".pdf", DocumentReader(pdf_pages=lambda _: ["a", "", "b "])
    )
    assert_same_rows(texts_df.select("file_text", "extent").distinct(), [("a\nb", 3)])


def test_temporary_scratch_removes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    persistent_paths = get_input_paths(materialize(spark.range(3)))
    with temporary_scratch(spark):
        (temp_paths,) = run_concurrently(
            spark, lambda: get_input_paths(materialize(spark.range(3)))
        )
        assert temp_paths and all(map(Path.exists, temp_paths))
    assert all(map(Path.exists, persistent_paths)) and not any(
        map(Path.exists, temp_paths)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "table").startswith(
        "hdfs:///shared/table-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "table")


def test_create_table_is_idempotent_and_writes_schema(spark, store):
    store.create(NOTES)
    store.create(NOTES)
    assert len(store.writes(NOTES)) == 1
    written_df = spark.read.parquet(f"{store.root}/notes").drop("run")
    assert (
        written_df.dtypes == [("id", "int"), ("note", "string")]
        and written_df.isEmpty()
    )


def test_store_appends_upserts_and_compacts(spark, tmp_path):
    def make_notes_df(*rows):
        return spark.createDataFrame(rows, NOTES.ddl)

    store = Store(
        spark,
        tmp_path,
        {NOTES: make_notes_df((1, "opening"), (2, "opening"), (None, "opening"))},
    )
    with store.run("first") as run:
        run.append(NOTES, make_notes_df((3, "appended")))
    snapshot_df = store.read(NOTES)
    with store.run("second") as run:
        run.upsert(NOTES, make_notes_df((1, "a"), (1, "b"), (3, "a"), (None, "a")))
    with store.run("third") as run:
        run.upsert(NOTES, make_notes_df((3, "b"), (4, "b")))

    expected = [(None, "a"), (1, "a"), (1, "b"), (2, "opening"), (3, "b"), (4, "b")]
    assert_same_rows(store.read(NOTES), expected)
    store.compact(NOTES)
    assert_same_rows(store.read(NOTES), expected)
    assert_same_rows(Store(spark, tmp_path).read(NOTES), expected)
    assert snapshot_df.count() == 4


def test_run_writes_are_invisible_until_committed(spark, store):
    with pytest.raises(InterruptedError), store.run("stopped") as run:
        assert run.append(NOTES, spark.range(2)).count() == 2
        assert store.read(NOTES).isEmpty()
        run.notes["lost"] = 1
        raise InterruptedError
    with store.run("batch-1.2") as run:
        run.append(NOTES, spark.range(1))
        run.notes["kept"] = 2
    assert_same_rows(store.read(NOTES), [(0, None)])
    assert (store.note("lost"), store.note("kept"), len(store.writes(NOTES))) == (
        None,
        2,
        1,
    )


def test_concurrent_runs_both_commit(spark, store):
    with store.run("first") as first_run, Store(spark, store.root).run(
        "second"
    ) as second_run:
        first_run.append(NOTES, spark.range(1))
        second_run.append(NOTES, spark.range(1, 2))
    assert_same_rows(store.read(NOTES).select("id"), [(0,), (1,)])


def test_merge_recent_writes_compacts_many_small_runs(spark, store):
    upsert_table = Table("latest", NOTES.ddl, NOTES.key)
    for batch_id in range(50):
        batch_df = spark.sql(f"SELECT {batch_id % 3} AS id, '{batch_id}' AS note")
        with store.run("batch") as run:
            run.append(NOTES, batch_df)
            if batch_id < 10:
                run.upsert(upsert_table, batch_df)
        store.merge_recent_writes()
        assert len(store.writes(NOTES)) <= 12
    reopened_store = Store(spark, store.root)
    assert_same_rows(
        reopened_store.read(NOTES),
        [(batch_id % 3, str(batch_id)) for batch_id in range(50)],
    )
    assert_same_rows(reopened_store.read(upsert_table), [(0, "9"), (1, "7"), (2, "8")])
    assert len(reopened_store.writes(upsert_table)) == 3
