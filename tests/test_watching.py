"""Tests for ingesting synthetic mail and price lists from watched directories across failures and restarts."""

import os

import pytest

from quotematch import schemas
from quotematch.sources.store import Store
from quotematch.streaming.catalog import stream_load_catalog
from quotematch.streaming.mail import watch_mail_folder
from tests.brute_force.jobs import watched_files
from tests.builders import build_eml
from tests.support import assert_same_rows

FILES_BY_POLL = [
    {
        "_urgent.eml": build_eml("<a>"),
        "Re: quote.eml": build_eml("<a>", "the same id"),
        "_inbox/a.eml": build_eml("<logged>"),
        ".b.eml": build_eml("<b>").replace(b"utf-8", b"x-unheard-of"),
    },
    {},
    {
        "0 late.eml": build_eml("<a>"),
        "[ext] a%20b/b.eml": build_eml("<b>"),
        "cur/1700000000.M1P2.host:2,S": build_eml("<c>", files=[("list.txt", b"x")]),
        "again.eml": build_eml("<logged>"),
        "empty.eml": b"",
    },
]


def write_landing_files(landing_dir, files, modified=0):
    for path, content in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)
        os.utime(landing_dir / path, (modified, modified))


def test_each_file_is_processed_exactly_once_when_first_discovered(
    spark, tmp_path, stopping_at
):
    def poll():
        reopened_store = Store(spark, tmp_path / "store", {schemas.MESSAGE_LOG: log_df})
        watch_mail_folder(str(tmp_path / "inbox"), reopened_store).awaitTermination()
        return reopened_store

    log_df = spark.sql("SELECT '<logged>' AS message_id")
    write_landing_files(tmp_path / "inbox", FILES_BY_POLL[0], modified=2_000_000_000)
    initial_writes = poll().writes(schemas.FILES)
    write_landing_files(tmp_path / "inbox", FILES_BY_POLL[0], modified=7)
    assert poll().writes(schemas.FILES) == initial_writes
    write_landing_files(tmp_path / "inbox", FILES_BY_POLL[2], modified=0)
    with stopping_at(schemas.MESSAGE_LOG):
        poll()
    store = poll()

    columns = "path", "poll_no", "byte_count", "content_md5", "message_id", "outcome"
    expected = list(watched_files(FILES_BY_POLL, log_df.collect()))
    assert_same_rows(store.read(schemas.FILES).select(*columns), expected)
    assert {row[-1] for row in expected} == {
        "ingested",
        "duplicate",
        "seen",
        "unreadable",
    }
    ingested_ids = [(row[-2],) for row in expected if row[-1] == "ingested"]
    assert_same_rows(store.read(schemas.MESSAGES).select("message_id"), ingested_ids)
    assert_same_rows(
        store.read(schemas.MESSAGE_LOG).select("message_id"),
        [*ingested_ids, ("<logged>",)],
    )
    assert_same_rows(store.read(schemas.ATTACHMENTS).select("message_id"), [("<c>",)])
    assert_same_rows(store.read(schemas.REJECTS).select("path"), [(".b.eml",)])


def test_inaccessible_file_is_quarantined_until_readable(store, tmp_path):
    def poll():
        watch_mail_folder(str(tmp_path / "inbox"), store).awaitTermination()
        return store.read(schemas.FILES).select("path", "poll_no", "outcome")

    write_landing_files(tmp_path / "inbox", {"good.eml": build_eml("<good>")})
    (tmp_path / "inbox/linked.eml").symlink_to(tmp_path / "target")
    for _ in range(2):
        assert_same_rows(
            poll(), [("good.eml", 0, "ingested"), ("linked.eml", 0, "unreadable")]
        )
    write_landing_files(tmp_path, {"target": build_eml("<late>")})
    assert_same_rows(
        poll(), [("good.eml", 0, "ingested"), ("linked.eml", 2, "ingested")]
    )
    rejects_df = store.read(schemas.REJECTS).select("path", "reason")
    assert_same_rows(
        rejects_df, [("linked.eml", "cannot be read: No such file or directory")]
    )


def test_stream_load_catalog_watches_price_list_directory(spark, data, tmp_path):
    store = data.new_store({schemas.SUPPLIERS: spark.range(1, 2)})
    for modified, name in (2_000_000_000, "_new"), (0, "Re: old"):
        content = (
            f"name,part_number,category,supplier_id,price\n{name},p,c,1,2".encode()
        )
        write_landing_files(tmp_path, {f"{name}.csv": content}, modified)
        stream_load_catalog(str(tmp_path), store, data.encoder).awaitTermination()
    assert_same_rows(
        store.read(schemas.PRODUCTS).select("id", "name"), [(1, "_new"), (2, "Re: old")]
    )


def test_store_inside_watched_directory_is_not_ingested(store, tmp_path):
    write_landing_files(tmp_path, {"store.eml": build_eml("<a>")})
    watch_mail_folder(str(tmp_path), store).awaitTermination()
    assert_same_rows(store.read(schemas.FILES).select("path"), [("store.eml",)])


def test_missing_directory_raises_on_startup(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        watch_mail_folder(str(tmp_path / "absent"), store)
