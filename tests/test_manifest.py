"""Tests that each file in a folder yields a row regardless of name, age or size. All data is synthetic."""

import os
import re

import pytest

from quotematch.sources import manifest
from quotematch.sources.files import add_files, read_mail, read_price_lists
from quotematch.sources.folders import MountedFolder, RemoteFolder
from quotematch.sources.manifest import list_files
from quotematch.sources.price_lists import read_catalog_csv
from tests.support import assert_same_rows

EDGE_CASE_NAMES = (
    *(
        "_urgent",
        "_inbox/a",
        ".b",
        ".git/c",
        "Re: quote",
        "Fwd: a/b",
        "[ext] a%20b/d",
        "{a,b}*?",
        "k=v/e",
    ),
    *(
        "back\\slash",
        "line\nbreak",
        " #ü😀 ",
        "x._COPYING_/f",
        "_spark_metadata/0",
        "n" * 250,
    ),
)


def save(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def test_reads_files_regardless_of_name_or_modification_time(spark, tmp_path):
    folder = tmp_path / "_Re: [saved] 100% #1?"
    emails = {f"{name}.eml": name.encode() for name in EDGE_CASE_NAMES} | {
        "empty.EML": b""
    }
    save(folder, emails | {f"{name}.csv": b"name\nx" for name in EDGE_CASE_NAMES})
    os.utime(folder / "_urgent.eml", (0, 0))
    actual = read_mail(spark, str(folder))
    assert_same_rows(
        actual.select("path", "content", "read_error"),
        [(*email, None) for email in emails.items()],
    )
    assert_same_rows(
        actual.where("unix_micros(received_at) = 0").select("path"), [("_urgent.eml",)]
    )
    records = read_catalog_csv(read_price_lists(spark, str(folder))).select(
        "path", "name"
    )
    assert_same_rows(records, [(f"{name}.csv", "x") for name in EDGE_CASE_NAMES])


def test_reads_single_file_regardless_of_name(spark, tmp_path):
    save(tmp_path, {"Re: 100% quote": b"a", "other.eml": b"b"})
    actual = read_mail(spark, str(tmp_path / "Re: 100% quote")).select(
        "path", "content"
    )
    assert_same_rows(actual, [("Re: 100% quote", b"a")])
    with pytest.raises(FileNotFoundError, match="Re: absent"):
        read_mail(spark, "Re: absent.eml")


def test_unreadable_file_reports_error_without_affecting_other_files(spark, tmp_path):
    save(
        tmp_path,
        dict.fromkeys(
            ["good.eml", "moved.eml", "growing.eml", os.fsdecode(b"\xff.eml")], b"a"
        ),
    )
    save(tmp_path, {"huge.eml": b"a" * 100})
    os.mkfifo(tmp_path / "pipe.eml")
    (tmp_path / "dangling.eml").symlink_to(tmp_path / "nowhere")
    (tmp_path / "linked.eml").symlink_to(tmp_path / "good.eml")
    (tmp_path / "loop").symlink_to(tmp_path)
    listing = list_files(spark, str(tmp_path))
    (tmp_path / "moved.eml").rename(tmp_path / "elsewhere")
    save(tmp_path, {"growing.eml": b"ab"})
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 99)
    try:
        actual = {
            row.path: row.content or row.read_error for row in listing.read().collect()
        }
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert [actual.pop(path) for path in ("good.eml", "linked.eml", "\\xff.eml")] == [
        b"a"
    ] * 3
    errors = {
        "moved.eml": "No such file",
        "dangling.eml": "No such file",
        "growing.eml": "being written",
    }
    errors |= {
        "huge.eml": "more than 99 bytes",
        "pipe.eml": "not a regular file",
        "loop": "leads back",
    }
    assert actual.keys() == errors.keys() and all(
        errors[path] in actual[path] for path in actual
    )


def test_large_tree_listing_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "_TASK_ENTRIES", 40)
    paths = [f"{a}/{b}/deep/{c}" for a in range(24) for b in range(3) for c in range(5)]
    save(tmp_path, dict.fromkeys(paths, b""))
    listing = list_files(spark, str(tmp_path)).files.selectExpr(
        "path", "input_file_name() AS task"
    )
    assert_same_rows(listing.select("path"), zip(paths))
    assert (
        max(row["count"] for row in listing.groupBy("task").count().collect())
        < len(paths) / 3
    )


def test_single_large_folder_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "_TASK_ENTRIES", 40)
    sizes = {f"{number}.eml": number for number in range(300)} | {
        f"sub {n}/a.eml": n for n in range(50)
    }
    save(tmp_path, {path: b"x" * size for path, size in sizes.items()})
    for number in range(50):
        (tmp_path / f"dangling {number}").symlink_to(tmp_path / "nowhere")
    listing = list_files(spark, str(tmp_path)).files
    expected = [(*file, False) for file in sizes.items()] + [
        (f"dangling {n}", None, True) for n in range(50)
    ]
    assert_same_rows(
        listing.selectExpr("path", "byte_count", "read_error IS NOT NULL"), expected
    )
    files_per_task = (
        listing.selectExpr("input_file_name() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in files_per_task.collect()) < len(expected) / 3


def test_escaped_paths_do_not_collide_with_literal_escape_sequences(spark, tmp_path):
    names = {
        b"\xff": r"\xff",
        rb"\xff": r"\x5cxff",
        rb"\x5cxff": r"\x5cx5cxff",
        rb"\x41": r"\x41",
    }
    save(tmp_path, {os.fsdecode(name): name for name in names})
    assert_same_rows(
        list_files(spark, str(tmp_path)).read().select("content", "path"), names.items()
    )


def test_permission_error_is_reported_for_subfolder_but_raised_for_root(tmp_path):
    class RestrictedFolder(MountedFolder):
        def entries(self, folder):
            if folder == denied_path:
                raise PermissionError(13, "Permission denied")
            return super().entries(folder)

    def walk():
        entries = manifest._walk(RestrictedFolder(tmp_path.as_uri()), [b""], 1_000)
        return {entry.raw_path: entry.read_error for entry in entries}

    save(tmp_path, {"open/a": b"", "private/b": b""})
    denied_path = b"private"
    assert walk() == {b"open/a": None, b"private/": "cannot be read: Permission denied"}
    denied_path = b""
    with pytest.raises(PermissionError):
        walk()


@pytest.mark.parametrize("kind", [MountedFolder, RemoteFolder])
def test_folder_round_trips_files_without_overwriting(kind, tmp_path):
    folder = kind(tmp_path.as_uri())
    files = {f"{name}.gz".encode(): name.encode() for name in EDGE_CASE_NAMES}
    for path, content in [*files.items(), (b"_urgent.gz", b"again")]:
        folder.add(path, content, None)
    entries = list(manifest._walk(folder, [b""], 1_000))
    assert {entry.raw_path: folder.read(entry.raw_path) for entry in entries} == files
    assert (
        all(folder.entry(entry.raw_path) == entry for entry in entries)
        and folder.entry(b"").is_folder
    )
    with pytest.raises(FileNotFoundError):
        folder.entry(b"absent")


def test_query_plan_does_not_embed_file_names(spark, tmp_path, capsys):
    files = spark.range(50).selectExpr(
        "concat('letter', id, '.eml') AS path", "X'00' AS content"
    )
    add_files(files, str(tmp_path))
    emails = read_mail(spark, str(tmp_path))
    emails.explain("extended")
    assert emails.count() == 50 and not re.search(
        r"letter\d|binaryFile", capsys.readouterr().out
    )
