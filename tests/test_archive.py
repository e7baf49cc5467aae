"""Test extraction of text, attachments and structured bids from archived messages."""

import re

import pytest
from pyspark.sql import functions as F

from quotematch.functions.text import clean_body
from quotematch.plans.structured import parse_archive
from quotematch.queries import archive, bids, reports
from quotematch.schemas import BIDS, REJECTS
from tests.brute_force import text
from tests.support import assert_same_rows, group_rows, md5


@pytest.fixture
def files(tables):
    return [
        (message_id, att_seq, *file)
        for message_id, parts in tables.archive
        for att_seq, file in enumerate(text.files(parts), 1)
    ]


def test_clean_body_edge_cases(spark):
    cases = [
        ("<p>a</p><p>b &amp; c</p><script>'</p>'</script>", "ab & c"),
        (
            "&amp;lt; &lt;b&gt; R&D &nothing; &#x1F600;&#150;",
            "&lt; <b> R&D &nothing; 😀–",
        ),
        ("Sam <sam@x.example> 1 < 2", "Sam  1 < 2"),
        ("a\nFROM: x\nTo: y\n Sent: z", "a\nTo: y\n Sent: z"),
        ("AB--12\n-- \nSam", "AB\nSam"),
        ("a\r\n\r\nb\rFrom: c--d\re", "a\r\n\r\nb\rFrom: c"),
        ("\xa0\x1f a &nbsp;", "a"),
        (" " * 200_000 + "<!--" + "x" * 200_000 + "-->end", "end"),
    ]
    df = spark.createDataFrame([case[:1] for case in cases], "body string")
    assert_same_rows(
        df.select("body", clean_body(F.col("body")).alias("cleaned")), cases
    )


def test_assemble_body(run, tables):
    expected = [
        (message_id, *text.extract_body(parts)) for message_id, parts in tables.archive
    ]
    assert_same_rows(run(archive.assemble_body), expected)


def test_html_to_text(run, tables):
    expected = [
        (message_id, part["part_seq"], text.html_to_text(part["body_text"] or ""))
        for message_id, parts in tables.archive
        for part in parts
        if part["content_type"] == "text/html"
    ]
    assert_same_rows(run(archive.html_to_text), expected)


def test_clean_body(run, tables):
    expected = [
        (message_id, text.cleaned_body(parts)) for message_id, parts in tables.archive
    ]
    assert_same_rows(run(archive.clean_body), expected)


def test_collect_attachments(run, files):
    expected = [(*file, len(payload), md5(payload)) for *file, payload in files]
    assert_same_rows(run(archive.collect_attachments), expected)


@pytest.mark.parametrize(
    "query, suffix", [(archive.pdf_text, ".pdf"), (archive.sheet_text, ".xlsx")]
)
def test_document_text(query, suffix, run, files):
    expected = [
        (*file[:2], *text.parse_document(*file[2:]))
        for file in files
        if file[2].endswith(suffix)
    ]
    assert {row[2] for row in expected} == {True, False}
    assert_same_rows(run(query), expected)


def test_attachment_text(run, files):
    expected = [(*file[:3], text.parse_document(*file[2:])[2]) for file in files]
    assert_same_rows(run(archive.attachment_text), expected)


def test_consolidate_text(run, tables):
    expected = [
        (message_id, len(text.files(parts)), text.clean_text(parts))
        for message_id, parts in tables.archive
    ]
    assert_same_rows(run(archive.consolidate_text), expected)


def test_render_prompt(run, tables):
    expected = [
        (
            message_id,
            f"Give due date and items as JSON.\n{text.clean_text(parts)}\nEnd of request.",
        )
        for message_id, parts in tables.archive
    ]
    assert_same_rows(run(archive.render_prompt), expected)


def test_render_prompt_raises_on_missing_template(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(archive.render_prompt, template=tmp_path / "absent.txt")


def test_request_fields(run, tables):
    whitespace = "".join(
        c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
    )
    expected = [
        (
            message_id,
            line_no,
            *(segment.strip(whitespace) for segment in line.split(":", 1)),
        )
        for message_id, parts in tables.archive
        for line_no, line in enumerate(text.cleaned_body(parts).split("\n"), 1)
        if re.match(f"[A-Za-z][A-Za-z{whitespace}]*:", line)
    ]
    assert_same_rows(run(archive.request_fields), expected)


def test_detect_delivery_regions(run, tables):
    def count_mentions(origin, body):
        return sum(
            body.startswith(origin, pos)
            and not (body[pos - 1].isalnum() or body[pos + len(origin)].isalnum())
            for pos in range(1, len(body) - len(origin))
        )

    origins = {product["origin"] for product in tables["supplier_products"]} - {""}
    bodies = {
        message_id: f"\0{text.cleaned_body(parts).lower()}\0"
        for message_id, parts in tables.archive
    }
    counts = [
        (message_id, o, count_mentions(o.lower(), body))
        for message_id, body in bodies.items()
        for o in origins
    ]
    assert_same_rows(
        run(archive.detect_delivery_regions), [row for row in counts if row[2]]
    )


def test_extract_due_date(run, tables):
    expected = [
        (message_id, text.due_date(parts)) for message_id, parts in tables.archive
    ]
    assert_same_rows(run(bids.extract_due_date), expected)


def test_pick_item_file(run, tables):
    expected = [
        (message_id, *file)
        for message_id, parts in tables.archive
        for file in text.select_item_files(parts)
    ]
    assert_same_rows(run(bids.pick_item_file), expected)


def test_explode_item_rows(run, tables):
    lines = [
        (message_id, *line)
        for message_id, parts in tables.archive
        for line in text.parse_item_lines(parts)
    ]
    assert_same_rows(
        run(bids.explode_item_rows), [line for line in lines if line[4] is not None]
    )


def test_attach_region(run, tables):
    expected = [
        (message_id, item_seq, *item)
        for message_id, parts in tables.archive
        for item_seq, item in enumerate(text.items(parts), 1)
    ]
    assert_same_rows(run(bids.attach_region), expected)


def test_parse_structured_bids(run, tables):
    expected = [
        (message_id, text.due_date(parts), len(text.items(parts)), text.items(parts))
        for message_id, parts in tables.archive
    ]
    assert_same_rows(run(bids.parse_structured_bids), expected)


def test_parse_archive_is_idempotent(data, store, tables):
    parse_archive(data.parts, store)
    parse_archive(data.parts, store)
    lines = [
        (message_id, *line)
        for message_id, parts in tables.archive
        for line in text.parse_item_lines(parts)
    ]
    expected_rejects = [("item_line", *line[:2]) for line in lines if line[4] is None]
    assert_same_rows(store.read(REJECTS).drop("reason", "path"), expected_rejects)
    assert store.read(BIDS).count() == len(tables.archive)


def test_due_date_calendar(run, tables):
    expected = []
    for due_date, messages in group_rows(
        tables.archive, lambda message: text.due_date(message[1])
    ).items():
        item_lists = [text.items(parts) for _, parts in messages]
        regions = [item[3] for items in item_lists for item in items]
        expected.append(
            (
                due_date,
                len(item_lists),
                item_lists.count([]),
                len(regions),
                sum(map(bool, regions)),
            )
        )
    assert_same_rows(run(reports.due_date_calendar), expected)
