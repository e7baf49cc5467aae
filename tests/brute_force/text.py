"""Reference parsers for the body, attachments and line items of a message, given its MIME parts."""

import datetime
import html
import io
import itertools
import re
import zipfile
import zlib
from xml.dom.minidom import parseString

MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
REGION_MARKERS = ("services delivery region", "selected region for services delivery")


def decode_utf8(payload):
    text = payload.decode("utf-8", "replace")
    return text if text.encode() == payload else None


def parse_integer(text):
    is_integer = (
        re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_integer else None


def extract_body(parts):
    def concat_text(content_type, candidates):
        return "".join(
            p["body_text"] or ""
            for p in candidates
            if p["content_type"] == content_type
        )

    inline_parts = [
        part for part in parts if "attachment" not in (part["disposition"] or "")
    ]
    html_body = concat_text("text/html", parts)
    return html_body or concat_text("text/plain", inline_parts), html_body != ""


def html_to_text(markup):
    def decode_entity(match):
        is_known = match[1].startswith("#") or match[1] in html.entities.html5
        return html.unescape(match[0]) if is_known else match[0]

    tag_pattern = (
        r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?].*?>"
    )
    text = re.sub(tag_pattern, "", markup, flags=re.S | re.I | re.A)
    return re.sub(
        r"&((?:#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z0-9]+);)", decode_entity, text
    )


def cleaned_body(parts):
    lines = html_to_text(extract_body(parts)[0]).split("\n")
    clean_lines = [
        line.partition("--")[0]
        for line in lines
        if line[:5].lower() not in ("from:", "sent:")
    ]
    return "\n".join(filter(None, clean_lines)).strip()


def files(parts):
    attachments = [
        (part["filename"], part["payload"])
        for part in parts
        if "attachment" in (part["disposition"] or "")
        and part["content_type"] != "text/html"
    ]
    return list(dict(filter(all, attachments)).items())


def _parse_pdf(payload):
    def find_object(object_id):
        return payload.split(b"\n%b 0 obj" % object_id)[1]

    pages = []
    for page_id in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.+?)\]", payload)[1]
    ):
        content_object = find_object(
            re.search(rb"/Contents (\d+)", find_object(page_id))[1]
        )
        header, _, rest = content_object.partition(b"stream\n")
        stream = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
        stream = zlib.decompress(stream) if b"Flate" in header else stream
        lines = [
            re.sub(rb"\\([()])", rb"\1", line)
            for line in re.findall(rb"\((.*)\) Tj", stream)
        ]
        pages.append(
            b"\n".join(lines)
            .decode("unicode_escape")
            .encode("latin-1")
            .decode("cp1252")
        )
    return len(pages), "\n".join(filter(None, pages)).strip()


def _parse_sheet(payload):
    archive = zipfile.ZipFile(io.BytesIO(payload))

    def read_elements(name, tag):
        return parseString(archive.read(f"xl/{name}")).getElementsByTagName(tag)

    def get_text(node):
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item) for item in read_elements("sharedStrings.xml", "si")
    ]
    values = {}
    for cell in read_elements(
        targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        cell_ref = cell.getAttribute("r")
        if value := (
            shared_strings[int(get_text(cell))]
            if cell.getAttribute("t") == "s"
            else get_text(cell)
        ):
            values[int(cell_ref[1:]), ord(cell_ref[0]) - ord("A")] = value
    lines = dict.fromkeys(sorted(row for row, _ in values), "")
    for column in range(max((column + 1 for _, column in values), default=0)):
        column_values = {row: values.get((row, column), "NaN") for row in lines}
        for row in lines:
            lines[
                row
            ] += f" {column_values[row]:>{max(map(len, column_values.values()))}}"
    return max(len(lines) - 1, 0), "\n".join(line[1:] for line in lines.values())


def parse_document(filename, payload):
    """Parse a file into `(is_readable, page or row count, text)`."""
    parsers = {
        ".pdf": _parse_pdf,
        ".xlsx": _parse_sheet,
        ".docx": lambda _: (0, "[DOCX parsing not implemented]"),
    }
    try:
        return True, *parsers.get(filename[filename.rfind(".") :], lambda _: (0, ""))(
            payload
        )
    except (TypeError, KeyError, zipfile.BadZipFile):
        return False, 0, ""


def clean_text(parts):
    sections = "".join(
        f"\n\n\n--- BEGIN ATTACHMENT: {file[0]} ---\n{parse_document(*file)[2]}"
        for file in files(parts)
    )
    return (cleaned_body(parts) + sections).strip()


def due_date(parts):
    matches = re.findall(
        r"Reply by Date\s*:\s*([0-9]{2})-([A-Z]{3})-([0-9]{4})", clean_text(parts)
    )
    try:
        day, month, year = matches[0]
        return datetime.date(int(year), MONTHS.index(month) + 1, int(day))
    except (IndexError, ValueError):
        return None


def select_item_files(parts):
    """Return `[(att_seq, filename, text)]` for the first UTF-8 line item file, or `[]` if there is none."""
    candidates = [
        (att_seq, name, decode_utf8(payload))
        for att_seq, (name, payload) in enumerate(files(parts), 1)
        if "line_items" in name.lower()
    ]
    return [file for file in candidates if file[2] is not None][:1]


def parse_item_lines(parts):
    """Return `(line_no, part_number, name, quantity or None)` for each line with at least three fields."""
    return [
        (
            line_no,
            *map(str.strip, line.split("|")[-3:-1]),
            parse_integer(line.split("|")[-1].strip()),
        )
        for _, _, text in select_item_files(parts)
        for line_no, line in enumerate(text.splitlines(), 1)
        if line.count("|") >= 2
    ]


def items(parts):
    """Return `(name, quantity, part_number, delivery_region)` for each line item."""
    rows = [line[1:] for line in parse_item_lines(parts) if line[3] is not None]
    starts = [
        i
        for i, row in enumerate(rows)
        if i == 0 or row[1].lower() not in REGION_MARKERS
    ]
    item_groups = [
        rows[start:end] for start, end in itertools.pairwise([*starts, len(rows)])
    ]
    return [
        (name, quantity, part_number, region_rows[-1][0] if region_rows else None)
        for (part_number, name, quantity), *region_rows in item_groups
    ]
