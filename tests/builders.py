"""Builders for test emails, PDFs and workbooks. All test content is synthetic."""

import io
import zipfile
import zlib
from email.message import EmailMessage
from xml.sax.saxutils import escape


def build_eml(message_id=None, body="Hello", html=None, files=(), **headers) -> bytes:
    message = EmailMessage()
    for name, value in (
        {"Message-ID": message_id} if message_id else {}
    ).items() | headers.items():
        message[name] = value
    message.set_content(body)
    if html is not None:
        message.add_alternative(html, subtype="html")
    for filename, payload in files:
        message.add_attachment(
            payload, "application", "octet-stream", filename=filename
        )
    return message.as_bytes()


def _escape_pdf_string(line: str) -> bytes:
    return b"".join(
        b"\\%03o" % byte if byte > 126 or byte in b"()\\" else bytes([byte])
        for byte in line.encode("cp1252")
    )


def build_pdf_from_streams(streams: list[bytes], compress: bool = False) -> bytes:
    """Build a PDF with one page per content stream, storing its objects in reverse page order."""
    page_ids = [2 * (len(streams) - index) + 1 for index in range(len(streams))]
    page_refs = b" ".join(b"%d 0 R" % page_id for page_id in page_ids)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%b] >>" % page_refs,
    }
    for page_id, stream in zip(page_ids, streams, strict=True):
        data, stream_filter = (
            (zlib.compress(stream), b"/Filter /FlateDecode")
            if compress
            else (stream, b"")
        )
        objects[page_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            page_id + 1
        )
        objects[page_id + 1] = b"<< /Length %d %b >>\nstream\n%b\nendstream" % (
            len(data),
            stream_filter,
            data,
        )
    body = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % entry for entry in sorted(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def build_pdf(pages: list[list[str]], compress: bool = False) -> bytes:
    text_ops = [
        b"".join(b"(%b) Tj T*\n" % _escape_pdf_string(line) for line in page)
        for page in pages
    ]
    return build_pdf_from_streams(
        [b"BT 14 TL 54 740 Td\n%bET" % ops for ops in text_ops], compress
    )


def build_workbook(rows: list[list], inline: bool = False) -> bytes:
    """Build an XLSX workbook with `rows` in its first sheet, which is stored as `sheet2.xml`."""
    shared_strings = []

    def build_cell(cell_ref, value):
        if not isinstance(value, str):
            return (
                f'<c r="{cell_ref}"/>'
                if value is None
                else f'<c r="{cell_ref}"><v>{value}</v></c>'
            )
        text = f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        "<row>"
        + "".join(build_cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))
        + "</row>"
        for r, row in enumerate(rows, 1)
    )
    parts = {
        "workbook.xml": '<workbook xmlns="urn:main" xmlns:r="urn:links"><sheets>'
        '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        '<Relationship Id="a" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Type="x/worksheet" Target="worksheets/sheet2.xml"/>'
        '<Relationship Id="c" Type="x/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "worksheets/sheet1.xml": '<worksheet xmlns="urn:main"><sheetData/></worksheet>',
        "worksheets/sheet2.xml": f'<worksheet xmlns="urn:main"><sheetData>{rows_xml}</sheetData></worksheet>',
        "sharedStrings.xml": f'<sst xmlns="urn:main">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()
