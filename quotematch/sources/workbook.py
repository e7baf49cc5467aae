"""Read the stored cell values from the first sheet of an .xlsx workbook."""

import io
import posixpath
import string
import zipfile
from functools import reduce
from xml.etree.ElementTree import Element, fromstring


def _parse_string(element: Element) -> str:
    runs = element.findall("{*}t") + element.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _parse_cell(cell: Element, shared_strings: list[str]) -> str | None:
    inline_string = cell.find("{*}is")
    raw_value = cell.findtext("{*}v")
    if inline_string is not None:
        return _parse_string(inline_string)
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _parse_row(cells: list[Element], shared_strings: list[str]) -> dict[int, str]:
    values, column = {}, 0
    for cell in cells:
        letters = cell.get("r", "").rstrip(string.digits)
        column = (
            reduce(lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0)
            or column + 1
        )
        if len(letters) > 3:
            raise ValueError("a cell lies beyond the last column that a sheet can have")
        if value := _parse_cell(cell, shared_strings):
            values[column] = value
    return values


def first_sheet(payload: bytes) -> list[list[str | None]]:
    """Return the first sheet's non-empty rows, each spanning column A to the last used column."""
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:

        def read_part(target: str) -> Element:
            return fromstring(
                archive.read(posixpath.normpath(posixpath.join("/xl", target))[1:])
            )

        rels = list(read_part("_rels/workbook.xml.rels"))
        sheet = read_part("workbook.xml").find("{*}sheets/{*}sheet")
        sheet_rel_id = next(
            value for key, value in sheet.items() if key.endswith("}id")
        )
        worksheet = read_part(
            next(rel.get("Target") for rel in rels if rel.get("Id") == sheet_rel_id)
        )
        shared_strings = [
            _parse_string(item)
            for rel in rels
            if rel.get("Type", "").endswith("/sharedStrings")
            for item in read_part(rel.get("Target")).findall("{*}si")
        ]
    rows = [
        _parse_row(row.findall("{*}c"), shared_strings)
        for row in worksheet.findall("{*}sheetData/{*}row")
    ]
    width = max((max(row) for row in rows if row), default=0)
    return [[row.get(column) for column in range(1, width + 1)] for row in rows if row]
