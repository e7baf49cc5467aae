"""Extract text from attachments, selecting the decoder by file extension."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotematch.functions.batches import map_values
from quotematch.sources import pdf, workbook

# Placeholder text for Word documents and empty cells.
DOCX_PLACEHOLDER = "[DOCX parsing not implemented]"
EMPTY_CELL = "NaN"

_DOCUMENTS_TYPE = pa.list_(
    pa.struct({"file_text": pa.string(), "extent": pa.int32(), "error": pa.string()})
)


def is_document(filename: Column) -> Column:
    """Return whether the file has a decodable extension. The match is case-sensitive."""
    return filename.endswith(".pdf") | filename.endswith(".xlsx")


def _format_grid(grid: list[list[str | None]]) -> str:
    cells = [[cell or EMPTY_CELL for cell in row] for row in grid]
    widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
    return "\n".join(" ".join(map(str.rjust, row, widths)) for row in cells)


@dataclass(frozen=True)
class DocumentReader:
    """Pluggable PDF and workbook decoders; either can be replaced by a full-featured library."""

    pdf_pages: Callable[[bytes], list[str]] = pdf.page_texts
    sheet_cells: Callable[[bytes], list[list[str | None]]] = workbook.first_sheet

    def read(self, files: Column) -> Column:
        """Decode an array of `(filename, payload)` into an array of `(file_text, extent, error)`.

        `extent` is a PDF's page count or a sheet's row count, excluding the header. A file that
        fails to decode gets empty text and an `error`.
        """

        @F.arrow_udf(from_arrow_type(_DOCUMENTS_TYPE))
        def read_documents(column: pa.Array) -> pa.Array:
            return map_values(
                column,
                lambda row: [self._read_one(**file) for file in row or []],
                _DOCUMENTS_TYPE,
            )

        def to_decoder_input(file: Column) -> Column:
            payload = F.when(is_document(file["filename"]), file["payload"])
            return F.struct(
                file["filename"].alias("filename"), payload.alias("payload")
            )

        return read_documents(F.transform(files, to_decoder_input))

    def _read_one(
        self, filename: str | None, payload: bytes | None
    ) -> tuple[str, int, str | None]:
        if payload is None:
            return (
                DOCX_PLACEHOLDER if filename and filename.endswith(".docx") else "",
                0,
                None,
            )
        try:
            if filename.endswith(".xlsx"):
                grid = self.sheet_cells(payload)
                return _format_grid(grid), len(grid[1:]), None
            pages = self.pdf_pages(payload)
            if not pages:
                raise ValueError("the PDF has no pages")
            return "\n".join(filter(None, pages)).strip(), len(pages), None
        except (
            Exception
        ) as error:  # Files are untrusted input; one bad file must not fail the job.
            return "", 0, ascii(error)


DEFAULT_READER = DocumentReader()
