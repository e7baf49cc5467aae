"""Reference implementations of price list parsing, embeddings and brute-force product matching."""

import csv
import io
import re
import struct
from functools import cache

import numpy as np

from tests.brute_force.text import parse_integer, decode_utf8

COLUMNS = ("name", "part_number", "category", "supplier_id", "price", "origin")


def raw_records(file):
    """Return `(file_id, row_no, *values, has_origin)` per CSV record, with values in `COLUMNS` order."""
    reader = csv.reader(io.StringIO(decode_utf8(file["content"]) or "", newline=""))
    header, *records = [record for record in reader if record] or [[]]
    column_indexes = {name: index for index, name in enumerate(header)}
    return [
        (
            file["file_id"],
            row_no,
            *(
                dict(enumerate(record)).get(column_indexes.get(column))
                for column in COLUMNS
            ),
            "origin" in column_indexes,
        )
        for row_no, record in enumerate(records, 1)
    ]


def _parse_price(text):
    try:
        (price,) = struct.unpack("<f", struct.pack("<f", float(text)))
    except (ValueError, OverflowError):
        return None
    return price if text.isascii() and np.isfinite(price) else None


def valid_records(file):
    """`(file_id, row_no, name, part_number, category, supplier_id, price, origin)`."""
    parsed = []
    for file_id, row_no, *cells, origin, has_origin in raw_records(file):
        cells.append(origin if has_origin else "United States")
        if None not in cells:
            *text_fields, supplier_id, price, origin = map(str.strip, cells)
            parsed.append(
                (
                    file_id,
                    row_no,
                    *text_fields,
                    parse_integer(supplier_id),
                    _parse_price(price),
                    origin,
                )
            )
    return [record for record in parsed if None not in record]


def loadable_records(files, suppliers):
    supplier_ids = {supplier["id"] for supplier in suppliers}
    price_lists = [
        records
        for records in map(valid_records, files)
        if {r[5] for r in records} <= supplier_ids
    ]
    return sorted(record for records in price_lists for record in records)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@cache
def trigrams(text):
    return {
        f"  {word} "[start : start + 3]
        for word in words(text)
        for start in range(len(word) + 1)
    }


def likeness(left, right):
    return len(trigrams(left) & trigrams(right)) / max(
        len(trigrams(left) | trigrams(right)), 1
    )


class Vocabulary:
    def __init__(self, rows):
        self._vectors = {row["word"]: np.array(row["embedding"]) for row in rows}

    def vector(self, text):
        word_vectors = [
            self._vectors[word] for word in words(text) if word in self._vectors
        ]
        return (
            sum(word_vectors).astype(np.float32).astype(float) if word_vectors else None
        )

    def norm(self, text):
        vector = self.vector(text)
        return None if vector is None else float(np.linalg.norm(vector))


class Catalog:
    def __init__(self, products, suppliers, vocabulary):
        self._suppliers = {supplier["id"]: supplier["name"] for supplier in suppliers}
        self._vocabulary = vocabulary
        self._products = [
            product
            for product in products
            if product["supplier_id"] in self._suppliers
            and np.any(product["embedding"])
        ]
        vectors = [np.array(product["embedding"], float) for product in self._products]
        self._units = np.array([vector / np.linalg.norm(vector) for vector in vectors])

    def matches(
        self, name, part_number, region, weights=(0.7, 0.3), threshold=0.6, top_k=5
    ):
        """Return the top-k matches as `(hybrid score, product ID, supplier name)`, highest score first."""
        if not self._vocabulary.norm(name) or not self._products:
            return []
        cosines = (
            self._units @ self._vocabulary.vector(name) / self._vocabulary.norm(name)
        )
        scored = [
            (
                round(
                    weights[0] * cosine
                    + weights[1] * likeness(part_number, p["part_number"]),
                    9,
                ),
                p["id"],
                self._suppliers[p["supplier_id"]],
            )
            for cosine, p in zip(cosines.tolist(), self._products, strict=True)
            if region in (None, "", p["origin"])
            and (part_number is None or p["part_number"] is not None)
        ]
        candidates = [match for match in scored if match[0] >= threshold]
        return sorted(candidates, key=lambda match: (-match[0], match[1]))[:top_k]
