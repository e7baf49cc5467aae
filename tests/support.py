"""Test helpers for comparing tables and for reading and writing them without Spark."""

import datetime
import hashlib
import math
from collections import defaultdict
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quotematch import schemas
from quotematch.queries.reference_sql import load_reference_sql
from tests.awkward import build_edge_case_rows
from tests.brute_force.catalog import Catalog, Vocabulary
from tests.brute_force.mail import RawMail, RecordedReplies, new_messages

INPUT_TABLES = (
    *(schemas.RAW_MAIL, schemas.MAIL_PARTS, schemas.MESSAGE_LOG, schemas.MODEL_REPLIES),
    *(
        schemas.REQUEST_ITEMS,
        schemas.CATALOG_FILES,
        schemas.SUPPLIER_PRODUCTS,
        schemas.SUPPLIERS,
    ),
    *(
        schemas.SUPPLIER_SIGNUPS,
        schemas.WORD_VECTORS,
        schemas.MATCH_REVIEWS,
        schemas.TYPED_LOOKUPS,
    ),
)


def md5(payload: bytes) -> str:
    return hashlib.md5(payload).hexdigest()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime.datetime) else value


def to_tuples(rows) -> list[tuple]:
    """Convert the rows of a DataFrame, Arrow table or iterable to tuples, including nested values."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        map(_normalize_value, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 0, [*map(_sort_key, value)]
    return 1, f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-13, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point rounding error."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n   got {actual_row!r}\nwanted {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def group_rows(rows, key) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


class Tables:
    """A folder's input tables as lists of dicts, plus derived inputs for the brute-force implementations."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._read = cache(
            lambda name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        )

    def __getitem__(self, name: str) -> list[dict]:
        return self._read(name)

    def copy(self, folder: Path, transform) -> "Tables":
        """Copy the input tables to `folder`, applying `transform(name, table)` to each Arrow table."""
        for name in (table.name for table in INPUT_TABLES):
            table = pq.read_table(f"{self.folder}/{name}.parquet")
            pq.write_table(transform(name, table), folder / f"{name}.parquet")
        return Tables(folder)

    def with_awkward_rows(self, folder: Path) -> "Tables":
        edge_cases = build_edge_case_rows(self["supplier_products"])

        def prepend_edge_cases(name: str, table: pa.Table) -> pa.Table:
            rows = [
                dict(zip(table.column_names, row, strict=True))
                for row in edge_cases.get(name, [])
            ]
            return pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table])

        return self.copy(folder, prepend_edge_cases)

    def sql(self, name: str) -> pa.Table:
        """Run the named query's reference SQL in DuckDB and return the result."""
        with duckdb.connect() as connection:
            for table in INPUT_TABLES:
                connection.read_parquet(
                    f"{self.folder}/{table.name}.parquet"
                ).create_view(table.name)
            return connection.sql(load_reference_sql(name)).to_arrow_table()

    @cached_property
    def mails(self) -> list[RawMail]:
        return list(map(RawMail, self["raw_mail"]))

    @cached_property
    def new_messages(self) -> list[RawMail]:
        return new_messages(self.mails, self["message_log"])

    @cached_property
    def archive(self) -> list[tuple[str, list[dict]]]:
        """Return each archived message's ID and its deduplicated parts, ordered by `part_seq`."""
        parts_by_key = {
            (part["message_id"], part["part_seq"]): part for part in self["mail_parts"]
        }
        sorted_parts = [parts_by_key[key] for key in sorted(parts_by_key)]
        return list(group_rows(sorted_parts, lambda part: part["message_id"]).items())

    @cached_property
    def recordings(self) -> RecordedReplies:
        return RecordedReplies(self["model_replies"])

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self["word_vectors"])

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self["supplier_products"], self["suppliers"], self.vocabulary)
