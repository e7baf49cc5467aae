"""Tests for supplier registration, price list ingestion and jobs that update the product table."""

import os

import numpy as np
import pytest
from quotematch.plans import suppliers
from quotematch.queries import catalog
from quotematch.schemas import PRODUCTS, REJECTS, SUPPLIERS
from quotematch.sources.price_lists import read_catalog_csv
from tests.brute_force.catalog import (
    COLUMNS,
    loadable_records,
    raw_records,
    valid_records,
)
from tests.support import assert_same_rows


def next_id(rows):
    return max(row["id"] for row in rows) + 1


@pytest.fixture
def complete_signups(tables):
    signups = sorted(tuple(row.values())[:3] for row in tables["supplier_signups"])
    return [signup for signup in signups if None not in signup]


@pytest.fixture
def loadable(tables):
    return loadable_records(tables["catalog_files"], tables["suppliers"])


def test_register_suppliers(run, tables, complete_signups):
    ids = {
        row[0]: key
        for key, row in enumerate(complete_signups, next_id(tables["suppliers"]))
    }
    expected = [
        (row["signup_id"], ids.get(row["signup_id"], -1), row["name"], row["email"])
        for row in tables["supplier_signups"]
    ]
    assert_same_rows(run(catalog.register_suppliers), expected)


def test_returned_ids_match_stored_ids(data, store):
    first, second = (
        suppliers.register_suppliers(data.signups, store) for _ in range(2)
    )
    registered = first.unionByName(second).where("supplier_id > 0").drop("signup_id")
    assert_same_rows(store.read(SUPPLIERS), registered.dropDuplicates(["supplier_id"]))


def test_seed_if_empty(run, tables, complete_signups):
    expected = [("existing", *supplier.values()) for supplier in tables["suppliers"]]
    expected += [
        ("fresh", key, *row[1:]) for key, row in enumerate(complete_signups, 1)
    ]
    assert_same_rows(run(catalog.seed_if_empty), expected)


def test_only_first_non_empty_seed_is_applied(data, store):
    suppliers.seed_if_empty(data.suppliers.limit(0), store)
    assert suppliers.seed_if_empty(data.suppliers, store)
    assert not suppliers.seed_if_empty(data.signups, store)
    assert_same_rows(store.read(SUPPLIERS), data.suppliers)


def test_read_catalog_csv(data, tables):
    expected = [
        record for file in tables["catalog_files"] for record in raw_records(file)
    ]
    assert_same_rows(read_catalog_csv(data.price_lists), expected)


def test_long_fields_and_records_are_not_truncated(spark):
    name = 'a "b",\n' * 50_000
    text = 'name,price\n"' + name.replace('"', '""') + '",1' + ",x" * 50_000
    files = spark.createDataFrame(
        [(1, text.encode())], "file_id bigint, content binary"
    )
    assert_same_rows(read_catalog_csv(files).select("name", "price"), [(name, "1")])


def test_clean_catalog(run, tables):
    expected = [
        record for file in tables["catalog_files"] for record in valid_records(file)
    ]
    assert_same_rows(run(catalog.clean_catalog), expected)


def test_check_supplier_keys(run, tables):
    known_ids = {supplier["id"] for supplier in tables["suppliers"]}
    expected = []
    for file in tables["catalog_files"]:
        supplier_ids = [record[5] for record in valid_records(file)]
        unknown_ids = [key for key in supplier_ids if key not in known_ids]
        is_loadable = bool(supplier_ids) and not unknown_ids
        expected.append(
            (
                file["file_id"],
                len(supplier_ids),
                len(unknown_ids),
                min(unknown_ids, default=None),
                is_loadable,
            )
        )
    assert_same_rows(run(catalog.check_supplier_keys), expected)


def test_load_catalog(run, tables, loadable, at_any_size):
    expected = [
        (key, *record, tables.vocabulary.norm(record[2]))
        for key, record in enumerate(loadable, next_id(tables["supplier_products"]))
    ]
    assert_same_rows(run(catalog.load_catalog), expected)


def test_upsert_catalog(run, tables, loadable):
    def merge_key(row):
        return row["supplier_id"], row["name"], row["part_number"] or "", row["origin"]

    records = [dict(zip(COLUMNS, record[2:], strict=True)) for record in loadable]
    latest, existing, expected = (
        {merge_key(row): row for row in records},
        tables["supplier_products"],
        [],
    )
    for product in existing:
        source = latest.get(merge_key(product), product)
        merged = product | {"price": source["price"], "category": source["category"]}
        outcome = "kept" if source is product else "updated"
        expected.append((product["id"], *map(merged.get, COLUMNS), outcome))
    existing_keys = set(map(merge_key, existing))
    inserts = [
        row
        for row in records
        if latest[merge_key(row)] is row and merge_key(row) not in existing_keys
    ]
    expected += [
        (key, *row.values(), "inserted")
        for key, row in enumerate(inserts, next_id(existing))
    ]
    assert {row[-1] for row in expected} == {"kept", "updated", "inserted"}
    assert_same_rows(run(catalog.upsert_catalog), expected)


def test_reembed_catalog(run, tables):
    def classify_change(old, new):
        if old is None or new is None:
            return "kept" if old is new else "filled" if old is None else "cleared"
        return "replaced" if np.abs(new - old).max() > 1e-6 else "kept"

    vocabulary = tables.vocabulary
    expected = [
        (
            p["id"],
            classify_change(p["embedding"], vocabulary.vector(p["name"])),
            vocabulary.norm(p["name"]),
        )
        for p in tables["supplier_products"]
    ]
    assert len({row[1] for row in expected}) == 4
    assert_same_rows(run(catalog.reembed_catalog), expected)


def test_embed_with_sentence_model(run, tables):
    product_names = {product["name"] for product in tables["supplier_products"]}
    item_names = {item["name"] for item in tables["request_items"]} - {None}
    vectors = {
        name: tables.vocabulary.vector(name) for name in product_names | item_names
    }
    expected = [
        (
            name,
            name in product_names,
            name in item_names,
            None if vector is None else vector.tolist(),
        )
        for name, vector in vectors.items()
    ]
    assert_same_rows(run(catalog.embed_with_sentence_model), expected)
