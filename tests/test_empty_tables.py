"""Tests that jobs handle empty catalog, review and mail tables, as in a new installation."""

import pytest

from quotematch.queries import bids, catalog, learning, matching, reports, search
from tests.support import assert_same_rows

NON_EMPTY_TABLES = ("suppliers", "word_vectors")


@pytest.fixture(scope="module")
def nothing(sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nothing")
    return sample.copy(
        folder, lambda name, rows: rows if name in NON_EMPTY_TABLES else rows[:0]
    )


@pytest.fixture(scope="module")
def no_catalog(sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_catalog")
    return sample.copy(
        folder, lambda name, rows: rows[:0] if name == "supplier_products" else rows
    )


@pytest.mark.parametrize(
    "query",
    [
        bids.strict_bid_failures,
        catalog.upsert_catalog,
        matching.approx_match_suppliers,
        matching.supplier_cover,
        search.product_groups,
        search.cluster_catalog,
        learning.classify_source_type,
    ],
)
def test_empty_input_returns_no_rows(query, spark, nothing):
    assert query(spark, nothing.folder).collect() == []


def test_summaries_of_empty_input(spark, nothing):
    assert_same_rows(
        reports.approx_distinct_demand(spark, nothing.folder), [("all", 0, 0, 0)]
    )
    assert_same_rows(
        learning.learn_match_weights(spark, nothing.folder), [(0, *[None] * 4)]
    )


@pytest.mark.parametrize(
    "query",
    [
        matching.unmatched_items,
        search.semantic_top_k,
        search.part_number_top_k,
        search.autofill_suggestions,
        learning.tune_match_settings,
    ],
)
def test_query_matches_reference_sql_with_empty_catalog(query, spark, no_catalog):
    assert_same_rows(query(spark, no_catalog.folder), no_catalog.sql(query.__name__))


def test_inferred_categories_are_null_without_labels(spark, no_catalog):
    inferred = learning.infer_categories(spark, no_catalog.folder)
    assert_same_rows(inferred.drop("item_id").distinct(), [(None, None)])
