"""Tests that results are unchanged when the catalog is too large to broadcast and requests are sent as terms."""

import pytest

from quotematch.queries import learning, matching, search
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        matching.supplier_leads,
        matching.draft_quotes,
        matching.auto_select_matches,
        matching.match_suppliers,
        learning.rerank_with_history,
        matching.unmatched_items,
        search.semantic_top_k,
        matching.score_threshold,
        matching.nest_matches,
    ],
)
def test_query_matches_reference_sql(query, run, tables, swept_as_terms):
    with swept_as_terms():
        assert_same_rows(run(query), tables.sql(query.__name__))


@pytest.mark.parametrize(
    "query",
    [
        matching.supplier_cover,
    ],
)
def test_query_matches_broadcast_catalog_result(query, run, swept_as_terms):
    expected = run(query).toArrow()
    with swept_as_terms():
        assert_same_rows(run(query), expected)
