"""Check query results against hand-calculated values for a synthetic dataset of five products and five items.

Products 1 and 2 tie on every score, product 4 has no part number, and product 5 has no embedding.
Item 1 is duplicated, and item 3 has no name. Cosine similarity to the "Rack" product is 0.8 for
"server" and 0.6 for "drive".
"""

from datetime import UTC, date, datetime

import pyarrow as pa
import pytest

from quotematch.queries import catalog, learning, matching, reports, search
from quotematch.schemas import EMBEDDING_DIMENSION
from tests.support import assert_same_rows

JANUARY = datetime(2026, 1, 31, 23, 59, tzinfo=UTC)
FEBRUARY = datetime(2026, 2, 1, tzinfo=UTC)


def vector(*components):
    return [*map(float, components), *[0.0] * (EMBEDDING_DIMENSION - len(components))]


TABLES = {
    "word_vectors": [("server", vector(1, 0)), ("drive", vector(0, 1))],
    "suppliers": [
        (1, "Acme", "a@x.example"),
        (2, "Acme", ""),
        (3, "Idle", "i@x.example"),
    ],
    "supplier_products": [
        (1, "Server", "AB-1", None, vector(1, 0), 1, 10.0, "X"),
        (2, "Server", "AB-1", None, vector(2, 0), 1, 8.0, "X"),
        (3, "Rack", "ab 1", None, vector(4, 3), 2, 0.0, "Y"),
        (4, "Server", None, None, vector(1, 0), 2, 5.0, "Y"),
        (5, "Server", "", None, None, 2, 7.0, "Y"),
    ],
    "request_items": [
        (1, "m1", 1, "server", 2, "AB-1", None, JANUARY),
        (1, "m1", 1, "server", 2, "AB-1", None, JANUARY),
        (2, "m1", 2, "server", 1, None, "Y", JANUARY),
        (3, "m2", 1, None, 1, "ab1", "", JANUARY),
        (4, "m2", 2, "server", None, "AB/1", "Z", FEBRUARY),
        (5, "m2", 3, "drive, Drive", -1, "--", "X", FEBRUARY),
    ],
    "match_reviews": [
        (review_id, *review, JANUARY)
        for review_id, review in enumerate(
            [
                (1, 1, True),
                (1, 1, True),
                (1, 3, False),
                (1, 4, None),
                (1, 99, True),
                (2, 4, False),
                (3, 5, True),
            ]
        )
    ],
    "typed_lookups": [
        (1, " SERVER ", JANUARY),
        (2, None, JANUARY),
        (3, "ab", JANUARY),
        (4, "%", JANUARY),
    ],
    "message_log": [
        ("<1>", None, "a@x.example", JANUARY, "processed"),
        ("<2>", None, "a@x.example", JANUARY, "processed"),
        ("<3>", None, "", JANUARY, "processed"),
        ("<4>", None, None, JANUARY, None),
        ("<5>", None, "b@x.example", None, "processed"),
    ],
}

# Map each query to the columns to compare and the expected rows.
EXPECTED = {
    matching.match_suppliers: (
        "item_id, match_rank, product_id, score",
        [(1, 1, 1, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 0.86), (2, 1, 4, 0.7)],
    ),
    matching.score_threshold: (
        "*",
        [
            (1, 1, 1.0, 1.0, 1.0),
            (1, 2, 1.0, 1.0, 1.0),
            (1, 3, 0.8, 1.0, 0.86),
            (2, 4, 1.0, 0.0, 0.7),
        ],
    ),
    matching.nest_matches: (
        "item_id, match_count, matches.product_id",
        [(1, 3, [1, 2, 3]), (2, 1, [4]), (3, 0, []), (4, 0, []), (5, 0, [])],
    ),
    matching.unmatched_items: (
        "*",
        [
            (3, "m2", "no_vector"),
            (4, "m2", "no_candidates"),
            (5, "m2", "below_threshold"),
        ],
    ),
    matching.auto_select_matches: (
        "*",
        [
            (1, "auto", 1, 1.0),
            (2, "review", 4, 0.7),
            *[(item_id, "none", None, None) for item_id in (3, 4, 5)],
        ],
    ),
    matching.draft_quotes: (
        "*",
        [("m1", 2, 2, 25.0, 21.0, True), ("m2", 3, 0, 0.0, 0.0, False)],
    ),
    matching.supplier_leads: ("*", [(1, 1, 1, 2, 1), (2, 2, 1, 2, 1), (3, 0, 0, 0, 0)]),
    matching.region_candidates: (
        "*",
        [(1, 5, 2), (2, 3, 1), (3, 5, 2), (4, 0, 0), (5, 2, 1)],
    ),
    matching.exact_part_offers: (
        "*",
        [
            (1, 3, 2, 8.0),
            (3, 3, 2, 8.0),
            *[(item_id, 0, None, None) for item_id in (2, 4, 5)],
        ],
    ),
    catalog.embed_names: (
        "*",
        [("server", 1, vector(1, 0)), ("drive, Drive", 2, vector(0, 2))],
    ),
    catalog.product_suppliers: (
        "product_id, part_number, email",
        [
            (1, "AB-1", "a@x.example"),
            (2, "AB-1", "a@x.example"),
            (3, "ab 1", ""),
            (4, None, ""),
            (5, "", ""),
        ],
    ),
    catalog.duplicate_products: (
        "*",
        [(1, 2, 2, True), (2, 2, 2, False), (4, 5, 2, True), (5, 5, 2, False)],
    ),
    search.semantic_top_k: (
        "*",
        [
            ("server", *row)
            for row in [(1, 1, 1.0), (2, 2, 1.0), (3, 4, 1.0), (4, 3, 0.8)]
        ]
        + [
            ("drive, Drive", *row)
            for row in [(1, 3, 0.6), (2, 1, 0.0), (3, 2, 0.0), (4, 4, 0.0)]
        ],
    ),
    search.part_number_top_k: (
        "*",
        [(part, n, n, 1.0) for part in ("AB-1", "AB/1") for n in (1, 2, 3)],
    ),
    search.autofill_suggestions: (
        "lookup_id, match_rank, product_id, hybrid_score",
        [
            (1, 1, 1, 0.7),
            (1, 2, 2, 0.7),
            (1, 3, 4, 0.7),
            (1, 4, 5, 0.0),
            *[(3, n, n, 0.18) for n in (1, 2, 3)],
        ],
    ),
    search.similar_products: ("*", [(1, 2, 1.0), (1, 3, 0.86), (2, 3, 0.86)]),
    learning.cosine_similarity: (
        "*",
        [(1, 1, 1.0), (1, 3, 0.8), (1, 4, 1.0), (2, 4, 1.0), (3, 5, None)],
    ),
    learning.trigram_similarity: (
        "*",
        [(1, 1, 1.0), (1, 3, 1.0), (1, 4, None), (2, 4, 0.0), (3, 5, 0.0)],
    ),
    learning.hybrid_score: (
        "item_id, product_id, accepts, refusals, hybrid_score",
        [
            (1, 1, 2, 0, 1.0),
            (1, 3, 0, 1, 0.86),
            (1, 4, 0, 0, None),
            (2, 4, 0, 1, 0.7),
            (3, 5, 1, 0, None),
        ],
    ),
    learning.supplier_history: ("*", [(1, 2, 2, 0.75), (2, 1, 3, 0.4), (3, 0, 0, 0.5)]),
    learning.rerank_with_history: (
        "*",
        [
            (1, 1, 1, 0.75, 1.075),
            (1, 2, 2, 0.75, 1.075),
            (1, 3, 3, 0.4, 0.9),
            (2, 1, 4, 0.4, 0.74),
        ],
    ),
    reports.part_demand: (
        "*",
        [
            ("ab1", date(2026, 1, 1), 2, 2, 3, True),
            ("ab1", date(2026, 2, 1), 1, 1, 0, True),
        ],
    ),
    reports.daily_intake: (
        "*",
        [
            (date(2026, 1, 31), "processed", 3, 1, 0.75),
            (date(2026, 1, 31), None, 1, 0, 0.25),
            (None, "processed", 1, 1, 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(sample, tmp_path_factory):
    def replace_rows(table_name, table):
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in TABLES.get(table_name, [])
        ]
        return pa.Table.from_pylist(rows, table.schema)

    return sample.copy(tmp_path_factory.mktemp("shop"), replace_rows).folder


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(query, spark, shop):
    columns, expected_rows = EXPECTED[query]
    assert_same_rows(query(spark, shop).selectExpr(*columns.split(", ")), expected_rows)


def test_score_threshold_is_inclusive(spark, shop):
    grid_df = learning.tune_match_settings(spark, shop).where(
        "vector_pct = 70 AND threshold_pct >= 70"
    )
    expected_rows = [
        (70, 2, 2, 0, 0.5, 1.0),
        (80, 2, 1, 0, 2 / 3, 1.0),
        (90, 2, 0, 0, 1.0, 1.0),
    ]
    assert_same_rows(grid_df.drop("vector_pct"), expected_rows)
