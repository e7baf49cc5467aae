"""Tests for matcher rules, settings and encoders, using small synthetic vectors."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotematch.functions.trigrams import trigram_similarity
from quotematch.operators.blocks import TrigramSets
from quotematch.operators.embedding import SentenceModelEncoder, WordVectorEncoder
from quotematch.operators.matching import Matcher
from quotematch.operators.part_numbers import part_number_top_k
from quotematch.operators.scoring import MatchSettings
from quotematch.schemas import REQUEST_ITEMS, SUPPLIER_PRODUCTS, SUPPLIERS, WORD_VECTORS
from quotematch.sources.tables import create_literal_df
from tests.brute_force.catalog import Catalog, Vocabulary, likeness, words
from tests.support import assert_same_rows, to_tuples

ONE_SUPPLIER = [{"id": 1, "name": "Only supplier", "email": ""}]


def match(spark, items, products, vocabulary, **settings):
    dimension = len(vocabulary[0]["embedding"])
    matcher = Matcher(
        create_literal_df(
            spark,
            [{"supplier_id": 1, "origin": "X"} | p for p in products],
            SUPPLIER_PRODUCTS.ddl,
        ),
        create_literal_df(spark, ONE_SUPPLIER, SUPPLIERS.ddl),
        WordVectorEncoder(
            create_literal_df(spark, vocabulary, WORD_VECTORS.ddl), dimension
        ),
        MatchSettings(**settings),
    )
    return matcher.match(create_literal_df(spark, items, REQUEST_ITEMS.ddl))


def test_trigram_similarity_matches_known_values(spark):
    cases = [
        ("word", "two words", 4 / 11),
        ("AB-100-X", "x ab 100", 1.0),
        ("AB-100-X", "AB-101-X", 7 / 11),
        ("AB-100-X", "AB100X", 3 / 13),
        ("--", "--", 0.0),
        (None, None, 0.0),
        ("", None, None),
    ]
    pairs_df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    assert_same_rows(
        pairs_df.withColumn("score", trigram_similarity(F.col("a"), F.col("b"))), cases
    )


TEXTS_STRATEGY = st.lists(st.text("abé1𝐀- ", max_size=12), min_size=1, max_size=6)


@given(TEXTS_STRATEGY, TEXTS_STRATEGY)
def test_trigram_sets_compute_exact_similarity_and_valid_upper_bound(left, right):
    def build_sets(texts):
        return TrigramSets(
            pa.chunked_array([["  " + "  ".join(words(t)) + " " for t in texts]])
        )

    left_indices, right_indices = np.indices((len(left), len(right))).reshape(2, -1)
    expected = [
        likeness(left_text, right_text) for left_text in left for right_text in right
    ]
    assert (
        build_sets(left)
        .similarity(left_indices, build_sets(right), right_indices)
        .tolist()
        == expected
    )
    assert (
        build_sets(left).upper_bound(left_indices, build_sets(right), right_indices)
        >= expected
    ).all()


def test_matching_rules_produce_expected_ranks_and_scores(spark):
    def unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    products = [
        {"id": 1, "embedding": unit_vector(0.85), "part_number": "A"},
        {"id": 2, "embedding": unit_vector(0.86), "part_number": "B"},
        {"id": 3, "embedding": unit_vector(1), "part_number": None},
        {"id": 4, "embedding": [0, 0], "part_number": "A"},
        {"id": 5, "embedding": unit_vector(1), "part_number": "A", "supplier_id": 2},
        *(
            {"id": n, "embedding": unit_vector(0.5), "part_number": "C", "origin": "Y"}
            for n in range(16, 9, -1)
        ),
    ]
    items = [
        {"item_id": 1, "name": "Word"},
        {"item_id": 2, "name": "word", "part_number": "a", "delivery_region": ""},
        {"item_id": 3, "name": "word", "part_number": "c", "delivery_region": "Y"},
        {"item_id": 4, "name": "word", "part_number": "c", "delivery_region": "y"},
        {"item_id": 5, "name": "unknown", "part_number": "a"},
    ]
    matches_df = match(
        spark, items, products, [{"word": "word", "embedding": [3.0, 0.0]}]
    )
    expected = [(1, 1, 3, 0.7), (1, 2, 2, 0.602), (2, 1, 1, 0.895), (2, 2, 2, 0.602)]
    expected += [(3, rank, 9 + rank, 0.65) for rank in range(1, 6)]
    assert_same_rows(
        matches_df.select("item_id", "match_rank", "product_id", "score"), expected
    )


@pytest.mark.parametrize(
    "weights, threshold, top_k",
    [((0.7, 0.3), 0.7, 3), ((0, 1), 0.5, 2), ((1, 0), -1, 1), ((2, 0.5), 1, None)],
)
def test_matcher_agrees_with_brute_force_across_settings(
    spark, weights, threshold, top_k
):
    rng = random.Random(3)

    def random_vector():
        # Differences far below float32 precision must still affect ranking and threshold checks.
        return [
            float(np.float32(rng.randint(-1, 1) + rng.randint(0, 2) * 1e-4))
            for _ in range(3)
        ]

    def random_part_number():
        return rng.choice((None, "", "-".join(rng.choices(("ab", "abc", "10"), k=2))))

    vocabulary = [{"word": word, "embedding": random_vector()} for word in "abcdefgh"]
    products = [
        {
            "id": n,
            "supplier_id": 1,
            "embedding": random_vector(),
            "part_number": random_part_number(),
            "origin": "XY"[n % 2],
        }
        for n in range(400)
    ]
    items = [
        {
            "item_id": n,
            "name": " ".join(rng.choices("abcdefghi", k=n % 3)),
            "part_number": random_part_number(),
        }
        | {"delivery_region": rng.choice((None, "X"))}
        for n in range(90)
    ]
    catalog = Catalog(products, ONE_SUPPLIER, Vocabulary(vocabulary))
    expected = [
        (item_id, product_id, float(score))
        for item_id, *request in map(dict.values, items)
        for score, product_id, _ in catalog.matches(*request, weights, threshold, top_k)
    ]
    settings = dict(zip(("vector_weight", "part_number_weight"), weights, strict=True))
    matches_df = match(
        spark, items, products, vocabulary, **settings, threshold=threshold, top_k=top_k
    )
    assert len(expected) > 20
    assert_same_rows(
        matches_df.select("item_id", "product_id", "hybrid_score"), expected
    )


def test_embedding_dimension_mismatch_raises(spark, at_any_size):
    items = [{"item_id": 1, "name": "a"}]
    vocabulary = [{"word": "a", "embedding": [1.0, 0.0]}]
    with pytest.raises(Exception, match="3 elements instead of 2"):
        match(spark, items, [{"id": 1, "embedding": [1.0] * 3}], vocabulary).collect()


@pytest.mark.parametrize("settings", [{"vector_weight": -0.1}, {"top_k": 0}])
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        MatchSettings(**settings)


def test_sentence_encoder_deduplicates_texts_and_skips_nulls(spark):
    class FakeModel:
        def encode(self, texts):
            assert len(texts) == len(set(texts))
            return [[len(text), text.count("a")] for text in texts]

    names_df = spark.createDataFrame(
        enumerate(["banana"] * 40 + ["", None, "é"]), "n int, name string"
    )
    encoded_df = SentenceModelEncoder(FakeModel, dimension=2).embed_text(
        names_df, "name"
    )
    expected = [
        (n, t, FakeModel().encode([t])[0] if t else None)
        for n, t in to_tuples(names_df)
    ]
    assert_same_rows(
        encoded_df.selectExpr("n", "name", "CAST(embedding AS array<int>)"), expected
    )
    with pytest.raises(Exception, match="do not have 768 elements"):
        SentenceModelEncoder(FakeModel).embed_text(names_df, "name").collect()


def test_part_number_top_k_handles_many_products_with_shared_prefix(spark, as_if_large):
    products = [
        {"id": n, "part_number": f"ACME-RACK-UNIT-{n * 7 % 150}"} for n in range(200)
    ]
    items = [
        {"part_number": f"acme rack unit {n}"}
        for n in ("7", "77", "141", "999", "", "x y z")
    ]
    expected = []
    for part_number in (item["part_number"] for item in items):
        scored = sorted(
            (-round(likeness(part_number, p["part_number"]), 9), p["id"])
            for p in products
        )
        expected += [
            (part_number, rank, product_id, -s)
            for rank, (s, product_id) in enumerate(scored[:5], 1)
            if s <= -0.6
        ]
    matches_df = part_number_top_k(
        create_literal_df(spark, items, REQUEST_ITEMS.ddl),
        create_literal_df(spark, products, SUPPLIER_PRODUCTS.ddl),
    )
    assert_same_rows(matches_df, expected)
