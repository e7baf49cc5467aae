"""Tests that searching names as word-vector sums gives the same matches without storing or shuffling their vectors."""

import numpy as np
import pyarrow as pa
import pytest

from quotematch.functions.vectors import as_matrix, as_packed
from quotematch.operators.blocks import VectorBlock
from quotematch.operators.scoring import HybridSearch, MatchSettings
from quotematch.operators.word_sums import (
    SummedBlock,
    WordSums,
    pack_terms,
    materialize_embeddings,
)

DIMENSION = 48


def word_vectors() -> np.ndarray:
    """Return random word vectors. The first six are edge cases: zero, NaN, huge, tiny and two that nearly cancel."""
    vectors = np.random.default_rng(0).standard_normal((40, DIMENSION), np.float32)
    vectors[:4] *= np.float32([[0], [np.nan], [1e6], [1e-9]])
    vectors[4] = 1e-4 * vectors[4] - vectors[5]
    return vectors


def names(count: int, seed: int) -> WordSums:
    rng = np.random.default_rng(seed)
    word_bags = [[], [0], [1, 9], [2, 9], [3], [4, 5], [9] * 500, [*range(6, 40)] * 2]
    word_bags += [
        rng.integers(3, 40, rng.integers(1, 7)) for _ in range(count - len(word_bags))
    ]
    word_ids, word_counts = zip(
        *(np.unique(np.int64(bag), return_counts=True) for bag in word_bags)
    )
    offsets = np.cumsum([0, *map(len, word_ids)])
    return WordSums(
        pack_terms(np.concatenate(word_ids), np.concatenate(word_counts), offsets),
        word_vectors(),
    )


def part_words(count: int, seed: int) -> pa.Array:
    parts = pa.array([None, "", "  ab12 ", "  ab13 ", "  ab12   kit ", "  zx9 "])
    return parts.take(np.random.default_rng(seed).integers(0, len(parts), count))


def build_vector_block(table: pa.Table, vectors: np.ndarray) -> VectorBlock:
    return VectorBlock.of(
        table.append_column("embedding", as_packed(vectors, vectors.any(axis=1))),
        DIMENSION,
    )


def build_summed_block(table: pa.Table, sums: WordSums) -> SummedBlock:
    (block,) = SummedBlock.all_of(
        table.append_column("terms", sums.terms), sums.word_vectors
    )
    return block


@pytest.mark.parametrize(
    "settings",
    [
        MatchSettings(),
        MatchSettings(top_k=1),
        MatchSettings(top_k=50),
        MatchSettings(top_k=None),
        MatchSettings(threshold=-1.0),
        MatchSettings(vector_weight=0.0, part_number_weight=1.0),
    ],
)
def test_blockwise_word_sum_search_matches_single_block_vector_search(settings):
    def rank_matches(tables) -> list:
        matches = pa.concat_tables(tables).drop_columns("match_rank").to_pandas()
        matches = matches.sort_values(
            ["key", "boosted_score", "product_id"], ascending=[True, False, True]
        )
        return (
            matches.groupby("key")
            .head(settings.top_k or len(matches))
            .to_numpy()
            .tolist()
        )

    request_sums = names(600, seed=1)
    offer_vectors = names(900, seed=2)[:]
    ids = np.arange(900)[::-1]
    requests = pa.table(
        {
            "key": range(600),
            "part_words": part_words(600, 3),
            "region": ["", "X", "?"] * 200,
        }
    )
    offers = pa.table(
        {
            "product_id": ids,
            "part_words": part_words(900, 4),
            "origin": ["X", "Y"] * 450,
        }
    )
    offers = offers.append_column("boost", pa.array(ids % 3 * 0.05 - 0.05))
    request_block = build_summed_block(requests, request_sums)
    offer_blocks = [
        build_vector_block(offers[i : i + 100], offer_vectors[i : i + 100])
        for i in range(0, 900, 100)
    ]
    results = [
        table
        for block in offer_blocks
        for table in HybridSearch(settings, "key", block)(request_block)
    ]
    expected = rank_matches(
        HybridSearch(settings, "key", build_vector_block(offers, offer_vectors))(
            build_vector_block(requests, request_sums[:])
        )
    )
    assert request_block.table.serves(offer_blocks[0]) and len(expected) > 100
    assert rank_matches(results) == expected


def test_quantized_sums_upper_bound_cosines_with_few_dense_fallbacks(monkeypatch):
    block = build_summed_block(
        pa.table({"id": range(600)}), names(600, seed=1)
    ).with_vectors()
    other = build_vector_block(
        pa.table({"id": range(200)}), names(200, seed=2)[:]
    ).with_vectors()
    fallback_rows = []
    original_fn = block._rough_cosines
    monkeypatch.setattr(
        block,
        "_rough_cosines",
        lambda rows, _: fallback_rows.extend(rows) or original_fn(rows, other),
    )
    indices, other_indices, upper_bounds = map(
        np.concatenate, zip(*block.near_pairs(other))
    )
    overestimates = upper_bounds - block.cosines(indices, other, other_indices)
    assert len(indices) == len(block.rows) * len(other.rows)
    assert (
        0 <= overestimates.min()
        and overestimates.max() < 0.1
        and 5 <= len(fallback_rows) < 20
    )


def test_embeddings_materialized_from_terms_match_encoder_output(data):
    encoder = data.encoder
    texts_df = encoder.embed_text(data.items.select("name").distinct(), "name").toDF(
        "name", "expected"
    )
    result = materialize_embeddings(
        encoder.embed_as_terms(texts_df, "name"), encoder.broadcast_vectors
    ).toArrow()
    assert result["embedding"].is_null() == result["expected"].is_null()
    assert np.array_equal(
        as_matrix(result["embedding"], 768), as_matrix(result["expected"], 768)
    )
