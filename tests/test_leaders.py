"""Tests that hybrid search tracks each request's running top-k scores across catalog blocks."""

import numpy as np
import pyarrow as pa

from quotematch.operators.blocks import TrigramSets, VectorBlock
from quotematch.operators.scoring import HybridSearch, MatchSettings


def block(cosines: list[float], **columns) -> VectorBlock:
    vectors = np.float32([[cosine, np.sqrt(1 - cosine**2)] for cosine in cosines])
    rows = pa.table(columns | {"part_words": ["  a "] * len(cosines)})
    return VectorBlock(rows, vectors, np.arange(len(cosines)))


def test_later_block_returns_only_matches_that_beat_or_tie_running_top_k():
    def search_block(product_ids: list[int], cosines: list[float]) -> list[int]:
        offers = block(
            cosines, product_id=product_ids, origin=["X"] * 2, boost=[0.0] * 2
        )
        tables = HybridSearch(MatchSettings(top_k=2), "key", offers)(request)
        return [
            product_id
            for table in tables
            for product_id in table["product_id"].to_pylist()
        ]

    request = block([1.0], key=[0], region=[""])
    assert search_block([7, 8], [0.9, 0.8]) == [7, 8]
    assert search_block([5, 6], [0.7, 0.6]) == []
    assert search_block([3, 4], [0.7, 0.8]) == [4]
    assert search_block([1, 2], [0.85, 0.95]) == [2]


def test_duplicate_offers_do_not_inflate_candidate_pairs():
    timestamps = [30, 10, 20, 5, *range(30, 126)]
    offers = block([1.0], product_id=[0], origin=["X"], boost=[0.0])
    rows = offers.rows.take([0] * 100).set_column(0, "product_id", pa.array(range(100)))
    rows = rows.append_column("offered_at", pa.array(timestamps))
    duplicates = VectorBlock(rows, offers.vectors, np.zeros(100, int))
    requests = block(
        [1.0] * 5, key=range(5), region=[""] * 5, as_of=[0, 5, 10, 25, 200]
    )
    search = HybridSearch(MatchSettings(top_k=2), "key", duplicates)
    actual = pa.concat_tables(search(requests)).to_pydict()
    expected = [(1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (4, 0), (4, 1)]
    assert list(zip(actual["key"], actual["product_id"], strict=True)) == expected
    pairs = search.near_pairs(requests, TrigramSets(requests.rows["part_words"]))
    assert sum(len(offer) for _, offer, _ in pairs) == 5 * 4
    assert duplicates.subset(np.arange(4)).vectors is duplicates.vectors
