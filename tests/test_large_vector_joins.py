"""Tests for vector joins too large to broadcast: identical results, bounded memory and no per-block copies."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from quotematch.functions.vectors import (
    as_lists,
    as_matrix,
    as_packed,
    row_cosine_similarities,
)
from quotematch.operators import quoting, vector_sums
from quotematch.operators.blocks import VectorBlock
from quotematch.operators.search import semantic_top_k
from quotematch.operators.stripes import coalesce_batches, is_arrow_readable
from quotematch.queries import search
from quotematch.session import TuningConfig, materialize
from tests.support import assert_same_rows


@pytest.fixture
def in_several_stripes(spark, data):
    """Lower the size limits so the sample catalog spans several stripes of several blocks each."""
    # Broadcast the vocabulary before lowering the broadcast threshold.
    data.encoder.embed_text(data.items, "name")
    settings = {
        TuningConfig.BROADCAST_BYTES.setting: 20_000,
        TuningConfig.BLOCK_BYTES.setting: 120_000,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def count_scanned_stripes(df: DataFrame, capsys) -> int:
    """Count the stripes the query plan scans against its probes, or return 0 if it shuffles tiles."""
    df.explain()
    plan = capsys.readouterr().out
    return (
        0
        if "FlatMapGroupsInArrow" in plan
        else len(re.findall(r"MapInArrow compare\(.*members", plan))
    )


def measure_peak_bytes(action) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def random_vectors(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((count, 768), np.float32)


def test_catalog_larger_than_one_block_is_not_broadcast(spark, data):
    spark.conf.set(TuningConfig.BLOCK_BYTES.setting, 200_000)
    try:
        assert isinstance(data.matcher().index.prepare(), DataFrame)
    finally:
        spark.conf.unset(TuningConfig.BLOCK_BYTES.setting)


def test_spark_only_filesystem_is_not_arrow_readable(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.scratch.link./mounted", tmp_path.as_uri()
    )
    assert is_arrow_readable(spark, f"{tmp_path}/with space")
    assert not is_arrow_readable(spark, "viewfs://scratch/mounted/index")


def test_coalesce_batches_preserves_all_rows():
    batches = [pa.record_batch({"id": np.arange(size)}) for size in (0, 3, 3, 0, 9, 1)]
    assert [len(table) for table in coalesce_batches(batches, 5 * 8)] == [6, 9, 1]


def test_packed_vectors_round_trip_without_per_row_copies():
    matrix = random_vectors(1_000)
    valid_mask = np.arange(1_000) % 7 > 0
    assert (
        as_matrix(as_packed(matrix, valid_mask)[5:], 768)
        == (matrix * valid_mask[:, None])[5:]
    ).all()
    assert (as_matrix(as_packed(matrix, valid_mask)[8:12], 768) == matrix[8:12]).all()
    assert as_matrix(as_packed(matrix[:0], valid_mask[:0]), 768).shape == (0, 768)
    assert (
        measure_peak_bytes(
            lambda: as_matrix(as_packed(matrix, np.ones(1_000, bool)), 768)
        )
        < matrix.nbytes / 10
    )


def test_products_are_not_replicated_per_trigram(
    run, tables, in_several_stripes, capsys
):
    pairs = run(search.similar_products)
    assert count_scanned_stripes(pairs, capsys) > 1
    assert_same_rows(pairs, tables.sql("similar_products"))


@pytest.mark.parametrize("lopsided", [False, True])
def test_high_threshold_skips_full_matmul_without_losing_pairs(lopsided, monkeypatch):
    vectors = random_vectors(400)
    if lopsided:
        # These vectors have uninformative leading dimensions, so they require the full matrix product.
        vectors[::50, :400] = 0
    else:
        monkeypatch.delattr(VectorBlock, "_rough_cosines")
    noisy = (
        vectors
        + random_vectors(400, seed=1)
        * np.linspace(0, 1.5, 400, dtype=np.float32)[:, None]
    )
    left, right = (
        VectorBlock(pa.table({"id": range(400)}), v, np.arange(400))
        for v in (vectors, noisy)
    )
    cosines = vectors.astype(float) @ noisy.T / np.outer(left.lengths, right.lengths)
    matched = np.zeros_like(cosines, bool)
    for left_idx, right_idx, _ in left.near_pairs(right, 0.78):
        matched[left_idx, right_idx] = True
    assert (
        100 < matched.sum() < 300 and (matched == (cosines >= 0.78 - left.slack)).all()
    )


def test_partial_sums_do_not_copy_entire_batch():
    matrix = random_vectors(20_000)
    keys = np.arange(20_000) % 3
    table = pa.table(
        {"key": keys, "weight": keys + 1, "embedding": as_packed(matrix, keys >= 0)}
    )
    partials = []
    peak_bytes = measure_peak_bytes(
        lambda: partials.extend(
            vector_sums._iter_partial_sums(table, "key", 768, as_units=True)
        )
    )
    totals = pa.concat_tables(partials)
    actual = vector_sums._unpack_totals(totals, 768)[totals["key"].to_numpy() == 0].sum(
        axis=0
    )
    assert np.allclose(
        actual,
        (matrix / np.linalg.norm(matrix, axis=1)[:, None])[::3].sum(axis=0),
        atol=1e-4,
    )
    assert peak_bytes < matrix.nbytes and len(totals) < len(partials) + 3


def test_cosine_similarities_do_not_copy_entire_batch():
    matrix = random_vectors(20_000)
    valid_mask = np.arange(20_000) % 9 > 0
    packed = as_packed(matrix, valid_mask)
    lists = as_lists(-matrix, valid_mask)
    assert row_cosine_similarities(packed, lists, 768).to_pylist() == [
        pytest.approx(-1) if valid else None for valid in valid_mask
    ]
    assert (
        measure_peak_bytes(lambda: row_cosine_similarities(packed, lists, 768))
        < matrix.nbytes / 2
    )


def test_supplier_leads_avoids_tile_shuffle(data, tables, in_several_stripes, capsys):
    leads = quoting.supplier_leads(data.items, data.matcher())
    assert count_scanned_stripes(leads, capsys) > 1
    assert_same_rows(leads, tables.sql("supplier_leads"))


def test_draft_quotes_avoids_tile_shuffle(data, tables, in_several_stripes, capsys):
    quotes = quoting.draft_quotes(data.items, data.matcher())
    assert count_scanned_stripes(quotes, capsys) > 1
    assert_same_rows(quotes, tables.sql("draft_quotes"))


def test_semantic_top_k_ranks_across_all_stripes(
    data, tables, in_several_stripes, capsys
):
    nearest = semantic_top_k(data.items, data.products, data.encoder)
    assert count_scanned_stripes(nearest, capsys) > 1
    assert_same_rows(nearest, tables.sql("semantic_top_k"))
