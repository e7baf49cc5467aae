"""Tests for the shuffle, storage and memory costs of matching when the catalog is too large to broadcast."""

import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from quotematch.operators import cover, quoting, reviews
from quotematch.operators.matching import distinct_requests, request_key
from quotematch.schemas import ITEM_MATCHES, REQUEST_ITEMS
from quotematch.session import TuningConfig, materialize
from quotematch.streaming.catalog import stream_match_items
from quotematch.streaming.landing import stream_table
from tests.support import assert_same_rows


@pytest.fixture
def large_catalog(spark, data):
    """Lower the broadcast limits so the sample catalog is searched in chunks and would fill dozens of them."""
    # Broadcast the vocabulary before lowering the limits.
    data.encoder.embed_text(data.items, "name")
    settings = {
        TuningConfig.BROADCAST_BYTES.setting: 500,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plans(monkeypatch, capsys):
    """Provide a function that returns the plans of all intermediate Parquet writes, then a DataFrame's own plan."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        original_write(writer, *args)

    def collect_plans(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return collect_plans


def test_shuffled_matches_per_request_stay_bounded_for_large_catalog(
    data, tables, large_catalog, plans
):
    selected_df = quoting.auto_select_matches(data.items, data.matcher(top_k=1))
    assert 1 < len(re.findall(r"MapInArrow compare\(", plans(selected_df))) <= 4
    assert_same_rows(selected_df, tables.sql("auto_select_matches"))


def test_streaming_does_not_shuffle_full_item_rows(
    spark, data, tables, store, tmp_path, large_catalog, plans
):
    landing_dir = str(tmp_path / "landing")
    data.items.union(data.items).write.parquet(landing_dir)
    stream_match_items(
        stream_table(spark, landing_dir, REQUEST_ITEMS), store, data.matcher()
    ).awaitTermination()
    assert not re.search(r"Exchange .*requested_at", plans(store.read(ITEM_MATCHES)))
    assert_same_rows(store.read(ITEM_MATCHES), tables.sql("match_suppliers"))


def test_supplier_cover_counts_items_without_extra_shuffle(
    data, tables, large_catalog, plans
):
    cover_df = cover.compute_supplier_cover(data.items, data.matcher())
    assert plans(cover_df).count("Exchange hashpartitioning(item_id") == 1
    matched_ids = tables.sql("match_suppliers")["item_id"].unique()
    assert sum(row.new_items for row in cover_df.collect()) == len(matched_ids)


def test_request_keys_are_unique_and_16_bytes(data):
    keys = [
        bytes(row.request_key)
        for row in distinct_requests(data.items).select(request_key()).collect()
    ]
    assert len(set(keys)) == len(keys) and set(map(len, keys)) == {16}


def test_rerank_with_history_avoids_join_on_product_id(
    data, tables, large_catalog, plans
):
    ranked_df = reviews.rerank_with_history(
        data.items, data.products, data.suppliers, data.reviews, data.encoder
    )
    assert not re.search(r"Join \[product_id", plans(ranked_df))
    assert_same_rows(ranked_df, tables.sql("rerank_with_history"))


def test_requests_are_not_sorted_before_search_repartitions_them(
    data, tables, large_catalog, plans
):
    unmatched_df = quoting.unmatched_items(data.items, data.matcher(top_k=1))
    assert "rangepartitioning(name" not in plans(unmatched_df)
    assert_same_rows(unmatched_df, tables.sql("unmatched_items"))


def test_matching_without_top_k_shuffles_by_item_id_once(
    data, tables, large_catalog, plans
):
    pairs_df = data.matcher(top_k=None).match(data.items, details=False)
    expected = tables.sql("score_threshold")
    assert plans(pairs_df).count("Exchange hashpartitioning(item_id") == 1
    assert_same_rows(pairs_df.select(expected.column_names), expected)


def test_nest_matches_aggregates_only_after_shuffle(data, tables, large_catalog, plans):
    nested_df = quoting.nest_matches(data.items, data.matcher())
    assert not re.search(
        r"Exchange hashpartitioning\(request_key.*\n.*partial_collect_list",
        plans(nested_df),
    )
    assert_same_rows(nested_df, tables.sql("nest_matches"))
