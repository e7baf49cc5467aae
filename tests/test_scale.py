"""Tests for skew handling, partition balance on large tables, and physical query plans."""

import math

import pyarrow as pa
import pytest
from pyspark import Broadcast
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotematch.operators.blocks import TrigramSets, VectorBlock
from quotematch.operators.numbering import with_sequential_ids
from quotematch.operators.scoring import HybridSearch, MatchSettings
from quotematch.operators.skew import (
    anti_join,
    two_sided_salted_join,
    salted_join,
    prefilter_by_keys,
    sort_into_even_partitions,
)
from quotematch.operators.vector_join import bundle, in_one_cell, tile_join
from quotematch.queries import archive, bids, catalog, matching, search
from quotematch.session import TuningConfig, materialize
from tests.support import assert_same_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half the rows share one key and some keys are null."""
    return spark.range(400).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 97, 5)) AS key"
    )


def largest_partition_share(df):
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, lopsided, how, as_if_large
):
    lookup_df = spark.range(60).selectExpr("id % 50 AS key", "id AS value")
    assert_same_rows(
        salted_join(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert largest_partition_share(lopsided.join(lookup_df, "key", how)) > 0.5
        assert (
            largest_partition_share(salted_join(lopsided, lookup_df, ["key"], how))
            < 0.3
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_two_sided_salted_join_matches_plain_join_and_distributes_hot_key(
    lopsided, as_if_large
):
    right_df = lopsided.where("id < 100").withColumnRenamed("id", "other")
    joined_df = two_sided_salted_join(lopsided, right_df, ["key"])
    assert_same_rows(joined_df, lopsided.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_batch_keys_prefilter_large_log_without_shuffle(spark, capsys, request):
    log_df = spark.range(100_000)
    batch_df = spark.range(99_998, 100_002)
    assert_same_rows(
        prefilter_by_keys(log_df, batch_df, ["id"]), [(99_998,), (99_999,)]
    )
    assert "hashpartitioning" not in explain_plan(
        prefilter_by_keys(log_df, batch_df, ["id"]), capsys
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(anti_join(batch_df, log_df, ["id"]), [(100_000,), (100_001,)])


def test_sort_splits_hot_key_across_partitions(lopsided):
    assert (
        largest_partition_share(sort_into_even_partitions(lopsided, "key", "id")) < 0.25
    )


def test_sequential_ids_follow_sort_order_across_partitions(lopsided, capsys):
    numbered_df = with_sequential_ids(
        lopsided.dropna().withColumnRenamed("id", "n"), ["key", "n"], after=-3
    )
    sorted_rows = sorted((row.key, row.id) for row in lopsided.dropna().collect())
    assert_same_rows(
        numbered_df.select("id", "key", "n"),
        [(i, *r) for i, r in enumerate(sorted_rows, -2)],
    )
    assert "SinglePartition" not in explain_plan(numbered_df, capsys)


@pytest.mark.parametrize(
    "query",
    [
        *(archive.clean_body, archive.collect_attachments, archive.request_fields),
        *(bids.attach_region, bids.model_reply_items, bids.normalize_units),
        *(search.part_number_top_k, search.approx_part_number_pairs),
    ],
)
def test_text_processing_uses_no_python_udfs(query, run, capsys):
    plan = explain_plan(run(query), capsys)
    assert "Python" not in plan and "InArrow" not in plan


def test_matching_uses_only_equi_joins_and_limits_before_shuffle(
    data, as_if_large, capsys
):
    plan = explain_plan(data.matcher().match(data.items), capsys)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "FlatMapGroupsInArrow" in plan and "row_number(), 5, Partial" in plan


def test_catalog_is_broadcast_when_deduplicated_vectors_fit(spark, data, tables):
    vector_bytes = 4 * data.encoder.dimension
    spark.conf.set(
        TuningConfig.BROADCAST_BYTES.setting,
        len(tables["supplier_products"]) * vector_bytes,
    )
    try:
        matcher = data.matcher()
        assert isinstance(matcher.index.prepare(), Broadcast)
    finally:
        spark.conf.unset(TuningConfig.BROADCAST_BYTES.setting)
    expected = tables.sql("match_suppliers")
    assert_same_rows(matcher.match(data.items).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query, unread",
    [
        (archive.clean_body, "payload"),
        (archive.collect_attachments, "body_text"),
        (matching.region_candidates, "embedding"),
        (catalog.duplicate_products, "embedding"),
    ],
)
def test_unused_wide_columns_are_pruned(query, unread, run, capsys):
    scans = [
        line
        for line in explain_plan(run(query), capsys).splitlines()
        if "ReadSchema" in line
    ]
    assert scans and not any(unread in line for line in scans)


def test_region_counts_are_broadcast_only_when_measured_size_is_small(
    run, capsys, request
):
    small_plan = explain_plan(run(matching.region_candidates), capsys)
    assert (
        "BroadcastHashJoin" in small_plan
        and "SortMergeJoin" not in small_plan
        and small_plan.count("ReadSchema") == 2
    )
    request.getfixturevalue("as_if_large")
    assert "SortMergeJoin" in explain_plan(run(matching.region_candidates), capsys)


def test_collect_attachments_scans_payloads_once(spark, sample, capsys):
    assert (
        explain_plan(archive.collect_attachments(spark, sample.folder), capsys).count(
            "ReadSchema"
        )
        == 1
    )


def test_region_and_min_similarity_filters_prune_pairs_before_scoring():
    def build_block(angles, **columns):
        vectors = pa.array(
            [[math.cos(a), math.sin(a)] for a in angles], pa.list_(pa.float32())
        )
        return VectorBlock.of(pa.table(columns | {"embedding": vectors}), 2)

    def count_candidate_pairs(part_words, region, count=1):
        parts = pa.array([part_words] * count, pa.string())
        small_angles = [n / 1e5 for n in range(count)]
        requests = build_block(
            small_angles, key=range(count), part_words=parts, region=[region] * count
        )
        pairs = kernel.near_pairs(requests, TrigramSets(requests.rows["part_words"]))
        return sum(len(offer_indices) for _, offer_indices, _ in pairs)

    angles = [math.acos(cosine) for cosine in (0.9, 0.5, 0.4)] * 2
    offers = build_block(
        angles,
        product_id=range(6),
        part_words=["  a "] * 6,
        origin=[*"XXXYYY"],
        boost=[0.0] * 6,
    )
    kernel = HybridSearch(MatchSettings(), "key", offers)
    assert [count_candidate_pairs("  a ", region) for region in ("", "X", "Z")] == [
        4,
        2,
        0,
    ]
    assert [count_candidate_pairs(None, region) for region in ("", "X", "Z")] == [
        2,
        1,
        0,
    ]
    assert [
        count_candidate_pairs("  a ", region, 500) for region in ("", "Y", "Z")
    ] == [2000, 1000, 0]


def test_tile_join_emits_all_pairs_of_skewed_tile_without_buffering(spark):
    def kernel(index_block):
        def iter_pairs(probe_block):
            baseline_bytes = pa.total_allocated_bytes()
            for probe_indices, _, _ in probe_block.near_pairs(index_block):
                allocated_bytes = pa.repeat(
                    pa.total_allocated_bytes() - baseline_bytes, len(probe_indices)
                )
                yield pa.table(
                    {
                        "id": probe_block.rows["id"].take(probe_indices),
                        "held": allocated_bytes,
                    }
                )

        return iter_pairs

    vectors_df = spark.range(2_000).selectExpr("id", "array(1F, 0F) AS embedding")
    bundles_df = materialize(bundle(in_one_cell(vectors_df), 2))
    pairs_df = tile_join(
        bundles_df, bundles_df, kernel, StructType.fromDDL("id bigint, held bigint"), 2
    )
    pair_count, peak_bytes = pairs_df.select(F.count("*"), F.max("held")).first()
    assert pair_count == 2_000**2 and peak_bytes < 16 * pair_count / 3
