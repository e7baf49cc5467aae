"""Near-duplicate clustering using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so any number of exact duplicates becomes one node. Two
fingerprints within the Hamming radius agree on at least one of a few bit masks, so they are
sharded by their masked bits and compared only within a shard. Each shard becomes one BK-tree, or
several size-bounded trees if it is oversized. Each tree is probed locally with its own members.
The trees of an oversized shard are also joined to the shard's other members, by broadcast if they
are small enough and by shuffle otherwise. The full set of trees is never broadcast, as that would
collect every fingerprint on one machine.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotematch.llm import bk_tree
from quotematch.llm.corpus import (
    as_bytes,
    deduplicate_by_id,
    split_batches_by_bytes,
    anti_join_docs,
)
from quotematch.operators.components import connected_components, build_spanning_stars
from quotematch.operators.skew import (
    broadcast_if_small,
    salted_join,
    broadcast_or_salted_join,
    repartition_across_cores,
)
from quotematch.session import materialize

_HASH_SEED = 42
_FINGERPRINT_BITS = 64

# Maximum number of bit blocks per mask; the number of masks grows combinatorially beyond this.
_MAX_MASK_BLOCKS = 3


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            buffer = b"".join(
                _compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(buffer, np.int64),
                }
            )

    return as_bytes(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def build_shard_masks(num_shards: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` agree on at least one.

    The bits are split into `radius + n` blocks, so at least `n` blocks must match. A larger corpus
    uses a larger `n`, so that the masked bits have enough distinct values for `num_shards` shards.
    """
    for blocks_per_mask in range(1, _MAX_MASK_BLOCKS + 1):
        num_blocks = radius + blocks_per_mask
        if 2 ** (_FINGERPRINT_BITS // num_blocks * blocks_per_mask) >= num_shards:
            break
    blocks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_bk_trees(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return one row per BK-tree: its `shard`, its index (`piece`) out of the shard's `pieces`, and its arrays."""
    num_shards = max(math.ceil(2 * nodes.count() / tree_size), 1)
    shard_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), num_shards)
        + mask_idx * num_shards
        for mask_idx, mask in enumerate(build_shard_masks(num_shards, radius))
    ]
    members = nodes.select(
        "node", "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
    )
    oversized_shards = (
        members.groupBy("shard")
        .agg(F.ceil(F.count("*") / tree_size).alias("pieces"))
        .where("pieces > 1")
    )
    grouped = (
        broadcast_or_salted_join(members, oversized_shards, ["shard"], "left")
        .fillna(1, ["pieces"])
        .groupBy("shard", "pieces", F.pmod(F.xxhash64("node"), "pieces").alias("piece"))
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "fingerprint"))).alias(
                "members"
            )
        )
        .selectExpr(
            "shard",
            "pieces",
            "piece",
            "members.node AS nodes",
            "members.fingerprint AS fingerprints",
        )
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = [
                bk_tree.build_bk_tree(row.values.to_numpy())
                for row in batch["fingerprints"]
            ]
            yield batch.append_column(
                "parents", pa.array(parents, pa.list_(pa.int64()))
            )

    return grouped.mapInArrow(
        build_trees,
        "shard bigint, pieces bigint, piece bigint, nodes array<bigint>, "
        "fingerprints array<bigint>, parents array<bigint>",
    )


def _find_edges(trees: DataFrame, radius: int) -> DataFrame:
    """Return edges with the same connectivity as all pairs within `radius`, at most one per node per search."""

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                nodes, fingerprints, parents, probe_nodes, probes = (
                    cell.values.to_numpy() for cell in row
                )
                probe_idx, match_idx = bk_tree.search(
                    fingerprints, parents, probes, radius
                )
                yield build_spanning_stars(
                    pa.table(
                        {"seeker": probe_nodes[probe_idx], "node": nodes[match_idx]}
                    )
                )

    self_searches = trees.selectExpr("*", "nodes AS seekers", "fingerprints AS probes")
    cross_probes = self_searches.where("piece > 0").selectExpr(
        "shard",
        "piece AS home",
        "explode(sequence(0, piece - 1)) AS piece",
        "seekers",
        "probes",
    )
    target_trees = broadcast_if_small(trees.where("piece < pieces - 1"))
    cross_searches = repartition_across_cores(
        cross_probes, "shard", "home", "piece"
    ).join(target_trees, ["shard", "piece"])
    columns = ["nodes", "fingerprints", "parents", "seekers", "probes"]
    searches = (
        repartition_across_cores(self_searches, "shard", "piece")
        .select(columns)
        .union(cross_searches.select(columns))
    )
    return searches.mapInArrow(search_trees, "node bigint, lower bigint")


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tree_size: int = 1024
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of unique `doc_id`s and their `fingerprint`s.

    `component_id` is the smallest id in the connected component, where edges link fingerprints
    within Hamming distance `radius`. `tree_size` affects performance but not the result.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("count")
        )
    )
    edges = materialize(
        _find_edges(materialize(_build_bk_trees(nodes, radius, tree_size)), radius)
    )
    components = nodes.join(
        connected_components(edges).hint("merge"), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return salted_join(fingerprints, components, ["fingerprint"], counts=nodes).select(
        "doc_id", "fingerprint", "component_id"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, the signed 64-bit `fingerprint`, and `component_id`, the smallest id in its cluster.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, after ASCII lowercasing; ties give 0. A text shorter than a shingle counts as one
    shingle, and long texts are not truncated. Null and empty texts have fingerprint 0 and share a
    cluster. Rows with a null id are dropped, documents are deduplicated by id, other columns are
    ignored, and empty input returns an empty result.
    """
    return cluster_fingerprints(
        materialize(_compute_fingerprints(deduplicate_by_id(docs), shingle_words)),
        radius,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each `group_near_duplicates` cluster, with all its columns."""
    docs = deduplicate_by_id(docs)
    groups = group_near_duplicates(docs, shingle_words, radius)
    return anti_join_docs(docs, groups.where("doc_id != component_id"))
