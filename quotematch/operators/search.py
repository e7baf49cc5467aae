"""Semantic search and prefix autocomplete over the product catalog."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotematch.functions.text import null_to_empty
from quotematch.functions.trigrams import pad_words
from quotematch.operators.blocks import (
    TrigramSets,
    VectorBlock,
    top_k_indices,
    expand_ranges,
    split_by_size,
    round_scores,
    sorted_distinct,
)
from quotematch.operators.catalog import join_product_suppliers, filter_known_suppliers
from quotematch.operators.embedding import Encoder, embed_probes, summed_vectors
from quotematch.operators.matching import join_product_attributes
from quotematch.operators.scoring import DEFAULT_SETTINGS, MatchSettings
from quotematch.operators.skew import salted_join, repartition_across_cores
from quotematch.operators.vector_join import (
    Kernel,
    Search,
    VectorIndex,
    choose_cell_count,
)

# When the catalog is too large to broadcast, products are indexed by prefixes of these lengths,
# and each query is routed by the longest of them that does not exceed its own length.
_PREFIX_LENGTHS = (12, 4, 1)


def semantic_top_k(
    items: DataFrame, products: DataFrame, encoder: Encoder, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` nearest products by embedding for each distinct item `name`."""
    names = embed_probes(
        encoder, repartition_across_cores(items.select("name").distinct()), "name"
    )
    index = VectorIndex(
        products.selectExpr("id AS product_id", "embedding"), encoder.dimension
    )
    return index.nearest(
        names, "name", top_k, word_vectors=summed_vectors(encoder)
    ).select("name", "match_rank", "product_id", "vector_similarity")


def _to_utf8_array(*columns: pa.ChunkedArray) -> np.ndarray:
    texts = [
        text for column in columns for text in column.cast(pa.binary()).to_pylist()
    ]
    return np.array(texts, object)


def _completion_kernel(settings: MatchSettings) -> Kernel:
    """Build a kernel that finds each query's prefix matches by binary search and scores them."""

    def kernel(products: VectorBlock) -> Search:
        products = products.lowest_copies(
            ["name", "part_number"], "product_id", settings.top_k
        )
        product_ids = products.rows["product_id"].to_numpy()
        product_trigrams = TrigramSets(products.rows["part_words"])
        terms = _to_utf8_array(products.rows["name"], products.rows["part_number"])
        order = np.argsort(terms)
        terms, num_products = terms[order], max(len(product_ids), 1)

        def search(queries: VectorBlock) -> Iterator[pa.Table]:
            prefixes = _to_utf8_array(queries.rows["text"])
            query_trigrams = TrigramSets(queries.rows["part_words"])
            starts = np.searchsorted(terms, prefixes)
            sizes = (
                np.searchsorted(terms, prefixes + np.array(b"\xff", object)) - starts
            )
            for batch in split_by_size(sizes):
                row_idx, term_idx = expand_ranges(starts[batch], sizes[batch])
                pair_keys = sorted_distinct(
                    batch[row_idx] * num_products + order[term_idx] % num_products
                )
                query_idx, product_idx = divmod(pair_keys, num_products)
                cosine = queries.cosines(query_idx, products, product_idx)
                pn_score = query_trigrams.similarity(
                    query_idx, product_trigrams, product_idx
                )
                score = round_scores(settings.weigh(cosine, pn_score))
                top_idx, rank = top_k_indices(
                    query_idx, score, product_ids[product_idx], settings.top_k
                )
                yield pa.table(
                    {
                        "text": queries.rows["text"].take(query_idx[top_idx]),
                        "product_id": product_ids[product_idx[top_idx]],
                        "hybrid_score": score[top_idx],
                        "match_rank": rank,
                    }
                )

        return search

    return kernel


def autofill_suggestions(
    lookups: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    encoder: Encoder,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top products whose name or part number starts with each lookup's text.

    Products are ranked by hybrid score with no threshold. A missing score component counts as 0.
    """
    queries = lookups.select("lookup_id", F.trim(F.lower("typed_text")).alias("text"))
    queries = queries.where(F.col("text") != "")
    texts = repartition_across_cores(queries.select("text").distinct()).withColumn(
        "part_words", pad_words("text")
    )
    catalog = filter_known_suppliers(products, suppliers).select(
        F.col("id").alias("product_id"),
        F.lower(null_to_empty("name")).alias("name"),
        F.lower(null_to_empty("part_number")).alias("part_number"),
        pad_words("part_number").alias("part_words"),
        "embedding",
    )
    get_cell_count = cache(lambda: choose_cell_count(products))

    def prefix_cell(column: str, length: int) -> Column:
        cell_id = F.pmod(
            F.xxhash64(F.substring(column, 1, length)), F.lit(get_cell_count())
        )
        return F.when(F.length(column) >= length, cell_id)

    def assign_product_cells(df: DataFrame) -> DataFrame:
        cell_ids = [
            prefix_cell(column, n)
            for column in ("name", "part_number")
            for n in _PREFIX_LENGTHS
        ]
        return df.withColumn(
            "cells", F.array_distinct(F.array_compact(F.array(*cell_ids)))
        )

    def assign_query_cells(df: DataFrame) -> DataFrame:
        longest_prefix_cell = F.coalesce(
            *(prefix_cell("text", length) for length in _PREFIX_LENGTHS)
        )
        return df.withColumn("cells", F.array(longest_prefix_cell))

    index = VectorIndex(catalog, encoder.dimension, assign_product_cells)
    schema = StructType.fromDDL(
        "text string, product_id bigint, hybrid_score double, match_rank int"
    )
    probes = encoder.embed_text(texts, "text", packed=True)
    matches = index.search(
        probes, _completion_kernel(settings), schema, assign_query_cells
    )
    order = [F.desc("hybrid_score"), "product_id"]
    ranked = index.merge_ranks(matches, "text", order, settings.top_k)
    suggestions = join_product_attributes(
        ranked, join_product_suppliers(products, suppliers)
    )
    return salted_join(queries, suggestions, ["text"]).select(
        "lookup_id",
        "match_rank",
        "product_id",
        "product_name",
        "part_number",
        "supplier_name",
        "email",
        "price",
        "origin",
        "hybrid_score",
    )
