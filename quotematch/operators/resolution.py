"""Entity resolution: match the catalog against itself to find differently worded duplicates.

Products with the same embedding and part number words form a *variant*. Only variants are
compared, so exact duplicates add no cost until the results are expanded back to products.
"""

import math
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotematch.functions.text import normalize_part_number
from quotematch.functions.trigrams import pad_words
from quotematch.operators.components import connected_components
from quotematch.operators.frames import prefix_columns
from quotematch.operators.part_numbers import order_trigrams_by_rarity
from quotematch.operators.scoring import SCORE_COLUMNS, HybridSearch, MatchSettings
from quotematch.operators.skew import (
    salted_join,
    repartition_across_cores,
    with_salt_bucket,
)
from quotematch.operators.vector_join import (
    CellRule,
    VectorIndex,
    partition_by_vector,
    choose_cell_count,
    in_one_cell,
)
from quotematch.schemas import EMBEDDING_DIMENSION
from quotematch.session import TuningConfig, materialize


def _group_variants(
    products: DataFrame, settings: MatchSettings, bucket_size: int
) -> DataFrame:
    """Group matchable products into variants, each keyed by the minimum of its product `ids`.

    A variant with more than about `bucket_size` products is salted into several, which then match
    each other.
    """
    part_self_similarity = (normalize_part_number("part_number") != "").cast("double")
    matchable_products = products.where(
        F.col("part_number").isNotNull()
        & (
            settings.hybrid_score(F.lit(1.0), part_self_similarity)
            >= settings.threshold
        )
    ).select("id", pad_words("part_number").alias("part_words"), "embedding")
    return materialize(
        with_salt_bucket(matchable_products, ["part_words"], bucket_size)
        .where(F.exists("embedding", lambda element: element != 0))
        .groupBy("part_words", "piece", "embedding")
        .agg(F.min("id").alias("variant"), F.collect_list("id").alias("ids"))
    )


def _rare_trigram_cell_rule(variants: DataFrame, min_similarity: float) -> CellRule:
    """Build a blocking rule under which any two part numbers meeting `min_similarity` share a cell."""

    @cache
    def get_cell_assignments() -> DataFrame:
        num_cells = F.lit(choose_cell_count(variants))
        cell_ids = F.array_distinct(
            F.transform("signatures", lambda signature: F.pmod(signature, num_cells))
        )
        trigram_sets = order_trigrams_by_rarity(variants, variants, min_similarity)
        return materialize(trigram_sets.select("part_words", cell_ids.alias("cells")))

    return lambda df: salted_join(df, get_cell_assignments(), ["part_words"])


def _find_variant_edges(
    variants: DataFrame, settings: MatchSettings, dimension: int
) -> DataFrame:
    """Return `(variant, other_variant, hybrid_score)` edges, lower id first, including self-loops.

    The result may contain duplicate edges.
    """
    offers = variants.selectExpr(
        "variant AS product_id",
        "part_words",
        "'' AS origin",
        "0D AS boost",
        "embedding",
    )
    probes = variants.selectExpr(
        "variant", "variant AS first_product", "part_words", "'' AS region", "embedding"
    )
    index = VectorIndex(offers, dimension)
    cell_rule = in_one_cell
    if settings.part_number_floor > 0 and not index.is_swept:
        # Blocking replicates each vector per rare trigram, which only pays off if tiles are shuffled.
        cell_rule = _rare_trigram_cell_rule(variants, settings.part_number_floor)
        index = VectorIndex(offers, dimension, cell_rule)
    matches = index.search(
        partition_by_vector(probes),
        partial(HybridSearch, settings, "variant"),
        StructType.fromDDL(f"variant bigint, {SCORE_COLUMNS}"),
        cell_rule,
    )
    return matches.selectExpr("variant", "product_id AS other_variant", "hybrid_score")


def similar_products(
    products: DataFrame, threshold: float = 0.85, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Return all product pairs whose hybrid score meets the threshold, lower id first."""
    spark = products.sparkSession
    settings = MatchSettings(threshold=threshold, top_k=None)
    variants = _group_variants(
        products, settings, math.isqrt(TuningConfig.GROUP_ROWS.of(spark))
    )
    members = variants.select("variant", "ids")
    edges = _find_variant_edges(variants, settings, dimension).dropDuplicates(
        ["variant", "other_variant"]
    )
    edges = edges.join(members.hint("merge"), "variant")
    edges = edges.join(prefix_columns(members, "other_").hint("merge"), "other_variant")
    return (
        repartition_across_cores(edges, "variant", "other_variant")
        .withColumn("one", F.explode("ids"))
        .withColumn("other", F.explode("other_ids"))
        .where("variant < other_variant OR one < other")
        .selectExpr(
            "least(one, other) AS product_id",
            "greatest(one, other) AS other_id",
            "hybrid_score",
        )
    )


def group_similar_products(
    products: DataFrame, threshold: float = 0.85, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Assign each product to a group: its connected component in the similarity graph."""
    settings = MatchSettings(threshold=threshold, top_k=None)
    variants = _group_variants(
        products, settings, TuningConfig.GROUP_ROWS.of(products.sparkSession)
    )
    components = connected_components(
        _find_variant_edges(variants, settings, dimension).drop("hybrid_score")
    )
    group_assignments = variants.join(
        components, F.col("variant") == F.col("node"), "left"
    ).select(
        F.explode("ids").alias("id"),
        F.coalesce("component", "variant").alias("group_id"),
    )
    grouped_products = materialize(
        products.join(group_assignments, "id", "left").selectExpr(
            "id AS product_id", "coalesce(group_id, id) AS group_id", "supplier_id"
        )
    )
    group_stats = grouped_products.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("supplier_id").alias("supplier_count"),
    )
    return salted_join(grouped_products, group_stats, ["group_id"]).select(
        "product_id", "group_id", "group_size", "supplier_count"
    )
