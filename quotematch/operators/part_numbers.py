"""Similarity joins on part numbers that avoid comparing all pairs.

Each distinct trigram set gets a few signatures (blocking keys), chosen so that similar sets share
one. Only sets with a common signature are compared, and only on the first one they share.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import normalize_part_number
from quotematch.functions.trigrams import (
    jaccard_similarity,
    pad_words,
    extract_padded_trigrams,
)
from quotematch.operators.frames import prefix_columns
from quotematch.operators.scoring import ROUNDING_STEP, SCORE_PLACES
from quotematch.operators.skew import (
    two_sided_salted_join,
    salted_join,
    repartition_across_cores,
    top_per_group,
)
from quotematch.session import TuningConfig, materialize

# Maximum number of trigram frequencies to broadcast. The remaining trigrams are treated as equally
# rare, which still gives the consistent global ordering that prefix filtering requires.
_MAX_RANKED_TRIGRAMS = 200_000


def _hashed_trigrams(part_words: Column | str) -> Column:
    return F.transform(
        extract_padded_trigrams(part_words), lambda trigram: F.xxhash64(trigram)
    )


def order_trigrams_by_rarity(
    parts: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    """Return `trigrams`, their `frequencies` and `signatures` for each distinct `part_words`.

    Trigrams are sorted by ascending frequency in `corpus`. Sets with similarity of at least
    `threshold` must then share a trigram in their prefixes, which serve as the signatures (Bayardo,
    Ma and Srikant, "Scaling up all pairs similarity search", 2007).
    """

    def explode_trigrams(df: DataFrame) -> DataFrame:
        trigram = F.explode(extract_padded_trigrams("part_words")).alias("trigram")
        exploded = df.select("part_words").distinct().select("part_words", trigram)
        return exploded.withColumn("trigram", F.xxhash64("trigram"))

    counts = explode_trigrams(corpus).groupBy("trigram").count()
    frequent_trigrams = counts.orderBy(F.desc("count"), "trigram").limit(
        _MAX_RANKED_TRIGRAMS
    )
    sorted_trigrams = F.sort_array(F.collect_list(F.struct("count", "trigram")))
    size = F.size("trigrams")
    prefix_length = size - F.ceil(size * (threshold - ROUNDING_STEP)) + 1
    return (
        explode_trigrams(parts)
        .join(F.broadcast(frequent_trigrams), "trigram", "left")
        .fillna(0, ["count"])
        .groupBy("part_words")
        .agg(
            sorted_trigrams["trigram"].alias("trigrams"),
            sorted_trigrams["count"].alias("frequencies"),
        )
        .withColumn(
            "signatures",
            F.slice("trigrams", 1, F.greatest(prefix_length, F.lit(1)).cast("int")),
        )
    )


def _explode_signatures(trigram_sets: DataFrame) -> DataFrame:
    exploded = trigram_sets.select(
        "*", F.posexplode("signatures").alias("position", "signature")
    )
    preceding_signatures = F.slice("signatures", 1, F.col("position"))
    return exploded.withColumn("earlier", preceding_signatures).drop("signatures")


def _join_similar_sets(
    left: DataFrame, right: DataFrame, candidate_filter: Column, threshold: float
) -> DataFrame:
    """Join `_explode_signatures` rows and keep pairs whose `pn_score` meets the threshold.

    Columns from the right side are prefixed with `other_`.
    """
    is_first_shared = ~F.arrays_overlap("earlier", "other_earlier")
    score = F.round(
        jaccard_similarity(F.col("trigrams"), F.col("other_trigrams")), SCORE_PLACES
    )
    return (
        two_sided_salted_join(
            left, prefix_columns(right, "other_", "signature"), ["signature"]
        )
        .where(candidate_filter & is_first_shared & (score >= threshold))
        .withColumn("pn_score", score)
    )


def _similarity_upper_bound(
    unshared_count: Column, other_size: Column, other_unshared_count: Column
) -> Column:
    """Return an upper bound on Jaccard similarity, given each set's count of unshared trigrams."""
    max_overlap = F.least(
        F.size("trigrams") - unshared_count, other_size - other_unshared_count
    )
    return max_overlap / (F.size("trigrams") + other_size - max_overlap) + ROUNDING_STEP


def part_number_top_k(
    items: DataFrame, products: DataFrame, threshold: float = 0.6, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` products by part number similarity for each distinct item `part_number`.

    Rare trigrams are probed first. Frequent ones, which would cross join a whole product line with
    itself, are probed in a second pass, and only where they can still improve the results.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    part_words = pad_words("part_number").alias("part_words")
    requested_parts = (
        items.select("part_number").distinct().select("part_number", part_words)
    )
    lowest_ids = (
        top_per_group(products.select("id", part_words), ["part_words"], ["id"], top_k)
        .groupBy("part_words")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    all_parts = lowest_ids.join(
        requested_parts.select("part_words", F.lit(True).alias("is_wanted")).distinct(),
        "part_words",
        "full",
    )
    trigram_sets = materialize(
        order_trigrams_by_rarity(all_parts, lowest_ids, threshold).join(
            all_parts, "part_words"
        )
    )

    postings = _explode_signatures(trigram_sets).withColumn(
        "frequency", F.get("frequencies", "position")
    )
    columns = ["signature", "position", "earlier", "trigrams", "frequency"]
    probes = postings.where("is_wanted").select("part_words", *columns)
    catalog_postings = postings.where(F.col("ids").isNotNull()).select("ids", *columns)
    order_by = [F.desc("pn_score"), F.col("other_ids")[0]]
    upper_bound = _similarity_upper_bound(
        F.col("position"), F.size("other_trigrams"), F.col("other_position")
    )

    def select_top_sets(pairs: DataFrame) -> DataFrame:
        projected = pairs.select("part_words", "other_ids", "pn_score")
        return top_per_group(projected, ["part_words"], order_by, top_k)

    is_rare = F.col("frequency") <= math.isqrt(
        TuningConfig.GROUP_ROWS.of(items.sparkSession)
    )
    matches = select_top_sets(
        _join_similar_sets(
            probes.where(is_rare),
            catalog_postings.where(is_rare),
            upper_bound >= threshold,
            threshold,
        )
    )
    if not probes.where(~is_rare).isEmpty():
        matches = materialize(matches)
        kth_matches = matches.where(F.col("match_rank") == top_k)
        remaining_probes = (
            probes.where(~is_rare)
            .join(
                kth_matches.selectExpr("part_words", "pn_score AS to_reach"),
                "part_words",
                "left",
            )
            .fillna(threshold, ["to_reach"])
            .where(
                1 - F.col("position") / F.size("trigrams") + ROUNDING_STEP
                >= F.col("to_reach")
            )
        )
        extra_matches = _join_similar_sets(
            remaining_probes,
            catalog_postings.where(~is_rare),
            upper_bound >= F.col("to_reach"),
            threshold,
        )
        matches = select_top_sets(
            matches.unionByName(extra_matches, allowMissingColumns=True)
        )

    offers = matches.select(
        "part_words", F.explode("other_ids").alias("product_id"), "pn_score"
    )
    ranked = top_per_group(
        offers, ["part_words"], [F.desc("pn_score"), "product_id"], top_k
    )
    return salted_join(requested_parts, ranked, ["part_words"]).select(
        "part_number", "match_rank", "product_id", "pn_score"
    )


def approx_part_number_pairs(
    products: DataFrame,
    threshold: float = 0.8,
    false_negative_rate: float = 0.001,
    band_size: int = 5,
) -> DataFrame:
    """Find near-duplicate pairs of distinct part numbers with MinHash LSH and exact verification.

    The number of bands is chosen so that a pair exactly at the threshold is missed with
    probability at most `false_negative_rate`.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    num_bands = math.ceil(
        math.log(false_negative_rate) / math.log(1 - threshold**band_size)
    )

    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform("trigrams", lambda trigram: F.xxhash64(seed, trigram))
        )

    def hash_band(band_index: Column) -> Column:
        seeds = F.sequence(band_index * band_size, (band_index + 1) * band_size - 1)
        return F.xxhash64(F.transform(seeds, min_hash))

    distinct_parts = products.select("part_number").distinct()
    trigram_sets = (
        repartition_across_cores(
            distinct_parts.where(normalize_part_number("part_number") != "")
        )
        .withColumn("trigrams", _hashed_trigrams(pad_words("part_number")))
        .withColumn(
            "signatures", F.transform(F.sequence(F.lit(1), F.lit(num_bands)), hash_band)
        )
    )
    postings = _explode_signatures(materialize(trigram_sets))
    is_ordered_pair = F.col("part_number") < F.col("other_part_number")
    has_similar_size = (
        _similarity_upper_bound(F.lit(0), F.size("other_trigrams"), F.lit(0))
        >= threshold
    )
    pairs = _join_similar_sets(
        postings, postings, is_ordered_pair & has_similar_size, threshold
    )
    return pairs.select("part_number", "other_part_number", "pn_score")
