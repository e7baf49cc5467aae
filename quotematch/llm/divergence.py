"""Chi-squared divergence between the term distributions of each language's sources.

A term's probability within a source depends only on its count, so sources need not be compared term
by term. It is enough to know, for each pair of counts, how many terms have the first count in one
source and the second in the other. Each source stores a bitset of term ids per count level, and
that number is the popcount of the AND of two bitsets.

Probabilities are fixed-point integers (billionths), so results do not depend on summation order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotematch.functions.text import null_to_empty
from quotematch.llm.corpus import deduplicate_by_id
from quotematch.llm.count_levels import BLOCK_WORDS, compare_sources
from quotematch.llm.term_counts import count_terms
from quotematch.operators.skew import is_broadcastable, salted_join, top_per_group
from quotematch.session import TuningConfig, materialize, cpu_partition_count

PROBABILITY_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]

# Joins a DataFrame to the output of `_compute_group_masses` on the given keys.
_GroupJoiner = Callable[[DataFrame, list[str]], DataFrame]


def smoothed_probability(count_col: str, mass_col: str) -> Column:
    """Return the add-one smoothed probability in billionths, floored, plus 1. Uses a decimal to avoid overflow."""
    return F.expr(
        f"1 + (CAST({count_col} AS DECIMAL(19)) + 1) * {PROBABILITY_SCALE} DIV nullif({mass_col}, 0)"
    )


def _vocabulary(docs: DataFrame, min_documents: int) -> DataFrame:
    """Build each language's vocabulary, with `total`, per-source `uses`, number of `sources` and `term_id`.

    Ids are assigned in frequency order within each partition, so a block holds terms of similar
    frequency and few count levels. The result is materialized so that executor loss cannot change the ids.
    """
    return materialize(
        count_terms(docs)
        .groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("count").alias("total"),
            F.count("*").alias("sources"),
            F.collect_list(F.struct("source", "count")).alias("uses"),
        )
        .where(F.col("documents") >= min_documents)
        .sortWithinPartitions("lang", "total")
        .withColumn("term_id", F.monotonically_increasing_id())
    )


def _compute_group_masses(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the source-level and language-level probability denominators for each language and source."""
    lang_totals = vocabulary.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("total").alias("total")
    )
    term_counts = vocabulary.select("lang", F.inline("uses")).union(
        docs.select(*_GROUP_KEYS, F.lit(0))
    )
    return materialize(
        term_counts.groupBy(_GROUP_KEYS)
        .agg(F.sum("count").alias("count"))
        .join(lang_totals.hint("merge"), "lang", "left")
        .fillna(0)
        .selectExpr(*_GROUP_KEYS, "count + terms AS mass", "total + terms AS lang_mass")
    )


def build_level_bitmaps(vocabulary: DataFrame) -> DataFrame:
    """Build a bitmap (`bits`) of term ids for each source, `block` and positive `count`."""
    bit_offset = F.col("term_id") % (64 * BLOCK_WORDS)
    bit = F.expr("shiftleft(1L, CAST(term_id % 64 AS INT))")
    words = [
        F.bit_or(F.when(F.shiftright(bit_offset, 6) == word_idx, bit).otherwise(0))
        for word_idx in range(BLOCK_WORDS)
    ]
    return (
        vocabulary.select("lang", _term_block_id(), "term_id", F.inline("uses"))
        .groupBy(*_GROUP_KEYS, "block", "count")
        .agg(F.array(*words).alias("bits"))
    )


def _term_block_id() -> Column:
    return F.expr(f"term_id DIV {64 * BLOCK_WORDS}").alias("block")


def _compute_pair_divergences(
    vocabulary: DataFrame, groups: DataFrame, join_groups: _GroupJoiner
) -> DataFrame:
    """Hash-partition blocks into bundles of bounded size and sum their partial results per source pair."""
    spark = groups.sparkSession
    max_levels = vocabulary.agg(F.sum("sources")).first()[0] or 0
    num_bundles = max(
        cpu_partition_count(spark), max_levels // TuningConfig.GROUP_ROWS.of(spark) + 1
    )
    bundle = (
        F.pmod(F.xxhash64("lang", "block"), F.lit(num_bundles))
        .cast("int")
        .alias("bundle")
    )
    # Add a null block per language so that languages without terms still emit their pairs, with value 0.
    blocks = vocabulary.select("lang", _term_block_id()).union(
        groups.select("lang", F.lit(None))
    )
    zero_count_rows = join_groups(
        blocks.select("lang", bundle).distinct(), ["lang"]
    ).withColumn("count", F.lit(0))
    return (
        join_groups(build_level_bitmaps(vocabulary).select("*", bundle), _GROUP_KEYS)
        .unionByName(zero_count_rows, allowMissingColumns=True)
        .select(
            *_GROUP_KEYS,
            "bundle",
            "block",
            "count",
            "bits",
            smoothed_probability("count", "mass").alias("p"),
        )
        .fillna(1, ["p"])
        .repartitionById(cpu_partition_count(spark), "bundle")
        .groupBy("bundle", "lang")
        .applyInArrow(
            compare_sources, "lang string, source string, item string, value bigint"
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_term_divergences(
    vocabulary: DataFrame, join_groups: _GroupJoiner
) -> DataFrame:
    term_counts = join_groups(
        vocabulary.select("lang", "term", "total", F.inline("uses")), _GROUP_KEYS
    )
    return (
        term_counts.withColumns(
            {
                "p": smoothed_probability("count", "mass"),
                "q": smoothed_probability("total", "lang_mass"),
            }
        )
        .where("p > q")
        .selectExpr(*_GROUP_KEYS, "term AS item", "(p - q) * (p - q) DIV q AS value")
    )


def audit_divergence(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """For each `lang` and `source`, report its divergence from other sources and its most distinctive terms.

    A language's vocabulary is the terms from `count_terms` that occur in at least `min_documents` of
    its documents. A term's value is (p - q)^2 / q, rounded down, where p is its `smoothed_probability`
    in the source and q is a reference probability. The result has `lang`, `source`, `part`, `item`,
    `value` and `rank`:

    - When `part` is `pair`, the items are the language's other sources. Values are summed over the
      vocabulary, or 0 if it is empty.
    - When `part` is `term`, q is the language-wide probability. The items are the `top_terms`
      highest-valued terms that occur in the source and have p > q.

    Ranks start at 1 and follow descending value, with ties broken by item in ascending UTF-8 order.
    A null text, language or source is treated as empty, and a source without terms still gets its
    pair rows. Texts are not truncated. Rows with a null id are dropped, duplicate ids count once,
    other columns are ignored, and empty input yields an empty result.
    """
    docs = deduplicate_by_id(docs).select(
        *(null_to_empty(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    vocabulary = _vocabulary(docs, min_documents)
    groups = _compute_group_masses(docs, vocabulary)
    can_broadcast = is_broadcastable(groups)

    def join_groups(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.join(F.broadcast(groups), keys)
            if can_broadcast
            else salted_join(df, groups, keys)
        )

    order = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(*order))
    pairs = _compute_pair_divergences(vocabulary, groups, join_groups).withColumns(
        {"rank": rank, "part": F.lit("pair")}
    )
    terms = top_per_group(
        _compute_term_divergences(vocabulary, join_groups),
        _GROUP_KEYS,
        order,
        top_terms,
        "rank",
    )
    combined = pairs.unionByName(terms.withColumn("part", F.lit("term")))
    return combined.select(*_GROUP_KEYS, "part", "item", "value", "rank")
