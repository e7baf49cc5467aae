"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. A source that would be read more than
`max_epochs` times is capped, and the excess is redistributed to the others until none exceeds
its cap. Each document is then included once per full epoch of its source. For the remaining
fraction of an epoch, the source's documents are shuffled by a seeded hash and sampled in that
order until the target is reached, to within half a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotematch.llm.corpus import (
    deduplicate_by_id,
    seeded_uniform,
    unique_column_name,
    words,
)
from quotematch.operators.numbering import with_sequential_ids
from quotematch.operators.skew import broadcast_if_small, broadcast_or_salted_join
from quotematch.session import materialize


def _null_safe_source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.array("source").alias("source_key")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with null last."""
    sources = (
        deduplicate_by_id(docs)
        .select("source", F.isnull("source").alias("is_null"))
        .distinct()
    )
    cycle_index = (F.col("id") - 1) % len(cycle)
    return with_sequential_ids(sources, ["is_null", "source"], after=0).select(
        "source",
        F.get(
            F.lit([float(weight) for weight in cycle]), cycle_index.cast("int")
        ).alias("weight"),
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column to a materialized DataFrame of sources with `source_size` and `weight`.

    Each iteration is a single aggregation, so this scales to any number of sources. The targets
    sum to `budget`, or to the total of the caps if that is lower. Zero weight gives a zero target.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * level
        num_capped, capped_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or uncapped_weight is None:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _with_cumulative_words(bucketed_docs: DataFrame) -> DataFrame:
    """Add `before`, the number of words preceding each document in its source's shuffled order.

    A source of n documents is split into about √n consecutive buckets (`stretch`), so neither the
    running sum across buckets nor the one within a bucket puts much of a large source in one task.
    """
    keys = ["source_key", "stretch"]
    source_window = Window.partitionBy("source_key").orderBy("stretch")
    offsets = (
        bucketed_docs.groupBy(*keys)
        .agg(F.sum("size").alias("words"))
        .select(
            *keys, (F.sum("words").over(source_window) - F.col("words")).alias("offset")
        )
    )
    bucket_window = Window.partitionBy(*keys).orderBy("draw", "doc_id")
    preceding_words = (
        F.col("offset") + F.sum("size").over(bucket_window) - F.col("size")
    )
    return bucketed_docs.join(offsets.hint("merge"), keys).withColumn(
        "before", preceding_words
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix contains.

    `weights` has `source` and `weight` columns. If a source has several weights, the maximum is
    used; a source with no positive, finite weight is not sampled. `budget` is in words and defaults
    to the corpus size. Each output row has `doc_id`, `source`, `size` and `source_size` in words,
    the source's `target`, and the document's `copies`, which is at most `max_epochs` rounded up.

    Null is treated as a regular source. Null and empty texts have size 0, and long texts are never
    truncated. Ties in the shuffle are broken by ID, and the result depends on `seed` but not on
    partitioning. Rows with a null ID are dropped, duplicate IDs are deduplicated, extra columns are
    ignored, and empty input gives empty output.
    """
    size = F.size(words("text")).cast("bigint").alias("size")
    doc_sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", _null_safe_source_key(), size)
    )
    valid_weights = weights.where(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    max_weights = valid_weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.sqrt(F.count("*"))).alias("stretches"),
        )
        .join(max_weights, "source_key", "left")
        .fillna(0.0, ["weight"])
    )
    if budget is None:
        budget = sources.select(F.sum("source_size")).first()[0] or 0

    bucketed_docs = (
        broadcast_or_salted_join(
            doc_sizes, water_fill(sources, budget, max_epochs), ["source_key"]
        )
        .withColumn("draw", seeded_uniform(f"mix {seed}"))
        .withColumn("stretch", F.floor(F.col("draw") * F.col("stretches")))
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    has_extra_copy = F.col("before") + F.col("size") / 2 < remainder
    return _with_cumulative_words(bucketed_docs).select(
        "doc_id",
        F.get("source_key", 0).alias("source"),
        "size",
        "source_size",
        "target",
        (full_epochs + has_extra_copy.cast("int")).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the documents with all their columns, each repeated according to `plan_mix`.

    An appended `epoch` column numbers each document's copies from 1. If the input already has a
    column with that name, the new one is prefixed with underscores.
    """
    docs = deduplicate_by_id(docs)
    epoch_col = unique_column_name(docs, "epoch")
    plan = plan_mix(docs, weights, budget, max_epochs, seed)
    join_key = unique_column_name(docs, "taken_id")
    copy_counts = materialize(
        plan.where("copies > 0").select("doc_id", "copies").toDF(join_key, epoch_col)
    )
    sampled_docs = docs.join(
        broadcast_if_small(copy_counts), F.col("doc_id") == F.col(join_key)
    ).drop(join_key)
    return sampled_docs.withColumn(
        epoch_col, F.explode(F.sequence(F.lit(1), epoch_col))
    )
