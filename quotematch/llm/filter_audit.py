"""Measure what each filter removes under every possible filter order.

A document's outcomes are fully determined by its *mask*, the bitmask of filters it fails. Each mask
maps to a packed integer with one counter field per outcome, step and order. Summing these integers
counts all outcomes at once, so the corpus is scanned once rather than once per order.
"""

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotematch.functions.text import null_to_empty
from quotematch.functions.values import let
from quotematch.llm.corpus import deduplicate_by_id, words
from quotematch.session import materialize

# Six filters produce 4,320 rows per part.
MAX_FILTERS = 6

_STEP_FIELDS = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()}
_OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")


class PackedCounters:
    """Packed outcome counters for `num_filters` filters, where filter `i` is bit `i` of a mask.

    Each field is 64 bits wide, and a document increments it by at most the number of orders. For up
    to `capacity` documents, no field overflows into the next and all remain valid signed integers.
    """

    def __init__(self, num_filters: int):
        self.orders = np.array(list(permutations(range(num_filters))))
        self.capacity = (2**63 - 1) // len(self.orders)
        self._of_mask = [self._pack(mask) for mask in range(1 << num_filters)]

    def _pack(self, mask: int) -> int:
        fails = mask >> self.orders & 1
        cumulative_fails = fails.cumsum(axis=1)
        removed = fails & (cumulative_fails == 1)
        removals_per_filter = np.bincount(
            self.orders[removed == 1], minlength=self.orders.shape[1]
        )
        unique_fails = fails * (mask.bit_count() == 1)
        fields = [
            cumulative_fails == 0,
            removed,
            fails - removed,
            unique_fails,
            removals_per_filter[self.orders],
        ]
        return int.from_bytes(np.array(fields, "<i8").tobytes(), "little")

    def add(self, mask_counts: Mapping[int, int]) -> int:
        """Sum the packed counters, weighted by the document count of each mask."""
        if sum(mask_counts.values()) > self.capacity:
            raise OverflowError(
                f"The counters hold no more than {self.capacity} documents."
            )
        return sum(self._of_mask[mask] * count for mask, count in mask_counts.items())

    def unpack(self, total: int) -> dict[str, np.ndarray]:
        """Unpack `total` into counts for each outcome, arranged by filter order and then by step."""
        fields = np.frombuffer(
            total.to_bytes(8 * len(_OUTCOMES) * self.orders.size, "little"), "<i8"
        )
        return dict(zip(_OUTCOMES, fields.reshape(len(_OUTCOMES), -1)))


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column | str = "lang",
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, including zero counts.

    `failures` maps filter names to failure conditions, and `filter_order` is those names joined by
    `separator`. The output columns count the rows in each part that:

    - are `kept` after the step, or `removed` by it;
    - fail the step's filter but were already removed (`redundant`), or fail only it (`unique_fails`);
    - are removed by the step and match a condition in `losses`, in a column named after the condition;
    - are removed by the step's filter at any position, summed over all orders (`shapley`).

    Null conditions are treated as false, and a null part as the empty string. Rows are not
    deduplicated. Other columns are ignored, and empty input yields an empty result.
    """
    losses = dict(losses or {})
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(f"There must be 1 to {MAX_FILTERS} filters.")
    if conflicts := {name.lower() for name in losses} & {*_STEP_FIELDS, *_OUTCOMES}:
        raise ValueError(f"The result has a column {min(conflicts)} of its own.")
    counters = PackedCounters(len(failures))
    filter_names = list(failures)
    loss_names = list(losses)
    order_labels = [
        separator.join(filter_names[index] for index in order)
        for order in counters.orders
    ]
    schema = pa.schema(
        _STEP_FIELDS
        | dict.fromkeys([*_OUTCOMES[:-1], *losses, _OUTCOMES[-1]], pa.int64())
    )

    def compute_step_counts(masks: pa.Table) -> pa.Table:
        overall_outcomes, *loss_outcomes = (
            counters.unpack(counters.add(dict(zip(masks["mask"].to_pylist(), counts))))
            for counts in zip(*masks["counts"].to_pylist())
        )
        order, step = np.indices(counters.orders.shape).reshape(2, -1)
        step_columns = [
            pa.repeat(masks["part"][0], len(step)),
            pa.array(order_labels).take(order),
            step + 1,
        ]
        loss_columns = {
            name: outcomes["removed"]
            for name, outcomes in zip(loss_names, loss_outcomes)
        }
        return pa.table(
            dict(zip(_STEP_FIELDS, step_columns)) | overall_outcomes | loss_columns,
            schema=schema,
        )

    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failures.values())
    )
    part = null_to_empty(
        (F.col(part) if isinstance(part, str) else part).cast("string")
    )
    counts = [F.count_if(F.col("meets")[index]) for index in range(1 + len(losses))]
    return (
        df.select(part, mask, F.array(F.lit(True), *losses.values()))
        .toDF("part", "mask", "meets")
        .groupBy("part", "mask")
        .agg(F.array(*counts).alias("counts"))
        .groupBy("part")
        .applyInArrow(compute_step_counts, from_arrow_schema(schema))
    )


def profile_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the per-document statistics used by the default filters, dropping the text.

    The result has `doc_id`, `lang`, counts of `words`, `distinct_words`, `capitals` (A to Z) and
    `characters`, and the flags `has_symbol` (contains one of `#$%&*|`), `is_copy` (duplicates the text
    of a smaller id), and `good` and `toxic` (true if any label says so). Null text is treated as empty,
    and long texts are not truncated. Rows with a null id are dropped, and duplicate ids count once.
    """
    text = null_to_empty("text")
    word_counts = let(
        words(text),
        lambda tokens: F.array(F.size(tokens), F.size(F.array_distinct(tokens))),
    )
    doc_stats = materialize(
        deduplicate_by_id(docs).select(
            "doc_id",
            "lang",
            word_counts.cast("array<bigint>").alias("sizes"),
            F.regexp_count(text, F.lit("[A-Z]")).cast("bigint").alias("capitals"),
            F.length(text).cast("bigint").alias("characters"),
            text.rlike("[#$%&*|]").alias("has_symbol"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    # Join the canonical documents on id rather than digest so a large duplicate group is not a hot key.
    canonical_docs = doc_stats.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    return (
        doc_stats.join(
            canonical_docs.select("doc_id", F.lit(False).alias("is_copy")).hint(
                "merge"
            ),
            "doc_id",
            "left",
        )
        .join(doc_labels.hint("merge"), "doc_id", "left")
        .fillna({"is_copy": True, "good": False, "toxic": False})
        .withColumns({"words": F.col("sizes")[0], "distinct_words": F.col("sizes")[1]})
        .drop("sizes", "digest")
    )


def default_failure_conditions() -> dict[str, Column]:
    """Return conditions on `profile_documents` output: short, repetitive, excess capitals, symbols, duplicate."""
    return {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 3 * F.col("characters"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }
