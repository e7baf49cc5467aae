"""Detect personal data (PII) by classifying candidate spans with gradient boosting.

Generators propose overlapping spans, boosted trees score each on its format and context, and
thresholds calibrated on held-out examples select the spans to redact. A candidate that passes
strict validation for its kind, such as a card number with a valid check digit, is always selected.
The trees are trained on a bounded sample; all corpus processing uses Spark expressions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotematch.llm.boosting import BoostedTrees, threshold_for_precision
from quotematch.llm.corpus import deduplicate_by_id
from quotematch.llm.personal_candidates import (
    CANDIDATE_GENERATORS,
    PII_KINDS,
    generate_candidates,
)
from quotematch.llm.personal_examples import generate_annotated_examples
from quotematch.operators.frames import filter_without_pushdown
from quotematch.session import run_concurrently, materialize


@dataclass(frozen=True)
class DetectorSettings:
    # Maximum number of labelled candidates collected for training, applied separately to the
    # annotated texts and the corpus. All candidates are scored regardless of this limit.
    training_rows: int = 10_000
    # Required precision for each PII kind, measured on held-out candidates.
    precision: float = 0.98


def _label_by_annotations(annotated_docs: DataFrame) -> DataFrame:
    """Label the candidates in annotated texts as positive if they match an annotation's span and kind."""
    annotated_docs = deduplicate_by_id(annotated_docs)
    join_keys = ["doc_id", "kind", "start", "end"]
    annotations = (
        annotated_docs.select("doc_id", F.inline("marks")).select(*join_keys).distinct()
    )
    candidates, _ = generate_candidates(annotated_docs.select("doc_id", "text"))
    labelled = candidates.join(
        annotations.withColumn("label", F.lit(True)), join_keys, "left"
    )
    return materialize(labelled.fillna(False, ["label"]))


def _label_by_validation(candidates: DataFrame) -> DataFrame:
    """Weakly label strict-format candidates: positive if valid, negative if invalid with no nearby cue."""
    strict_rules = [
        generator.name
        for generator in CANDIDATE_GENERATORS
        if generator.validation != "false"
    ]
    return (
        candidates.where(F.col("rule").isin(strict_rules))
        .where("validated OR has_cue = 0")
        .withColumn("label", F.col("validated"))
    )


def _sample_training_rows(
    labelled: DataFrame, feature_cols: list[str], max_rows: int
) -> np.ndarray:
    """Collect up to `max_rows` rows, sampled by hash, as (held-out flag, kind index, label, *features).

    Rows are prefiltered by hash; otherwise every task would send up to `max_rows` rows.
    """
    is_held_out = F.pmod(F.xxhash64("doc_id"), 4) == 0
    kind_index = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")) - 1
    columns = [
        column.cast("int") for column in (is_held_out, kind_index, F.col("label"))
    ]
    row_hash = F.xxhash64("doc_id", "rule", "start")
    prefiltered = labelled.where(F.pmod(row_hash, max(labelled.count(), 1)) < max_rows)
    sample = prefiltered.orderBy(row_hash).limit(max_rows)
    rows = sample.select(*columns, *feature_cols).collect()
    return np.array(rows, np.int64).reshape(-1, len(columns) + len(feature_cols))


def _train_detector(
    sample: np.ndarray, precision: float
) -> tuple[BoostedTrees, dict[str, float]]:
    """Train the boosted trees, then calibrate them and the per-kind thresholds on the held-out rows."""
    is_held_out = sample[:, 0] == 1
    kinds = sample[:, 1]
    labels = sample[:, 2]
    features = sample[:, 3:]
    model = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
    model = model.calibrated(features[is_held_out], labels[is_held_out])
    thresholds = {}
    for kind_index, kind in enumerate(PII_KINDS):
        mask = is_held_out & (kinds == kind_index)
        probabilities = model.probabilities(features[mask])
        thresholds[kind] = threshold_for_precision(
            probabilities, labels[mask], precision
        )
    return model, thresholds


def find_personal_data(
    docs: DataFrame,
    annotated_docs: DataFrame | None = None,
    settings: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Return one row per span to redact, suitable for passing to `spans.redact`.

    Each row has `doc_id`, `kind`, the offsets described in `spans.find_spans`, the model's
    `probability`, and a `validated` flag. Validated spans may overlap; any other span is dropped if
    it is contained in a selected one. Among identical spans, validated ones take precedence,
    followed by the highest probability.

    The model is trained on the corpus's validated formats and on `annotated_docs`, which must follow
    `personal_examples.ANNOTATED_TEXT_SCHEMA` and defaults to `generate_annotated_examples`.

    Null and empty texts produce no rows. Rows with a null ID are dropped, duplicate IDs are
    deduplicated, extra columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    max_rows = settings.training_rows
    raw_candidates, feature_cols = generate_candidates(
        deduplicate_by_id(docs).select("doc_id", "text")
    )
    annotated_docs = (
        generate_annotated_examples(spark) if annotated_docs is None else annotated_docs
    )
    annotated_sample, candidates = run_concurrently(
        spark,
        lambda: _sample_training_rows(
            _label_by_annotations(annotated_docs), feature_cols, max_rows
        ),
        lambda: materialize(raw_candidates),
    )
    corpus_sample = _sample_training_rows(
        _label_by_validation(candidates), feature_cols, max_rows
    )
    model, thresholds = _train_detector(
        np.concatenate([annotated_sample, corpus_sample]), settings.precision
    )

    threshold = F.coalesce(
        *(F.when(F.col("kind") == kind, cutoff) for kind, cutoff in thresholds.items())
    )
    scored = candidates.withColumn("probability", model.as_column(feature_cols)).drop(
        *feature_cols
    )
    outer_first_window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), F.desc("validated"), F.desc("probability"), "rule"
    )
    max_prev_end = F.max("end").over(
        outer_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_without_pushdown(
            scored, F.col("validated") | (F.col("probability") > threshold)
        )
        .withColumn("reached", F.coalesce(max_prev_end, F.lit(0)))
        .where("validated OR end > reached")
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "start_byte",
            "end_byte",
            "probability",
            "validated",
        )
    )
