"""Quality selection by importance resampling.

Two generative models over hashed unigrams and bigrams are fitted: one on target documents that
represent the desired distribution, and one on the full raw corpus. A document's importance weight is
its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement in proportion to their weights (Xie et al., "Data
selection for language models via importance resampling", 2023).

That ratio is insensitive to a few insults in otherwise fluent prose. When toxicity labels are
available, target and raw text are therefore also modelled by their use of toxic marker words, and
the weight is the product of both ratios. The marker ratio comes from the text's lowest-scoring
window, so surrounding clean text cannot dilute an abusive passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotematch.llm.corpus import (
    as_bytes,
    join_by_id,
    deduplicate_by_id,
    seeded_uniform,
    split_batches_by_bytes,
)
from quotematch.llm.markers import NO_MARKERS, find_markers, marker_numbers
from quotematch.llm.task_sums import sum_over_tasks
from quotematch.llm.word_hashes import hash_ngrams, hash_words, group_positions
from quotematch.operators.numbering import with_sequential_ids
from quotematch.session import (
    run_concurrently,
    materialize_with_cleanup,
    materialize,
    cpu_partition_count,
)

# Fraction of good labels held out of the target to estimate how unseen good documents rank.
_HOLDOUT_FRACTION = 0.25

# Weight of the raw model mixed into the target marker model, and thus the lower bound on marker ratios.
_RAW_MIXTURE_WEIGHT = 0.01

# Marker log ratios are summed as integer multiples of this unit so that weights do not depend on batching.
_LOG_UNIT = 2.0**-30

# A featurizer maps texts to each feature's text index and bucket; a weight function maps them to log weights.
_Featurizer = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
_WeightFunction = Callable[[list[bytes]], np.ndarray]


@dataclass(frozen=True)
class ResamplingSettings:
    # Hash buckets per model and maximum number of markers. Bounds all collected and broadcast data.
    buckets: int = 1 << 18
    # Pseudo-count that shrinks the ratio of a rare bucket towards 1.
    smoothing: float = 5.0
    # Log weights are normalized to this many n-grams to remove length bias.
    nominal_ngrams: int = 512
    # Cost of dropping a good document relative to keeping a bad one, when labels determine the sample size.
    loss_cost: float = 3.0
    seed: int = 0
    # Marker thresholds: frequency ratio of toxic to target documents, and its log-likelihood ratio.
    marker_lift: float = 30.0
    marker_evidence: float = 9.0
    # Minimum marker occurrences needed to affect a weight, since fewer may be chance or a quotation.
    min_markers: int = 2
    # Normalization length for marker weights. One marker per 100 words then costs about as much as junk text.
    nominal_words: int = 4096
    # Minimum window size, in words, for scoring markers within a longer text.
    window_words: int = 100


def hashed_ngrams(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Hashing is sensitive to case and punctuation. A word that repeats the previous one is replaced
    with a sentinel, so repetition produces its own n-grams regardless of which word is repeated.
    """
    hashes, counts = hash_words(texts)
    row, position = group_positions(counts)
    has_previous = position[1:] > 0
    hashes[1:][has_previous & (hashes[1:] == hashes[:-1])] = 1
    ngrams = np.concatenate([hashes, hash_ngrams(hashes, 2)[has_previous]])
    return np.concatenate([row, row[1:][has_previous]]), (
        (ngrams >> 32) * buckets >> 32
    ).view(np.int64)


def _count_features(docs: DataFrame, features: _Featurizer, buckets: int) -> np.ndarray:
    """Count features per bucket across all texts. Only per-task totals are shuffled."""

    def accumulate_counts(
        totals: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in split_batches_by_bytes(batches):
            np.add.at(totals, features(batch["text"].to_pylist())[1], 1)

    return sum_over_tasks(as_bytes(docs), accumulate_counts, (buckets,), np.int64)


def _fit_bucket_models(
    docs: DataFrame, target: DataFrame, features: _Featurizer, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed per-bucket counts in the target and the counts expected under the raw model."""
    observed, raw = run_concurrently(
        docs.sparkSession,
        *(partial(_count_features, df, features, buckets) for df in (target, docs)),
    )
    return observed, raw * (observed.sum() / max(raw.sum(), 1))


def _build_ngram_weight_fn(
    docs: DataFrame, target: DataFrame, settings: ResamplingSettings
) -> _WeightFunction:
    """Build a log weight function from the n-gram models. It returns NaN for texts without words."""
    features = partial(hashed_ngrams, buckets=settings.buckets)
    observed, expected = _fit_bucket_models(docs, target, features, settings.buckets)
    ratios = (observed + settings.smoothing) / (expected + settings.smoothing)
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(np.log(ratios))

    def score_texts(texts: list[bytes]) -> np.ndarray:
        row, bucket = features(texts)
        ngram_counts = np.bincount(row, minlength=len(texts))
        mean = np.bincount(row, log_ratios_bc.value[bucket], len(texts)) / np.where(
            ngram_counts, ngram_counts, np.nan
        )
        return mean * settings.nominal_ngrams

    return score_texts


def _min_window_mean(
    log_ratios: np.ndarray,
    is_marker: np.ndarray,
    word_counts: np.ndarray,
    settings: ResamplingSettings,
) -> np.ndarray:
    """Return each text's minimum mean log ratio, taken over the full text and each of its windows.

    A window starts at each marker, shifted earlier if it would run past the end of the text. It spans
    `window_words` words, extended as needed to contain `min_markers` marker occurrences.
    """
    text_ends = np.cumsum(word_counts)
    prefix_sums = np.append(0, np.cumsum(log_ratios))
    text_starts = text_ends - word_counts
    min_means = (prefix_sums[text_ends] - prefix_sums[text_starts]) / np.maximum(
        word_counts, 1
    )
    marker_positions = np.flatnonzero(is_marker)
    last_marker = marker_positions[max(settings.min_markers - 1, 0) :]
    first_marker = marker_positions[: len(last_marker)]
    row = np.searchsorted(text_ends, first_marker, side="right")
    end = np.minimum(
        np.maximum(first_marker + settings.window_words, last_marker + 1),
        text_ends[row],
    )
    start = np.clip(end - settings.window_words, text_starts[row], first_marker)
    has_min_markers = last_marker < end
    np.minimum.at(
        min_means,
        row[has_min_markers],
        ((prefix_sums[end] - prefix_sums[start]) / (end - start))[has_min_markers],
    )
    return min_means


def _build_marker_weight_fn(
    docs: DataFrame,
    target: DataFrame,
    markers: np.ndarray,
    settings: ResamplingSettings,
) -> _WeightFunction:
    """Build a log weight function from models with one bucket per marker and one for all other words."""
    features = partial(marker_numbers, markers=markers)
    observed, expected = _fit_bucket_models(docs, target, features, len(markers) + 1)
    ratios = np.divide(
        observed, expected, out=np.ones(len(expected)), where=expected > 0
    )
    log_ratios = np.log(_RAW_MIXTURE_WEIGHT + (1 - _RAW_MIXTURE_WEIGHT) * ratios)
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(
        np.rint(log_ratios / _LOG_UNIT).astype(np.int64)
    )

    def score_texts(texts: list[bytes]) -> np.ndarray:
        row, bucket = features(texts)
        word_counts = np.bincount(row, minlength=len(texts))
        marker_counts = np.bincount(row[bucket > 0], minlength=len(texts))
        mean = (
            _min_window_mean(
                log_ratios_bc.value[bucket], bucket > 0, word_counts, settings
            )
            * _LOG_UNIT
        )
        return np.where(
            marker_counts >= settings.min_markers, mean * settings.nominal_words, 0.0
        )

    return score_texts


def _compute_log_weights(
    docs: DataFrame, weight_fns: list[_WeightFunction]
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            texts = batch["text"].to_pylist()
            total = sum(weight_fn(texts) for weight_fn in weight_fns)
            weights = pa.array(total, mask=np.isnan(total))
            yield pa.record_batch({"doc_id": batch["doc_id"], "log_weight": weights})

    return as_bytes(docs).mapInArrow(score_batches, "doc_id bigint, log_weight double")


def _rank_documents(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings,
    markers: np.ndarray = NO_MARKERS,
) -> DataFrame:
    fit_jobs = [partial(_build_ngram_weight_fn, docs, target, settings)]
    if len(markers):
        fit_jobs.append(
            partial(_build_marker_weight_fn, docs, target, markers, settings)
        )
    weighted = _compute_log_weights(
        docs, run_concurrently(docs.sparkSession, *fit_jobs)
    )
    gumbel_noise = -F.log(-F.log(seeded_uniform(f"resample {settings.seed}")))
    keyed = materialize(weighted.withColumn("key", F.col("log_weight") + gumbel_noise))
    return with_sequential_ids(
        keyed, [F.desc_nulls_last("key"), "doc_id"], after=0
    ).withColumnRenamed("id", "rank")


def _flag_top_k(ranked: DataFrame, k: int) -> DataFrame:
    return ranked.withColumn("selected", (F.col("rank") <= k) & F.isnotnull("key"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Sample `k` documents to match the distribution of the `target` documents.

    Returns one row per document with `doc_id`, `log_weight`, `key` (log weight plus Gumbel noise),
    `rank` by key, and a `selected` flag. The noise is a hash of the seed and id, so it is deterministic
    across reruns and task retries. Ties are broken by id. If the target has no text, all weights are equal.

    Null and empty texts have a null weight, rank last and are never selected; long texts are not
    truncated. Rows with a null id are dropped, duplicate ids count once, other columns are ignored,
    and empty input yields an empty result.
    """
    return _flag_top_k(
        _rank_documents(deduplicate_by_id(docs), deduplicate_by_id(target), settings), k
    )


def _rank_by_examples(
    docs: DataFrame, examples: DataFrame, settings: ResamplingSettings
) -> DataFrame:
    """Rank documents using the non-toxic examples as the target. Example texts are read from the corpus once."""
    texts = materialize(join_by_id(docs.select("doc_id", "text"), examples, "inner"))
    target = texts.where("NOT is_toxic")
    toxic = texts.where("is_toxic")
    markers = find_markers(
        toxic,
        target,
        1 / settings.buckets,
        settings.marker_lift,
        settings.marker_evidence,
    )
    return _rank_documents(docs, target, settings, markers)


def _find_best_sample_size(ranked: DataFrame, gains: DataFrame) -> int:
    """Return the largest sample size that maximizes the cumulative `gain` of the labelled documents.

    Candidate cutoffs fall just before a labelled rank or at the last document. Each task finds the
    best cutoff within its range of ranks, and only one row per range is collected.
    """
    num_docs = ranked.count()
    range_id = F.floor(
        F.col("rank") / (num_docs // cpu_partition_count(ranked.sparkSession) + 1)
    )
    preceding_window = (
        Window.partitionBy("stretch")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_stats = (
        ranked.join(gains.hint("merge"), "doc_id")
        .withColumn("stretch", range_id)
        .withColumn(
            "end",
            F.struct(
                F.coalesce(F.sum("gain").over(preceding_window), F.lit(0.0)),
                F.col("rank") - 1,
            ),
        )
        .groupBy("stretch")
        .agg(F.sum("gain"), F.max("end"))
    )
    total_gain, cutoffs = 0.0, []
    for _, gain, (gain_at_cutoff, sample_size) in sorted(range_stats.collect()):
        cutoffs.append((total_gain + gain_at_cutoff, sample_size))
        total_gain += gain
    return max([*cutoffs, (total_gain, num_docs)])[1]


def select_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Run `resample`, targeting the documents that `labels` marks as `quality` 1 and not `toxic` 1.

    The sample size is chosen to best separate good labels from the rest. A null `quality` counts as
    unlabelled, a bad label overrides a good one for the same document, and labels without a matching
    document are ignored. With no good labels there is no target, and every text with words is selected.
    Toxicity is detected from markers shared by the labelled toxic documents, so a type of abuse or a
    language with very few labels goes undetected.
    """
    docs = deduplicate_by_id(docs)
    is_toxic = F.col("toxic").eqNullSafe(1)
    is_good = (F.col("quality") == 1) & ~is_toxic
    doc_labels = materialize(
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.every(is_good).alias("is_good"), F.some(is_toxic).alias("is_toxic"))
        .join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    in_target = F.col("is_good") & (
        seeded_uniform(f"hold out {settings.seed}") > _HOLDOUT_FRACTION
    )
    examples = doc_labels.where(in_target | F.col("is_toxic")).select(
        "doc_id", "is_toxic"
    )
    ranked = materialize_with_cleanup(
        docs.sparkSession, partial(_rank_by_examples, docs, examples, settings)
    )
    if doc_labels.where(in_target).isEmpty():
        return _flag_top_k(ranked, ranked.count())
    gain = F.when(in_target, settings.loss_cost).when(
        F.col("is_good"), settings.loss_cost / _HOLDOUT_FRACTION
    )
    return _flag_top_k(
        ranked,
        _find_best_sample_size(
            ranked, doc_labels.withColumn("gain", gain.otherwise(-1.0))
        ),
    )
