"""Marker words that identify unwanted documents, such as insults in toxic text.

Markers are learned from examples in any language, without a predefined word list. Words are
represented by their hashes, ignoring ASCII case and punctuation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.llm.corpus import as_bytes, split_batches_by_bytes
from quotematch.llm.word_hashes import hash_folded_words, group_positions
from quotematch.session import materialize, temporary_scratch

NO_MARKERS = np.empty(0, np.int64)


def _extract_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each document's distinct words, hashing the first occurrence's neighbours as `context`."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, counts = hash_folded_words(batch["text"].to_pylist())
            words = hashes.view(np.int64)
            doc_indices, positions = group_positions(counts)
            prev_words = np.roll(words, 1) * (positions > 0)
            next_words = np.roll(words, -1) * (positions < counts[doc_indices] - 1)
            _, first_indices = np.unique(words ^ doc_indices, return_index=True)
            yield pa.record_batch(
                {
                    "word": words[first_indices],
                    "context": (3 * prev_words + next_words)[first_indices],
                }
            )

    return as_bytes(docs).mapInArrow(extract_words, "word bigint, context bigint")


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Return one class's term of the log-likelihood ratio against equal word frequency in both classes."""
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def find_markers(
    unwanted_docs: DataFrame,
    wanted_docs: DataFrame,
    min_share: float,
    min_lift: float,
    min_log_likelihood_ratio: float,
) -> np.ndarray:
    """Return the sorted hashes of words at least `min_lift` times as frequent in `unwanted_docs`.

    The difference must reach `min_log_likelihood_ratio`. In unwanted documents, a word is counted
    at most once per document and once per context, so neither one long document nor many
    near-duplicates can turn incidental words into markers. A marker must account for at least
    `min_share` of those counts, so there are at most `1 / min_share` markers. The result is empty
    if either input has no text.
    """
    unwanted_words = (
        _extract_first_occurrences(unwanted_docs)
        .distinct()
        .selectExpr("word", "1 AS bad", "0 AS good")
    )
    wanted_words = _extract_first_occurrences(wanted_docs).selectExpr(
        "word", "0 AS bad", "1 AS good"
    )
    sums = F.sum("bad").alias("bad"), F.sum("good").alias("good")
    with temporary_scratch(unwanted_docs.sparkSession):
        word_counts = materialize(
            unwanted_words.union(wanted_words).groupBy("word").agg(*sums)
        )
        total_bad, total_good = word_counts.select(*sums).first()
        if not total_bad or not total_good:
            return NO_MARKERS
        bad, good = F.col("bad"), F.col("good")
        pooled_rate = (bad + good) / (total_bad + total_good)
        markers = word_counts.where(
            (
                bad / total_bad
                >= F.greatest(F.lit(min_share), min_lift * good / total_good)
            )
            & (
                _log_likelihood_term(bad, pooled_rate * total_bad)
                + _log_likelihood_term(good, pooled_rate * total_good)
                >= min_log_likelihood_ratio
            )
        )
        return np.sort(markers.select("word").toArrow()["word"].to_numpy())


def marker_numbers(
    texts: list[bytes], markers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and its 1-based index in `markers`, or 0 for non-markers."""
    hashes, counts = hash_folded_words(texts)
    words = hashes.view(np.int64)
    marker_ids = np.searchsorted(markers, words, side="right")
    return group_positions(counts)[0], marker_ids * (
        np.append(0, markers)[marker_ids] == words
    )
