"""Latent semantic space for a benchmark, and cosine similarity search over corpus windows."""

import math
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotematch.llm.corpus import split_batches_by_bytes
from quotematch.llm.passages import (
    STRIP_WORDS,
    Passages,
    decode_term_ids,
    term_counts,
    tf_idf,
)
from quotematch.llm.randomized_svd import SparseRows, right_singular_vectors
from quotematch.llm.task_sums import sum_over_tasks

# Term IDs wrap around at this many columns, which bounds the basis size for any benchmark.
_NUM_COLUMNS = 1 << 15

# Cosine similarities are computed in blocks of this many benchmark passages by this many windows.
_PASSAGE_BLOCK_SIZE = 512
_WINDOW_BLOCK_SIZE = 256

# Number of benchmark rows per block passed to the SVD.
_LOCAL_ROWS = 1 << 15


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1e-12)[:, None]


def _blocks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


class LatentSpace(NamedTuple):
    """Per-term IDF, the number of corpus passages it was computed from, and the SVD basis."""

    idf: np.ndarray
    corpus_passages: int
    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        encoded_docs: DataFrame,
        benchmark_passages: np.ndarray,
        num_terms: int,
        rank: int,
        benchmark_weight: float,
        seed: int,
    ):
        """Fit on all corpus passages plus the benchmark, weighted `benchmark_weight` times the corpus total."""
        dtype = benchmark_passages.dtype
        num_columns = min(num_terms, _NUM_COLUMNS)

        def iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in split_batches_by_bytes(batches, "terms"):
                yield Passages.of(
                    decode_term_ids(batch, dtype), overlapping=False
                ).terms()

        def accumulate_frequencies(
            totals: np.ndarray, batches: Iterator[pa.RecordBatch]
        ) -> None:
            for passages in iter_passages(batches):
                np.add.at(totals, term_counts(passages).columns, 1)
                totals[0] += len(passages)

        frequencies = sum_over_tasks(
            encoded_docs.select("terms"), accumulate_frequencies, (num_terms,), np.int64
        )
        idf = np.log((frequencies[0] + 2) / (frequencies + 1)).astype(np.float32)
        benchmark_norm = math.sqrt(
            benchmark_weight * max(frequencies[0], 1) / len(benchmark_passages)
        )

        def vectorize(passages: np.ndarray, norm: float = 1.0) -> SparseRows:
            rows = tf_idf(passages, idf, norm)
            return replace(rows, columns=rows.columns % num_columns)

        basis = right_singular_vectors(
            encoded_docs.select("terms"),
            lambda batches: map(vectorize, iter_passages(batches)),
            num_columns,
            rank,
            [
                vectorize(block, benchmark_norm)
                for block in _blocks(benchmark_passages, _LOCAL_ROWS)
            ],
            seed=seed,
        )
        return cls(idf, int(frequencies[0]), basis)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Embed each row of term IDs. Embeddings are sums over words, so adjacent rows can be added."""
        term_ids = rows[rows > 0].astype(np.intp)
        weighted = SparseRows(
            np.count_nonzero(rows, axis=1),
            term_ids % len(self.basis),
            self.idf[term_ids],
        )
        return weighted @ self.basis

    def cosines(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        return np.vecdot(
            _l2_normalize(self.project(rows)), _l2_normalize(self.project(other_rows))
        )

    def search(
        self,
        corpus: Passages,
        benchmark_passages: np.ndarray,
        query_indices: np.ndarray,
        min_cosine: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (corpus passage indices, benchmark passage indices, cosines) for similar pairs.

        Only the benchmark passages at `query_indices` are searched for. Surrounding words would
        dilute the similarity of a short item, so passages that fit in one strip are compared with
        one-strip windows, and all others with two-strip windows. Consecutive windows overlap by
        half, and each is attributed to the corpus passage in which it starts.
        """
        half_vectors = self.project(corpus.strips.reshape(-1, STRIP_WORDS // 2))
        corpus_indices = np.arange(len(corpus.text))
        first_strip = corpus.first_strip
        narrow_map = np.full(len(half_vectors) - 1, -1)
        wide_map = np.full(len(corpus.strips) - 1, -1)
        narrow_map[2 * first_strip + 2] = narrow_map[2 * first_strip + 1] = narrow_map[
            2 * first_strip
        ] = wide_map[first_strip] = corpus_indices
        is_short = (
            np.count_nonzero(benchmark_passages[query_indices], axis=1) <= STRIP_WORDS
        )
        yield from self._near(
            half_vectors,
            narrow_map,
            benchmark_passages,
            query_indices[is_short],
            min_cosine,
        )
        yield from self._near(
            half_vectors[::2] + half_vectors[1::2],
            wide_map,
            benchmark_passages,
            query_indices[~is_short],
            min_cosine,
        )

    def _near(
        self,
        segments: np.ndarray,
        window_to_passage: np.ndarray,
        benchmark_passages: np.ndarray,
        query_indices: np.ndarray,
        min_cosine: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search windows of two adjacent segments, skipping those not mapped to a corpus passage."""
        squared_norms = np.vecdot(segments, segments)
        cross_terms = np.vecdot(segments[:-1], segments[1:])
        norms = np.sqrt(
            np.maximum(squared_norms[:-1] + squared_norms[1:] + 2 * cross_terms, 1e-12)
        )
        thresholds = np.where(window_to_passage >= 0, min_cosine * norms, np.inf)[
            :, None
        ]
        for block in _blocks(query_indices, _PASSAGE_BLOCK_SIZE):
            query_vectors = _l2_normalize(self.project(benchmark_passages[block])).T
            for start in range(0, len(window_to_passage), _WINDOW_BLOCK_SIZE):
                products = (
                    segments[start : start + _WINDOW_BLOCK_SIZE + 1] @ query_vectors
                )
                products = products[:-1] + products[1:]
                hits = np.flatnonzero(
                    products >= thresholds[start : start + _WINDOW_BLOCK_SIZE]
                )
                windows = start + hits // len(block)
                yield window_to_passage[windows], block[
                    hits % len(block)
                ], products.ravel()[hits] / norms[windows]
