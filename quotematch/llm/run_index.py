"""N-gram index that finds every verbatim quote of a benchmark passage, which cosine similarity can miss."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotematch.llm.passages import STRIP_WORDS, Passages
from quotematch.operators.blocks import expand_ranges, split_by_size

# The 64-bit FNV prime.
_HASH_MULTIPLIER = np.uint64(0x100000001B3)


def _iter_ngram_hashes(
    terms: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(n, start offsets, hashes)` of the n-grams for n in 1..`max_length`. `terms` must end in 0."""
    starts = np.arange(len(terms))
    hashes = np.zeros(len(terms), np.uint64)
    for length in range(1, max_length + 1):
        last_terms = terms[starts + (length - 1)]
        valid = np.flatnonzero(last_terms)
        starts = starts[valid]
        hashes = (hashes[valid] ^ last_terms[valid]) * _HASH_MULTIPLIER
        yield length, starts, hashes


class NgramIndex:
    """Inverted index of benchmark passages by n-grams of length `words`. A shorter passage is one n-gram."""

    def __init__(self, passages: np.ndarray, words: int):
        lengths = np.minimum(np.count_nonzero(passages, axis=1), words)
        padded = np.pad(passages, ((0, 0), (0, 1)))
        self._by_length = {}
        for length, starts, hashes in _iter_ngram_hashes(padded.ravel(), words):
            passage_ids = starts // padded.shape[1]
            if len(selected := np.flatnonzero(lengths[passage_ids] == length)):
                selected = selected[np.argsort(hashes[selected])]
                unique_hashes, offsets, counts = np.unique(
                    hashes[selected], return_index=True, return_counts=True
                )
                self._by_length[length] = (
                    pa.array(unique_hashes),
                    offsets,
                    counts,
                    passage_ids[selected],
                )

    def search(
        self, corpus_passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (corpus, benchmark) passage ids where a shared n-gram starts in the corpus passage."""
        for length, starts, hashes in _iter_ngram_hashes(
            corpus_passages.strips.ravel(), max(self._by_length, default=0)
        ):
            if length not in self._by_length:
                continue
            unique_hashes, offsets, counts, benchmark_ids = self._by_length[length]
            ngram_ids = pc.index_in(hashes, unique_hashes).fill_null(-1).to_numpy()
            corpus_ids = (
                np.searchsorted(
                    corpus_passages.first_strip,
                    starts[ngram_ids >= 0] // STRIP_WORDS,
                    "right",
                )
                - 1
            )
            ngram_ids = ngram_ids[ngram_ids >= 0]
            for batch in split_by_size(counts[ngram_ids]):
                match_idx, posting_idx = expand_ranges(
                    offsets[ngram_ids[batch]], counts[ngram_ids[batch]]
                )
                yield divmod(
                    np.unique(
                        corpus_ids[batch][match_idx] << 32 | benchmark_ids[posting_idx]
                    ),
                    1 << 32,
                )
