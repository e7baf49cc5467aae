"""Verify candidate leaks by checking the region around a corpus passage for a benchmark passage."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quotematch.llm.latent_search import LatentSpace
from quotematch.llm.passages import (
    PASSAGE_WORDS,
    STRIP_WORDS,
    Passages,
    lcs_length,
    mask_absent_terms,
    mask_unquoted_terms,
)


@dataclass(frozen=True)
class LeakSettings:
    rank: int = 128
    # Weight of the benchmark in the SVD, as a multiple of the whole corpus's weight.
    benchmark_weight: float = 4.0
    min_cosine: float = 0.4
    # Fraction of a benchmark passage, matched in order, that counts as a leak without the answer.
    copied_overlap: float = 0.7
    # Fraction that counts as a leak if `min_answer_share` of the answer's IDF also appears, in any order.
    reworded_overlap: float = 0.45
    min_answer_share: float = 0.5
    # Common words can align by chance, so this fraction of the passage's IDF must also be present.
    min_information: float = 0.45
    # If the answer is present, this cosine and IDF fraction count as a leak regardless of word order.
    reordered_cosine: float = 0.6
    reordered_information: float = 0.55
    # Matches with fewer words count only if statistically significant. Shorter items must match in full.
    min_shared_words: int = 8
    # Significance level: expected co-occurrences in the corpus if words were drawn independently.
    chance: float = 0.01
    # For an item without an answer, this many trailing words are used as the answer.
    answer_words: int = 8
    # Maximum amount of benchmark text to collect and broadcast at a time.
    shard_bytes: int = 32 << 20
    seed: int = 0
    # This many consecutive words of an item count as a leak. Runs of up to 17 always fit in one passage.
    run_words: int = 13


class BenchmarkShard(NamedTuple):
    """A benchmark shard: each item's ID, length and answer, and each passage with its item index."""

    ids: list[int]
    lengths: list[int]
    answers: list[np.ndarray]
    passages: np.ndarray
    owners: np.ndarray


def sum_distinct_idf(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Sum the IDF of the distinct terms in each row."""
    sorted_terms = np.sort(rows, axis=-1)
    return idf[sorted_terms].sum(
        axis=-1, dtype=float, where=np.diff(sorted_terms, axis=-1, prepend=0) > 0
    )


class LeakChecker:
    """Verifies candidate passage pairs between one benchmark shard and one corpus."""

    def __init__(
        self, items: BenchmarkShard, space: LatentSpace, settings: LeakSettings
    ):
        self._items = items
        self._idf = space.idf
        self._settings = settings
        self._words = np.count_nonzero(items.passages, axis=1)
        # Total IDF above which terms co-occur less often than `chance`: for one passage, and for any passage.
        self._unlikely = math.log((space.corpus_passages + 1) / settings.chance)
        self._unlikely_for_any = self._unlikely + math.log(len(items.passages))
        self.is_short = self._words < settings.min_shared_words

    def is_telling(self) -> np.ndarray:
        """Flag benchmark passages distinctive enough to indicate a leak; "yes" occurs in any corpus."""
        items = self._items
        is_distinctive = ~self.is_short
        for row in np.flatnonzero(self.is_short & (self._words > 0)):
            terms = np.append(items.passages[row], items.answers[items.owners[row]])
            adjacency_bonus = (self._words[row] - 1) * math.log(PASSAGE_WORDS)
            is_distinctive[row] = (
                sum_distinct_idf(terms, self._idf) + adjacency_bonus >= self._unlikely
            )
        return is_distinctive

    def _is_quoted(
        self,
        benchmark_indices: np.ndarray,
        regions: np.ndarray,
        lcs_lengths: np.ndarray,
    ) -> np.ndarray:
        """Flag regions that contain their whole passage, or a non-boilerplate run of `run_words` words.

        A run is boilerplate if its mean IDF is below `min_information` times that of the other terms.
        """
        idf = self._idf
        required_lengths = np.minimum(
            self._words[benchmark_indices], self._settings.run_words
        )
        is_quoted = np.zeros(len(benchmark_indices), bool)
        for length in np.unique(
            required_lengths[lcs_lengths >= required_lengths]
        ).tolist():
            candidates = np.flatnonzero(
                (required_lengths == length) & (lcs_lengths >= length)
            )
            passages = self._items.passages[benchmark_indices[candidates]]
            quotes = mask_unquoted_terms(passages, regions[candidates], length)
            for row in np.flatnonzero(quotes.any(axis=1)):
                quoted_terms = list(set(quotes[row].tolist()) - {0})
                other_terms = list(set(passages[row].tolist()) - {0, *quoted_terms})
                min_mean_idf = (
                    self._settings.min_information * idf[other_terms].mean()
                    if other_terms
                    else 0
                )
                is_quoted[candidates[row]] = idf[quoted_terms].mean() >= min_mean_idf
        return is_quoted

    def _answer_share(self, terms: np.ndarray, start: int, item_index: int) -> float:
        """Return the fraction of the answer's IDF found around or after the passage at `start`."""
        answer = self._items.answers[item_index]
        lookahead = (
            PASSAGE_WORDS + self._items.lengths[item_index] + len(answer) + STRIP_WORDS
        )
        nearby_terms = terms[max(start - STRIP_WORDS, 0) : start + lookahead]
        matched_terms = list(set(answer.tolist()).intersection(nearby_terms.tolist()))
        return math.fsum(self._idf[matched_terms]) / math.fsum(self._idf[answer])

    def confirm(
        self,
        texts: list[np.ndarray],
        corpus: Passages,
        corpus_indices: np.ndarray,
        benchmark_indices: np.ndarray,
        cosines: np.ndarray,
    ) -> Iterator[tuple[int, int, tuple]]:
        """Yield (text index, item ID, metrics) for each candidate pair confirmed as a leak."""
        settings = self._settings
        passages = self._items.passages[benchmark_indices]
        regions = corpus.terms(corpus_indices, margin=1)
        lcs_lengths = lcs_length(passages, regions)
        overlaps = lcs_lengths / self._words[benchmark_indices]
        is_quoted = self._is_quoted(benchmark_indices, regions, lcs_lengths)
        is_similar = cosines >= settings.reordered_cosine
        pairs = np.flatnonzero(
            is_quoted
            | ~self.is_short[benchmark_indices]
            & (is_similar | (overlaps >= settings.reworded_overlap))
        )
        matched_terms = mask_absent_terms(passages[pairs], regions[pairs])
        matched_idf = sum_distinct_idf(matched_terms, self._idf)
        idf_share = matched_idf / sum_distinct_idf(passages[pairs], self._idf)
        is_significant = matched_idf >= self._unlikely
        ordered_overlap = (idf_share >= settings.min_information) * overlaps[pairs]
        has_long_lcs = lcs_lengths[pairs] >= settings.min_shared_words
        has_enough_matches = (
            np.count_nonzero(matched_terms, axis=1) >= settings.min_shared_words
        )
        kind_masks = {
            "quoted": is_quoted[pairs],
            "copied": (ordered_overlap >= settings.copied_overlap)
            & (has_long_lcs | (matched_idf >= self._unlikely_for_any)),
            "reworded": (ordered_overlap >= settings.reworded_overlap) & has_long_lcs,
            "reordered": is_similar[pairs]
            & (idf_share >= settings.reordered_information)
            & has_enough_matches
            & is_significant,
        }
        kinds = np.select(list(kind_masks.values()), list(kind_masks), "")
        for pair, kind in zip(pairs[kinds != ""], kinds[kinds != ""].tolist()):
            text_index = corpus.text[corpus_indices[pair]]
            start = int(corpus.start[corpus_indices[pair]])
            item_index = self._items.owners[benchmark_indices[pair]]
            answer_share = self._answer_share(texts[text_index], start, item_index)
            needs_answer = (
                kind in ("reworded", "reordered")
                or self.is_short[benchmark_indices[pair]]
            )
            if not needs_answer or answer_share >= settings.min_answer_share:
                metrics = (
                    float(overlaps[pair]),
                    answer_share,
                    float(cosines[pair]),
                    start,
                    kind,
                )
                yield text_index, self._items.ids[item_index], metrics
