"""The hybrid score: a weighted sum of name meaning and part number likeness."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotematch.operators.blocks import (
    TopScoreTracker,
    TrigramSets,
    VectorBlock,
    top_k_indices,
    dictionary_encode,
    round_scores,
)

SCORE_PLACES = 9
ROUNDING_STEP = 10.0**-SCORE_PLACES
SCORE_COLUMNS = (
    "product_id bigint, vector_similarity double, pn_score double, hybrid_score double, "
    "boosted_score double, match_rank int"
)

# Copying an offer's vector out of a block takes about as long as multiplying it by this many.
_COPY_THRESHOLD = 400


@dataclass(frozen=True)
class MatchSettings:
    """How pairs are scored and which are kept. Weights are used as given, not rescaled."""

    vector_weight: float = 0.7
    part_number_weight: float = 0.3
    threshold: float = 0.6
    top_k: int | None = 5

    def __post_init__(self):
        if min(self.vector_weight, self.part_number_weight) < 0:
            raise ValueError("Weights must not be negative.")
        if self.top_k is not None and self.top_k < 1:
            raise ValueError("top_k must be at least 1, or None for no limit.")

    def weigh(self, vector_similarity, pn_score):
        """The unrounded score of numbers, arrays or columns."""
        return (
            self.vector_weight * vector_similarity + self.part_number_weight * pn_score
        )

    def hybrid_score(self, vector_similarity: Column, pn_score: Column) -> Column:
        return F.round(self.weigh(vector_similarity, pn_score), SCORE_PLACES)

    def cosine_floor(self, pn_score: float) -> float:
        """The cosine below which part numbers that are so alike cannot reach the threshold."""
        return self._floor(self.vector_weight, self.part_number_weight * pn_score)

    @property
    def part_number_floor(self) -> float:
        """The part number likeness below which even equal vectors cannot reach the threshold."""
        return self._floor(self.part_number_weight, self.vector_weight)

    def _floor(self, weight: float, other_weight: float) -> float:
        lacking = self.threshold - other_weight - ROUNDING_STEP
        return lacking / weight if weight else -np.inf


DEFAULT_SETTINGS = MatchSettings()


def _kth_highest(group: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """For each element of adjacent groups, its group's k-th highest score; -inf if it has none."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(starts, append=len(group))
    kth = np.full(len(starts), -np.inf)
    for index in np.flatnonzero(sizes >= k):
        kth[index] = np.partition(score[starts[index] :][: sizes[index]], -k)[-k]
    return np.repeat(kth, sizes)


class HybridSearch:
    """One task's search of a block of offers; a kernel for `VectorIndex.search`.

    Offers have `product_id`, `part_words`, `origin`, and a `boost` that affects only the order.
    Requests have a `key`, `part_words` and a `region`, which is empty for any. The result has the
    key and SCORE_COLUMNS. Pairs are passed over only by upper bounds on their score, so none that
    belongs in the result is lost. Requests that have met other blocks get only what ranks with
    their best so far.

    A request with a `first_product` takes no offer with a lower id, and one that is `as_of` some
    time takes none that was `offered_at` a later one. The offers' `carried` columns end the result.
    """

    def __init__(
        self,
        settings: MatchSettings,
        key: str,
        offers: VectorBlock,
        carried: Sequence[str] = (),
    ):
        alike = ["part_words", "origin", "boost"]
        offers, since = offers.with_vectors(), None
        if "offered_at" in offers.rows.column_names:
            since = "offered_at"
            offers = offers.lowest_copies([*alike, since], "product_id", settings.top_k)
        self._settings = settings
        self._key = key
        self._carried = carried
        self._offers = offers.lowest_copies(alike, "product_id", settings.top_k, since)
        rows = self._offers.rows
        self._offered = TrigramSets(rows["part_words"])
        self._names_a_part = rows["part_words"].is_valid().to_numpy()
        self._origin, self._origins = dictionary_encode(rows["origin"])
        self._product_id = rows["product_id"].to_numpy()
        self._boost = rows["boost"].to_numpy()

    def __call__(self, requests: VectorBlock) -> Iterator[pa.Table]:
        requests = requests.with_vectors()
        top_k = self._settings.top_k
        rows = requests.rows
        wanted, leaders = requests.state(
            lambda: (TrigramSets(rows["part_words"]), TopScoreTracker(len(rows), top_k))
        )
        for request, offer, ceiling in self._candidates(requests, wanted, leaders.bars):
            if top_k:
                # The true scores of the most promising few set a bar that most others cannot reach.
                tried = ceiling >= _kth_highest(request, ceiling, top_k)
                known = np.full(len(request), -np.inf)
                scores = self._scores(requests, wanted, request[tried], offer[tried])
                known[tried] = scores["boosted_score"]
                hopeful = ceiling >= _kth_highest(request, known, top_k)
                request, offer = request[hopeful], offer[hopeful]
            scores = self._scores(requests, wanted, request, offer)
            top, rank = top_k_indices(
                request, scores["boosted_score"], scores["product_id"], top_k
            )
            passes = leaders.admit(request[top], rank, scores["boosted_score"][top])
            top, rank = top[passes], rank[passes]
            found = {self._key: rows[self._key].take(request[top])}
            found |= {name: values[top] for name, values in scores.items()}
            facts = {
                name: self._offers.rows[name].take(offer[top]) for name in self._carried
            }
            yield pa.table(found | {"match_rank": rank} | facts)

    def _candidates(
        self, requests: VectorBlock, wanted: TrigramSets, bars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The allowed pairs that may reach threshold and bar, with a ceiling on their boosted score."""
        settings = self._settings
        limits = list(self._limits(requests.rows))
        takes_any_part = requests.rows["part_words"].is_null().to_numpy()
        for request, offer, rough in self.near_pairs(requests, wanted, bars):
            kept = takes_any_part[request] | self._names_a_part[offer]
            for ceilings, values in limits:
                kept &= values[offer] <= ceilings[request]
            request = request[kept]
            offer = offer[kept]
            rough = rough[kept]
            likeness = wanted.upper_bound(request, self._offered, offer)
            ceiling = (
                settings.weigh(rough + requests.slack, likeness) + 2 * ROUNDING_STEP
            )
            kept = ceiling >= settings.threshold
            request, offer, ceiling = (
                request[kept],
                offer[kept],
                ceiling[kept] + self._boost[offer[kept]],
            )
            kept = ~(ceiling < bars[request])
            yield request[kept], offer[kept], ceiling[kept]

    def _limits(self, requests: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A value of each request, and a value of each offer that must not exceed it."""
        offers = self._offers.rows
        if "first_product" in requests.column_names:
            yield ~requests["first_product"].to_numpy(), ~self._product_id
        if "as_of" in requests.column_names and "offered_at" in offers.column_names:
            yield requests["as_of"].to_numpy(), offers["offered_at"].to_numpy()

    def near_pairs(
        self,
        requests: VectorBlock,
        wanted: TrigramSets,
        bars: np.ndarray | float = -np.inf,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pairs within each request's region whose rough cosine reaches what the request needs.

        A vector is multiplied once: by a copy of its region's offers if it is one of many that
        are wanted in that region alone and shares no work with the others, and otherwise by all.
        """
        settings = self._settings
        floor = self._settings.cosine_floor
        floors = np.where(wanted.has_any(), floor(pn_score=1), floor(pn_score=0))
        if settings.vector_weight and np.isfinite(settings.threshold):
            needed = bars - np.fmax.reduce(self._boost, initial=0) - ROUNDING_STEP
            floors += np.fmax(needed - settings.threshold, 0) / settings.vector_weight
        anywhere = len(self._origins)
        named = (
            pc.index_in(requests.rows["region"], self._origins).fill_null(-1).to_numpy()
        )
        regions = np.where(
            pc.equal(requests.rows["region"], "").to_numpy(), anywhere, named
        )
        ends = [
            end.reduceat(regions, requests.starts) for end in (np.minimum, np.maximum)
        ]
        own, which, counts = np.unique(
            np.where(np.equal(*ends), ends[0], anywhere),
            return_inverse=True,
            return_counts=True,
        )
        is_copied = (counts >= _COPY_THRESHOLD) & (requests.shared_cells == 0)
        scopes = np.where(is_copied, own, anywhere)[which][requests.slots]
        floors[regions < 0] = np.inf
        for scope in np.unique(scopes[regions >= 0]):
            asking = np.flatnonzero(scopes == scope)
            offering = np.flatnonzero((self._origin == scope) | (scope == anywhere))
            pairs = requests.subset(asking).near_pairs(
                self._offers.subset(offering), floors[asking]
            )
            for request, offer, rough in pairs:
                request, offer = asking[request], offering[offer]
                kept = (regions[request] == anywhere) | (
                    regions[request] == self._origin[offer]
                )
                yield request[kept], offer[kept], rough[kept]

    def _scores(
        self,
        requests: VectorBlock,
        wanted: TrigramSets,
        request: np.ndarray,
        offer: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """The pairs' true scores. Those below the threshold have a `boosted_score` of -inf."""
        cosine = requests.cosines(request, self._offers, offer)
        pn_score = wanted.similarity(request, self._offered, offer)
        hybrid = round_scores(self._settings.weigh(cosine, pn_score))
        passes = hybrid >= self._settings.threshold
        return {
            "product_id": self._product_id[offer],
            "vector_similarity": cosine,
            "pn_score": pn_score,
            "hybrid_score": hybrid,
            "boosted_score": np.where(
                passes, round_scores(hybrid + self._boost[offer]), -np.inf
            ),
        }
