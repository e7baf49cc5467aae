"""Per-task divergence computation over a subset of a language's term blocks, for all its sources.

Each source pair has a contingency table whose *joint cells* hold the number of terms with a given
count in each source. Cells where both counts are positive are computed with AND and popcount. Cells
with a zero count need no bitset: they are the complement, derived by subtracting the other cells
from each level's size and from the total number of terms.

Each pair therefore starts from a baseline that assumes no shared terms, and every cell found from
the bitsets adds a correction. Partial sums may overflow 64 bits, but the total remains exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of 64-bit words per bitset block.
BLOCK_WORDS = 8

# Approximate per-task limits on the cells processed at once and the pair sums held in memory.
_CELLS_PER_CHUNK = 1 << 16
_PAIRS_AT_ONCE = 1 << 18


def _divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _chunk_rows(
    rows: np.ndarray, width: int, cells_per_chunk: int = _CELLS_PER_CHUNK
) -> Iterator[np.ndarray]:
    """Split the rows of a table with `width` columns into chunks of about `cells_per_chunk` cells."""
    chunk_size = cells_per_chunk // max(width, 1) + 1
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


class _CountLevels:
    """Bitsets for positive count levels, plus each source's smoothed probability of an absent term."""

    def __init__(self, levels: pa.Table, sources: pa.Array, absent_probs: np.ndarray):
        levels = levels.sort_by([("block", "ascending"), ("source", "ascending")])
        words = pc.list_flatten(levels["bits"].combine_chunks()).to_numpy()
        self._bits = words.view(np.uint64).reshape(-1, BLOCK_WORDS)
        self._blocks = np.split(
            np.arange(len(levels)), np.flatnonzero(np.diff(levels["block"])) + 1
        )
        self._owner = pc.index_in(levels["source"], sources).to_numpy().astype(np.int64)
        self._p = levels["p"].to_numpy()
        self._absent = absent_probs

    def _owned_by(self, source_range: np.ndarray, levels: np.ndarray) -> np.ndarray:
        return levels[
            (source_range[0] <= self._owner[levels])
            & (self._owner[levels] <= source_range[-1])
        ]

    def _without_common_terms(self, source_range: np.ndarray) -> np.ndarray:
        source_idx = self._owner
        p = self._p
        absent_probs = self._absent
        # A level that spans multiple blocks is represented by its first bitset.
        _, levels, level_idx = np.unique(
            source_idx << 32 | p, return_index=True, return_inverse=True
        )
        sizes = np.zeros_like(p)
        term_counts = np.zeros_like(absent_probs)
        np.add.at(
            sizes,
            levels[level_idx],
            np.bitwise_count(self._bits).sum(axis=1, dtype=np.int64),
        )
        np.add.at(term_counts, source_idx, sizes)
        all_terms = [np.bitwise_or.reduce(self._bits[block]) for block in self._blocks]
        absent_from_both = (
            int(np.bitwise_count(all_terms).sum())
            - term_counts[source_range, None]
            - term_counts
        )
        sums = absent_from_both * _divergence_term(
            absent_probs[source_range, None], absent_probs
        )
        for left in _chunk_rows(
            self._owned_by(source_range, levels), len(absent_probs)
        ):
            np.add.at(
                sums,
                source_idx[left] - source_range[0],
                sizes[left, None] * _divergence_term(p[left, None], absent_probs),
            )
        for right in _chunk_rows(levels, len(source_range)):
            np.add.at(
                sums.T,
                source_idx[right],
                sizes[right, None]
                * _divergence_term(absent_probs[source_range], p[right, None]),
            )
        return sums

    def _joint_cells(
        self, source_range: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bitset indices in `source_range`, the bitsets they intersect, and the intersection sizes."""
        for block in self._blocks:
            words = self._bits[block].T.copy()
            for left in _chunk_rows(self._owned_by(source_range, block), len(block)):
                joint_counts = np.zeros((len(left), len(block)), np.uint16)
                for left_word, right_word in zip(self._bits[left].T, words):
                    joint_counts += np.bitwise_count(left_word[:, None] & right_word)
                cells = np.flatnonzero(joint_counts > 0)
                row = cells // len(block)
                yield left[row], block[cells - row * len(block)], joint_counts.ravel()[
                    cells
                ]

    def values(self, source_range: np.ndarray) -> np.ndarray:
        """Compute the partial divergence of each source in the contiguous `source_range` from all sources."""
        sums = self._without_common_terms(source_range)
        source_idx = self._owner
        p = self._p
        absent_probs = self._absent[self._owner]

        def divergence_delta(left: np.ndarray, q: np.ndarray) -> np.ndarray:
            return _divergence_term(p[left], q) - _divergence_term(
                absent_probs[left], q
            )

        for left, right, joint_counts in self._joint_cells(source_range):
            # Cells for the same bitset and right-hand source are contiguous and share a complement.
            run_starts = np.flatnonzero(
                np.diff(left << 32 | source_idx[right], prepend=-1) != 0
            )
            corrections = np.add.reduceat(
                joint_counts * divergence_delta(left, p[right]), run_starts
            )
            left, right = left[run_starts], right[run_starts]
            corrections -= np.add.reduceat(
                joint_counts, run_starts, dtype=np.int64
            ) * divergence_delta(left, absent_probs[right])
            np.add.at(
                sums.ravel(),
                (source_idx[left] - source_range[0]) * sums.shape[1]
                + source_idx[right],
                corrections,
            )
        return sums


def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `(lang, source, item, value)` for each ordered pair of sources.

    Input rows are `(lang, source, block, count, bits, p)`. Every source in the language must have
    one row with count 0, for which `block` and `bits` are optional.
    """
    table = pa.Table.from_batches(batches)
    zero_count_rows = table.filter(pc.equal(table["count"], 0))
    sources = zero_count_rows["source"].combine_chunks()
    levels = _CountLevels(
        table.filter(pc.greater(table["count"], 0)),
        sources,
        zero_count_rows["p"].to_numpy(),
    )
    source_indices = np.arange(len(sources))
    for source_range in _chunk_rows(source_indices, len(sources), _PAIRS_AT_ONCE):
        row, item = np.nonzero(source_range[:, None] != source_indices)
        pairs = [
            pa.repeat(table["lang"][0], len(row)),
            sources.take(source_range[row]),
            sources.take(item),
        ]
        yield pa.record_batch(
            [*pairs, levels.values(source_range)[row, item]],
            ["lang", "source", "item", "value"],
        )
