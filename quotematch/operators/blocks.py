"""NumPy routines for the per-task blocks of a vector join. `vector_join` handles the partitioning."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotematch.functions.vectors import (
    as_matrix,
    as_packed,
    row_dot_products,
    chunk_slices,
)

# These limits bound a task's working memory regardless of block size.
_MAX_MATRIX_CELLS = 4_000_000
_PAIRS_PER_BATCH = 250_000
_GATHER_BATCH_SIZE = 256
_BUNDLE_ROWS = 256
_MAX_TRACKED_SCORES = 32

# Prefix filter: this fraction of the dimensions is enough to prune unrelated vectors at so high a threshold.
_OUTLINE_SHARE = 3 / 8
_HIGH_FLOOR = 0.75
# Scoring one pair individually costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 150

# Each trigram set has a bitmask signature of this prime length, stored in four 64-bit words.
_SIGNATURE_BITS = 251

State = TypeVar("State")


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[start, start + size)` into `(range index, position)` arrays."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def split_by_size(
    sizes: np.ndarray, batch_size: int = _PAIRS_PER_BATCH
) -> list[np.ndarray]:
    """Split the indices of `sizes` into contiguous batches that each total about `batch_size`."""
    batch_ids = (np.cumsum(sizes) - sizes) // batch_size
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(batch_ids)) + 1)


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to nine decimals so that floating-point error does not decide ties or cutoffs."""
    return np.floor(scores * 1e9 + 0.5) / 1e9


def top_k_indices(
    group_ids: np.ndarray, scores: np.ndarray, tie_breaker: np.ndarray, k: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of the top `k` scores in each group."""
    order = np.lexsort((tie_breaker, -scores, group_ids))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    in_top_k = ranks <= (k or len(order))
    return order[in_top_k], ranks[in_top_k].astype(np.int32)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. Several times faster than `np.unique` on large arrays."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def dictionary_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return each row's dictionary index and the dictionary of distinct values, including null."""
    encoded = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _build_inverted_index(lists: pa.ListArray) -> dict[int, np.ndarray]:
    """Map each value to the indices of the lists that contain it."""
    values = lists.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    postings = np.repeat(np.arange(len(lists)), lists.value_lengths())[order]
    return dict(zip(distinct.tolist(), np.split(postings, starts)[1:], strict=True))


def select_cosine_candidates(
    cosines: np.ndarray,
    threshold: np.ndarray,
    tolerance: np.ndarray | float,
    top_k: int | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(row, column, value)` for approximate cosines that may meet `threshold` and rank in `top_k`."""
    is_candidate = cosines >= threshold - tolerance
    if top_k and np.count_nonzero(is_candidate) > 1.5 * top_k * len(cosines):
        is_candidate &= (
            cosines >= np.partition(cosines, -top_k, axis=1)[:, [-top_k]] - tolerance
        )
    # The mask is sparse, so it is faster to pack it and scan eight entries at a time.
    packed = np.packbits(is_candidate)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    row_idx, col_idx = divmod(
        byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7), cosines.shape[1]
    )
    return row_idx, col_idx, cosines[row_idx, col_idx].astype(np.float64)


class TopScoreTracker:
    """Tracks each row's running top `k` scores. `bars` holds the lowest of them as a pruning threshold.

    A score below the threshold cannot enter the row's top `k`, so later blocks need not emit it. If
    `k` is large or unbounded, no scores are tracked and the thresholds stay at -inf.
    """

    def __init__(self, num_rows: int, k: int | None):
        self._is_held = bool(k) and k <= _MAX_TRACKED_SCORES
        self._scores = np.full((num_rows, k if self._is_held else 1), -np.inf)
        self.bars = self._scores[:, 0]

    def admit(
        self, rows: np.ndarray, ranks: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge one block's ranked scores and return a mask of the finite ones that meet the new thresholds."""
        is_finite = np.isfinite(scores)
        if self._is_held:
            row_ids, inverse = np.unique(rows, return_inverse=True)
            incoming = np.full_like(self._scores[row_ids], -np.inf)
            incoming[inverse, ranks - 1] = np.where(is_finite, scores, -np.inf)
            self._scores[row_ids] = np.sort(
                np.hstack([self._scores[row_ids], incoming])
            )[:, incoming.shape[1] :]
        return is_finite & (scores >= self.bars[rows])


class VectorBlock:
    """Rows sorted by vector, with vectors deduplicated so that each is stored and compared only once.

    `slots` maps each row to its index in `vectors`. If both blocks have `clusters`, only vectors
    that share a cluster are compared.
    """

    # Number of intermediate values computed per compared vector and shared across the block's rows.
    shared_cells = 0

    def __init__(
        self,
        rows: pa.Table,
        vectors: np.ndarray,
        slots: np.ndarray,
        clusters: pa.ListArray | None = None,
    ):
        self.rows = rows
        self.vectors = vectors
        self.slots = slots
        self.clusters = clusters
        self.sizes = np.bincount(slots, minlength=len(vectors))
        self.starts = np.cumsum(self.sizes) - self.sizes
        # Upper bound on the rounding error of a single-precision cosine.
        self.slack = (vectors.shape[1] + 8) * float(np.finfo(np.float32).eps)
        self._usable = self._state = None

    @cached_property
    def lengths(self) -> np.ndarray:
        squared_norms = np.empty(len(self.vectors))
        for chunk in chunk_slices(len(squared_norms)):
            vectors = self.vectors[chunk]
            squared_norms[chunk] = row_dot_products(vectors, vectors)
        return np.sqrt(squared_norms)

    def state(self, factory: Callable[[], State]) -> State:
        """Return this probe block's search state, created on first use and reused across index blocks."""
        if self._state is None:
            self._state = factory()
        return self._state

    @classmethod
    def of(cls, data: pa.Table | pa.RecordBatch, dimension: int) -> "VectorBlock":
        """Build a block from rows with an `embedding`, or from bundles. Nulls become zero vectors."""
        table = pa.table(data)
        packed = table["embedding"]
        if pa.types.is_list(packed.type):
            matrices = (as_matrix(chunk, dimension) for chunk in packed.chunks)
            packed = pa.chunked_array(
                [as_packed(m, m.any(axis=1)) for m in matrices], pa.binary()
            )
        slots, distinct = dictionary_encode(packed)
        vectors = as_matrix(distinct, dimension)
        rows = table.drop_columns("embedding")
        clusters = None
        if "members" in table.column_names:
            if "clusters" in table.column_names:
                clusters = (
                    table["clusters"]
                    .combine_chunks()
                    .take(np.unique(slots, return_index=True)[1])
                )
            members = table["members"].combine_chunks()
            rows = pa.Table.from_struct_array(members.flatten())
            slots = np.repeat(slots, members.value_lengths())
        order = np.argsort(slots, kind="stable")
        return cls(rows.take(order), vectors, slots[order], clusters)

    @classmethod
    def each_of(
        cls, batches: Iterable[pa.RecordBatch], dimension: int
    ) -> Iterator["VectorBlock"]:
        """Yield small blocks of consecutive rows, regardless of the input batch size."""
        return (
            cls.of(batch[chunk], dimension)
            for batch in batches
            for chunk in chunk_slices(len(batch))
        )

    def subset(self, indices: np.ndarray) -> "VectorBlock":
        """Return a block of the rows at `indices`, which must be ascending."""
        if len(indices) == len(self.slots):
            return self
        return self._narrowed(
            self.rows.take(indices),
            *np.unique(self.slots[indices], return_inverse=True),
        )

    def _narrowed(
        self, rows: pa.Table, vector_idx: np.ndarray, slots: np.ndarray
    ) -> "VectorBlock":
        clusters = None if self.clusters is None else self.clusters.take(vector_idx)
        vectors = (
            self.vectors
            if len(vector_idx) == len(self.vectors)
            else self.vectors[vector_idx]
        )
        return VectorBlock(rows, vectors, slots, clusters)

    def with_vectors(self) -> "VectorBlock":
        """Return a block of the rows whose vector has a finite, nonzero norm."""
        is_valid = np.isfinite(self.lengths) & (self.lengths > 0)
        if self._usable is None and not is_valid.all():
            self._usable = self.subset(np.flatnonzero(is_valid[self.slots]))
        return self._usable or self

    def lowest_copies(
        self,
        key_cols: list[str],
        id_col: str,
        k: int | None,
        valid_from_col: str | None = None,
    ) -> "VectorBlock":
        """Keep the `k` lowest ids in each group of rows with the same vector and `key_cols`.

        Such duplicates always tie, so the others cannot reach the top `k`. With `valid_from_col`,
        also keep rows that become valid before the last of those `k` rows does.
        """
        keys = np.column_stack(
            [self.slots, *(dictionary_encode(self.rows[name])[0] for name in key_cols)]
        )
        group_ids = np.unique(keys, axis=0, return_inverse=True)[1]
        keep_idx, _ = top_k_indices(
            group_ids, np.zeros(len(group_ids)), self.rows[id_col].to_numpy(), k
        )
        if valid_from_col:
            valid_from = self.rows[valid_from_col].to_numpy()
            cutoffs = np.full(len(group_ids), valid_from.min(initial=0))
            np.maximum.at(cutoffs, group_ids[keep_idx], valid_from[keep_idx])
            keep_idx = np.union1d(
                keep_idx, np.flatnonzero(valid_from < cutoffs[group_ids])
            )
        return self.subset(np.sort(keep_idx))

    def packed_vectors(self, rows: np.ndarray) -> pa.Array:
        """Return the packed vectors of the given rows, with zero vectors as null."""
        return as_packed(
            self.vectors[self.slots[rows]], self.lengths[self.slots[rows]] > 0
        )

    def bundles(self) -> pa.RecordBatch:
        """Group rows by cell and vector into `(cell, embedding, members)` bundles of bounded size."""
        cells = self.rows["cells"].combine_chunks()
        row_idx = np.repeat(np.arange(len(cells)), cells.value_lengths())
        cell_ids = cells.flatten().to_numpy()
        order = np.lexsort((row_idx, cell_ids))
        row_idx = row_idx[order]
        cell_ids = cell_ids[order]
        is_boundary = (np.diff(cell_ids) != 0) | (np.diff(self.slots[row_idx]) != 0)
        starts = np.union1d(
            np.flatnonzero(is_boundary) + 1, np.arange(0, len(row_idx), _BUNDLE_ROWS)
        )
        members = self.rows.drop_columns("cells").take(row_idx)
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in members.columns],
            members.column_names,
        )
        lists = pa.ListArray.from_arrays(
            pa.array([*starts, len(row_idx)], pa.int32()), structs
        )
        return pa.record_batch(
            {
                "cell": cell_ids[starts],
                "embedding": self.packed_vectors(row_idx[starts]),
                "members": lists,
            }
        )

    @cached_property
    def units(self) -> np.ndarray:
        return np.divide(
            self.vectors, self.lengths[:, None], out=np.empty_like(self.vectors)
        )

    @cached_property
    def _units_by_cluster(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        cluster_index = _build_inverted_index(self.clusters)
        return {
            cluster: (indices, self.units[indices])
            for cluster, indices in cluster_index.items()
        }

    def _rough_cosines(self, chunk: slice, other: "VectorBlock") -> np.ndarray:
        """Return single-precision cosines between a chunk of vectors and `other`; NaN for skipped pairs."""
        units = self.units[chunk]
        if self.clusters is None or other.clusters is None:
            return units @ other.units.T
        cosines = np.full((len(units), len(other.vectors)), np.nan, np.float32)
        cluster_index = _build_inverted_index(self.clusters[chunk])
        for cluster in cluster_index.keys() & other._units_by_cluster.keys():
            left_idx, (right_idx, right_units) = (
                cluster_index[cluster],
                other._units_by_cluster[cluster],
            )
            cosines[left_idx[:, None], right_idx] = units[left_idx] @ right_units.T
        return cosines

    @cached_property
    def _outlines(self) -> np.ndarray:
        """Sketch each unit vector as its prefix followed by the norm of its suffix.

        The dot product of two sketches is an upper bound on the cosine of their vectors.
        """
        prefix, suffix = np.hsplit(
            self.vectors, [int(self.vectors.shape[1] * _OUTLINE_SHARE)]
        )
        sketches = np.empty((len(prefix), prefix.shape[1] + 1), np.float32)
        np.divide(prefix, self.lengths[:, None], out=sketches[:, :-1])
        sketches[:, -1] = np.sqrt(row_dot_products(suffix, suffix)) / self.lengths
        return sketches

    def _near_vectors(
        self,
        chunk: slice,
        other: "VectorBlock",
        threshold: np.ndarray,
        top_k: int | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(index in chunk, other index, approximate cosine)` for pairs that may meet `threshold`."""
        if not top_k and self.clusters is None and threshold.min() >= _HIGH_FLOOR:
            is_candidate = (
                self._outlines[chunk] @ other._outlines.T >= threshold - self.slack
            )
            if np.count_nonzero(is_candidate) * _CELLS_PER_PAIR <= is_candidate.size:
                left_idx, right_idx = divmod(
                    np.flatnonzero(is_candidate), is_candidate.shape[1]
                )
                return (
                    left_idx,
                    right_idx,
                    self.cosines(
                        self.starts[chunk][left_idx], other, other.starts[right_idx]
                    ),
                )
        return select_cosine_candidates(
            self._rough_cosines(chunk, other), threshold, self.slack, top_k
        )

    def near_pairs(
        self,
        other: "VectorBlock",
        thresholds: np.ndarray | float = -np.inf,
        top_k: int | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield `(row, other row, approximate cosine)` for all pairs that may meet the row's threshold.

        With `top_k`, pairs ranked below that position for a row may also be pruned. All pairs of a
        row are in the same batch, and rows are in ascending order.
        """
        if not len(other.vectors) or not len(self.vectors):
            return
        thresholds = np.broadcast_to(thresholds, len(self.slots))
        min_thresholds = np.minimum.reduceat(thresholds, self.starts).astype(np.float32)
        chunk_size = max(1, _MAX_MATRIX_CELLS // len(other.vectors))
        for start in range(0, len(self.vectors), chunk_size):
            chunk = slice(start, start + chunk_size)
            threshold = min_thresholds[chunk, None]
            left_idx, right_idx, approx_cosines = self._near_vectors(
                chunk, other, threshold, top_k
            )
            hit_counts = np.bincount(left_idx, minlength=len(threshold))
            hit_offsets = np.cumsum(hit_counts) - hit_counts
            pair_counts = np.bincount(left_idx, other.sizes[right_idx], len(threshold))
            rows = np.arange(*np.searchsorted(self.slots, [start, start + chunk_size]))
            for batch in split_by_size(pair_counts[self.slots[rows] - start]):
                local_slots = self.slots[rows[batch]] - start
                row_idx, hit_idx = expand_ranges(
                    hit_offsets[local_slots], hit_counts[local_slots]
                )
                is_candidate = (
                    approx_cosines[hit_idx]
                    >= thresholds[rows[batch]][row_idx] - self.slack
                )
                row_idx = row_idx[is_candidate]
                hit_idx = hit_idx[is_candidate]
                pair_idx, other_rows = expand_ranges(
                    other.starts[right_idx[hit_idx]], other.sizes[right_idx[hit_idx]]
                )
                yield rows[batch][row_idx][pair_idx], other_rows, approx_cosines[
                    hit_idx
                ][pair_idx]

    def cosines(
        self, rows: np.ndarray, other: "VectorBlock", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return double-precision cosines for the given pairs; 0 where either vector is all zero."""
        stride = max(len(other.vectors), 1)
        pair_keys = self.slots[rows] * stride + other.slots[other_rows]
        distinct_keys, inverse = np.unique(pair_keys, return_inverse=True)
        left_idx, right_idx = divmod(distinct_keys, stride)
        norm_products = self.lengths[left_idx] * other.lengths[right_idx]
        valid_idx = np.flatnonzero(norm_products > 0)
        result = np.zeros(len(distinct_keys))
        for start in range(0, len(valid_idx), _GATHER_BATCH_SIZE):
            batch = valid_idx[start : start + _GATHER_BATCH_SIZE]
            dot_products = row_dot_products(
                self.vectors[left_idx[batch]], other.vectors[right_idx[batch]]
            )
            result[batch] = dot_products / norm_products[batch]
        return result.clip(-1, 1)[inverse]


class TrigramSets:
    """Trigram sets for a column of `pad_words` output, used to score pairs in bulk."""

    def __init__(self, padded_texts: pa.ChunkedArray):
        self.set_of_row, distinct = dictionary_encode(padded_texts)
        texts = [text or "" for text in distinct.to_pylist()]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        text_ids = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        is_space = chars == ord(" ")
        is_trigram = (text_ids[:-2] == text_ids[2:]) & ~(is_space[1:-1] & is_space[2:])
        packed_trigrams = (chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:])[is_trigram]
        self._vocabulary, trigram_ids = np.unique(packed_trigrams, return_inverse=True)
        self._width = len(self._vocabulary) + 1
        self._entries = sorted_distinct(
            text_ids[2:][is_trigram] * self._width + trigram_ids
        )
        set_ids, self._trigrams = divmod(self._entries, self._width)
        self._sizes = np.bincount(set_ids, minlength=len(texts))
        self._starts = np.cumsum(self._sizes) - self._sizes
        word_idx, bit_idx = divmod(
            self._vocabulary[self._trigrams] % _SIGNATURE_BITS, 64
        )
        self._signatures = np.zeros((4, len(texts)), np.uint64)
        np.bitwise_or.at(
            self._signatures, (word_idx, set_ids), 1 << bit_idx.astype(np.uint64)
        )

    def has_any(self) -> np.ndarray:
        """Return a mask of the rows that have trigrams. Rows without any always have similarity 0."""
        return self._sizes[self.set_of_row] > 0

    def upper_bound(
        self, rows: np.ndarray, other: "TrigramSets", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return a cheap upper bound on `similarity`.

        Each signature bit set on only one side implies at least one trigram that is not shared.
        """
        left_idx = self.set_of_row[rows]
        right_idx = other.set_of_row[other_rows]
        size = self._sizes[left_idx]
        other_size = other._sizes[right_idx]
        words = zip(self._signatures, other._signatures, strict=True)
        unmatched = sum(
            np.bitwise_count(word[left_idx] & ~other_word[right_idx])
            for word, other_word in words
        )
        max_overlap = np.minimum(size - unmatched, other_size)
        return max_overlap / np.maximum(size + other_size - max_overlap, 1)

    def similarity(
        self, rows: np.ndarray, other: "TrigramSets", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the trigram Jaccard similarity of the given pairs; 0 if either set is empty."""
        stride = max(len(other._sizes), 1)
        pair_keys = self.set_of_row[rows] * stride + other.set_of_row[other_rows]
        distinct_keys, inverse = np.unique(pair_keys, return_inverse=True)
        left_idx, right_idx = divmod(distinct_keys, stride)
        in_vocabulary = np.isin(other._vocabulary, self._vocabulary, assume_unique=True)
        vocabulary_idx = np.searchsorted(self._vocabulary, other._vocabulary)
        remapped_ids = np.where(in_vocabulary, vocabulary_idx, self._width - 1)
        entries = np.append(self._entries, -1)
        overlap = np.zeros(len(distinct_keys))
        for batch in split_by_size(other._sizes[right_idx]):
            pair_idx, positions = expand_ranges(
                other._starts[right_idx[batch]], other._sizes[right_idx[batch]]
            )
            lookup_keys = (
                left_idx[batch][pair_idx] * self._width
                + remapped_ids[other._trigrams[positions]]
            )
            is_match = (
                entries[np.searchsorted(self._entries, lookup_keys)] == lookup_keys
            )
            overlap[batch] = np.bincount(pair_idx, is_match, len(batch))
        return (
            overlap
            / np.maximum(self._sizes[left_idx] + other._sizes[right_idx] - overlap, 1)
        )[inverse]
