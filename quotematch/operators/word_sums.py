"""Vector join probes whose embeddings are sums of word vectors, encoded sparsely as *terms*.

A term is two 32-bit integers: a word's row index in the word vector matrix and its frequency.
A name takes a few dozen bytes as terms, against thousands as a dense vector. Terms also save compute:
once each word has been multiplied by an index block, a cosine is the sum of a few of those dot products.
These sums are quantized and used only as upper bounds. Remaining candidates are rescored on full vectors.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.vectors import (
    as_packed,
    view_packed_elements,
    row_dot_products,
    chunk_slices,
)
from quotematch.operators.blocks import (
    VectorBlock,
    dictionary_encode,
    select_cosine_candidates,
)

_TERM_BYTES = 8
# These limits bound a task's working memory, regardless of vocabulary and block size.
_BLOCK_ROWS = 16_384
_MAX_TABLE_CELLS = 32_000_000
_WORD_BATCH_SIZE = 1024
# Number of values gathered and summed per batch, small enough to stay in the CPU cache.
_GATHER_BATCH_CELLS = 150_000
# Dot products are quantized to int16; their sums stay within this value, apart from rounding error.
_QUANTIZATION_SCALE = 30_000
# Sums above this word count, or this multiple of the median total word norm, use dense multiplication.
_MAX_WORDS = 64
_MAX_NORM = 4
# So do sums whose words cancel out, leaving a norm of fewer than this many quantization steps per word.
_MIN_QUANTIZATION_STEPS = 25


def pack_terms(
    word_ids: np.ndarray, frequencies: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Pack terms into a binary column, with one row for each pair of consecutive `bounds`."""
    values = np.column_stack([word_ids, frequencies]).astype(np.int32).ravel()
    offsets = pa.array(bounds * _TERM_BYTES, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _batch_by_term_count(
    counts: np.ndarray, starts: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(sum indices, term indices)` for batches of sums with the same number of terms."""
    for count in np.unique(counts[counts > 0]).tolist():
        sum_idx = np.flatnonzero(counts == count)
        term_idx = starts[sum_idx, None] + np.arange(count)
        batch_size = max(_GATHER_BATCH_CELLS // (count * width), 1)
        for offset in range(0, len(sum_idx), batch_size):
            yield sum_idx[offset : offset + batch_size], term_idx[
                offset : offset + batch_size
            ]


class WordSums:
    """A lazy matrix view of a terms column, which sums the word vectors of each row on access."""

    def __init__(self, terms: pa.Array, word_vectors: np.ndarray):
        self.terms = terms
        self.word_vectors = word_vectors
        self.shape = len(terms), word_vectors.shape[1]
        self.words, self.repeats = (
            view_packed_elements(terms, np.int32).reshape(-1, 2).T
        )
        self.counts = pc.binary_length(terms).to_numpy() // _TERM_BYTES
        self._starts = np.cumsum(self.counts) - self.counts

    def __len__(self) -> int:
        return len(self.terms)

    def __getitem__(self, selection: slice | np.ndarray) -> np.ndarray:
        counts = self.counts[selection]
        sums = np.zeros((len(counts), self.shape[1]), np.float32)
        for sum_idx, term_idx in _batch_by_term_count(
            counts, self._starts[selection], self.shape[1]
        ):
            sums[sum_idx] = (
                self.repeats[term_idx][:, None]
                @ self.word_vectors[self.words[term_idx]]
            )[:, 0]
        return sums

    def totals(self, values: np.ndarray | int) -> np.ndarray:
        """Sum the per-term `values` for each row, weighted by term frequency."""
        return np.bincount(
            np.repeat(np.arange(len(self)), self.counts),
            self.repeats * values,
            len(self),
        )


class WordDotProductTable:
    """A lookup table of dot products between the probes' words and the current index block's unit vectors."""

    def __init__(self, word_vectors: np.ndarray, word_sums: list[WordSums]):
        self._word_vectors = word_vectors
        self.words = np.unique(np.concatenate([sums.words for sums in word_sums]))
        self.lengths = np.sqrt(row_dot_products(word_vectors, word_vectors))
        total_norms = np.concatenate(
            [sums.totals(self.lengths[sums.words]) for sums in word_sums]
        )
        total_norms = total_norms[np.isfinite(total_norms) & (total_norms > 0)]
        # With about as many distinct words as sums, it is cheaper to multiply the sums directly.
        self.pays = 0 < 1.25 * len(self.words) <= len(total_norms)
        self.scale = (
            _QUANTIZATION_SCALE / (_MAX_NORM * np.median(total_norms))
            if self.pays
            else None
        )
        self._other = self._products = None

    def serves(self, other: VectorBlock) -> bool:
        return self.pays and len(self.words) * len(other.vectors) <= _MAX_TABLE_CELLS

    def products(self, other: VectorBlock) -> np.ndarray:
        """Return the dot products, multiplied by `scale` and rounded. Words with too large a norm get zeros."""
        if other is not self._other:
            self._other, self._products = other, np.empty(
                (len(self.words), len(other.vectors)), np.int16
            )
            for offset in range(0, len(self.words), _WORD_BATCH_SIZE):
                word_ids = self.words[offset : offset + _WORD_BATCH_SIZE]
                in_range = (
                    self.lengths[word_ids, None] * self.scale <= _QUANTIZATION_SCALE
                )
                scaled = np.where(
                    in_range, self._word_vectors[word_ids] * self.scale, 0
                ).astype(np.float32)
                products = scaled @ other.units.T
                self._products[offset : offset + _WORD_BATCH_SIZE] = np.rint(
                    products, out=products
                )
        return self._products


class SummedBlock(VectorBlock):
    """A probe block backed by `WordSums`. It finds the same matches as the equivalent dense block."""

    def __init__(
        self,
        rows: pa.Table,
        vectors: WordSums,
        slots: np.ndarray,
        table: WordDotProductTable,
    ):
        super().__init__(rows, vectors, slots)
        self.table = table

    @classmethod
    def all_of(cls, rows: pa.Table, word_vectors: np.ndarray) -> list["SummedBlock"]:
        """Split rows or bundles with `terms` into small consecutive blocks that share one lookup table."""
        if "members" in rows.column_names:
            members = rows["members"].combine_chunks()
            terms = rows["terms"].take(
                np.repeat(np.arange(len(rows)), members.value_lengths())
            )
            rows = pa.Table.from_struct_array(members.flatten()).append_column(
                "terms", terms
            )
        parts = []
        for offset in range(0, len(rows), _BLOCK_ROWS):
            chunk = rows.slice(offset, _BLOCK_ROWS)
            slots, distinct_terms = dictionary_encode(chunk["terms"])
            order = np.argsort(slots, kind="stable")
            sums = WordSums(distinct_terms, word_vectors)
            parts.append((chunk.drop_columns("terms").take(order), sums, slots[order]))
        table = (
            WordDotProductTable(word_vectors, [sums for _, sums, _ in parts])
            if parts
            else None
        )
        return [cls(*part, table) for part in parts]

    def _narrowed(
        self, rows: pa.Table, used_slots: np.ndarray, slots: np.ndarray
    ) -> "SummedBlock":
        sums = WordSums(self.vectors.terms.take(used_slots), self.vectors.word_vectors)
        return SummedBlock(rows, sums, slots, self.table)

    @property
    def shared_cells(self) -> int:
        return len(self.table.words) if self.table.pays else 0

    @cached_property
    def _lookups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The lookup table rows to add, plus each sum's row count, start offset and scaled value of cosine 1.

        The count is 0 for sums that fall back to dense multiplication.
        """
        sums, table = self.vectors, self.table
        counts = sums.totals(1).astype(np.int64)
        scales = self.lengths * table.scale
        is_quantizable = (
            sums.totals(table.lengths[sums.words]) * table.scale <= _QUANTIZATION_SCALE
        )
        is_quantizable &= (counts <= _MAX_WORDS) & (
            scales >= _MIN_QUANTIZATION_STEPS * counts
        )
        rows = np.searchsorted(table.words, sums.words).astype(np.int32)
        rows = np.repeat(rows, sums.repeats * np.repeat(is_quantizable, sums.counts))
        counts = counts * is_quantizable
        return (
            rows,
            counts,
            np.cumsum(counts) - counts,
            np.where(is_quantizable, scales, _QUANTIZATION_SCALE),
        )

    def _rough_cosines(
        self, selection: slice | np.ndarray, other: VectorBlock
    ) -> np.ndarray:
        indices = np.arange(len(self.vectors))[selection]
        cosines = np.empty((len(indices), len(other.vectors)), np.float32)
        for chunk in chunk_slices(len(indices)):
            unit_vectors = (
                self.vectors[indices[chunk]] / self.lengths[indices[chunk], None]
            ).astype(np.float32)
            np.matmul(unit_vectors, other.units.T, out=cosines[chunk])
        return cosines

    def _near_vectors(
        self,
        selection: slice,
        other: VectorBlock,
        min_cosine: np.ndarray,
        top_k: int | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.table.serves(other):
            return select_cosine_candidates(
                self._rough_cosines(selection, other), min_cosine, self.slack, top_k
            )
        (rows, *per_sum_arrays), products = self._lookups, self.table.products(other)
        counts, starts, scales = (values[selection] for values in per_sum_arrays)
        quantized = np.empty((len(counts), len(other.vectors)), np.int16)
        for sum_idx, term_idx in _batch_by_term_count(
            counts, starts, len(other.vectors)
        ):
            quantized[sum_idx] = np.add.reduce(
                products.take(rows[term_idx.T], axis=0), dtype=np.int16
            )
        dense_idx = np.flatnonzero(counts == 0)
        quantized[dense_idx] = np.rint(
            self._rough_cosines(selection.start + dense_idx, other)
            * _QUANTIZATION_SCALE
        )
        # Each rounding adds at most half a step of error, both to a cosine and to the one it must beat.
        tolerance = counts + 2 + int(self.slack * _QUANTIZATION_SCALE)
        thresholds = np.floor(min_cosine.clip(-1, 1.01) * scales[:, None]).astype(
            np.int16
        )
        probe_idx, match_idx, scores = select_cosine_candidates(
            quantized, thresholds, tolerance[:, None].astype(np.int16), top_k
        )
        return probe_idx, match_idx, (scores + tolerance[probe_idx]) / scales[probe_idx]


def materialize_embeddings(df: DataFrame, word_vectors: Broadcast) -> DataFrame:
    """Replace the `terms` column with a packed `embedding` column."""

    @F.arrow_udf("binary")
    def sum_word_vectors(terms: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(terms)
        sums = WordSums(encoded.dictionary, word_vectors.value)
        return as_packed(sums[:], sums.counts > 0).take(encoded.indices)

    return df.withColumn("embedding", sum_word_vectors("terms")).drop("terms")
