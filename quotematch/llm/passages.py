"""Split texts into overlapping passages of term IDs, and run vectorized operations on them.

A term is a word in the benchmark vocabulary, with IDs starting at 1. Out-of-vocabulary words are
encoded as 0: they occupy a position in a passage but never match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotematch.llm.randomized_svd import SparseRows
from quotematch.llm.word_hashes import hash_folded_words, group_positions

# Texts are split into fixed-size strips, and a passage is two adjacent strips. Any run of 17 words
# therefore fits within some passage, and a passage's words map to the bits of a 32-bit integer.
STRIP_WORDS = 16
PASSAGE_WORDS = 2 * STRIP_WORDS

_OTHER_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_SCRIPT = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words, ignoring case and punctuation. In scripts without spaces, each character is a word."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATOR, " ")
    texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT, r" \0 ").cast(
        pa.binary()
    )
    return hash_folded_words(texts.to_pylist())


def encode_terms(texts: pa.Array, vocabulary: np.ndarray) -> list[np.ndarray]:
    """Encode each text as term IDs, given a `vocabulary` of term hashes."""
    hashes, counts = hash_normalized_words(texts)
    term_ids = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy() + 1
    return np.split(
        term_ids.astype(np.min_scalar_type(len(vocabulary))), np.cumsum(counts)[:-1]
    )


def decode_term_ids(batch: pa.RecordBatch, dtype: np.dtype) -> list[np.ndarray]:
    """Decode each text's term IDs from the binary `terms` column."""
    return [np.frombuffer(buffer, dtype) for buffer in batch["terms"].to_pylist()]


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts, padded with an empty strip before, between and after texts."""

    strips: np.ndarray
    first_strip: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray], overlapping: bool = True) -> "Passages":
        word_counts = np.array([len(terms) for terms in texts])
        strip_counts = np.maximum(-(-word_counts // STRIP_WORDS), 2)
        strip_offsets = np.cumsum(strip_counts + 1) - strip_counts
        strips = np.zeros(
            (strip_offsets[-1] + strip_counts[-1] + 2, STRIP_WORDS), texts[0].dtype
        )
        for offset, terms in zip(strip_offsets * STRIP_WORDS, texts):
            strips.ravel()[offset : offset + len(terms)] = terms
        text_indices, strip_indices = group_positions(
            strip_counts - 1 if overlapping else (strip_counts + 1) // 2
        )
        strip_indices *= 1 if overlapping else 2
        return cls(
            strips,
            strip_offsets[text_indices] + strip_indices,
            text_indices,
            strip_indices * STRIP_WORDS,
        )

    def terms(
        self, indices: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return the passages at `indices` as rows of term IDs, with `margin` extra strips on each side."""
        rows = self.first_strip[indices, None] + np.arange(-margin, 2 + margin)
        return self.strips[rows].reshape(len(rows), rows.shape[1] * STRIP_WORDS)


def term_counts(passages: np.ndarray) -> SparseRows:
    """Count the occurrences of each term in each passage, given as a row of term IDs."""
    sorted_terms = np.sort(passages, axis=1)
    is_first = np.ones(sorted_terms.shape, bool)
    is_first[:, 1:] = sorted_terms[:, 1:] != sorted_terms[:, :-1]
    run_starts = np.flatnonzero(is_first)
    terms = sorted_terms.ravel()[run_starts]
    counts = np.diff(run_starts, append=sorted_terms.size)
    row_sizes = np.count_nonzero(is_first, axis=1) - (sorted_terms[:, 0] == 0)
    in_vocabulary = np.flatnonzero(terms)
    return SparseRows(
        row_sizes,
        terms[in_vocabulary].astype(np.intp),
        counts[in_vocabulary].astype(np.float32),
    )


def tf_idf(
    passages: np.ndarray, idf: np.ndarray, target_norm: float = 1.0
) -> SparseRows:
    """Return TF-IDF vectors with sublinear term frequency, scaled to an L2 norm of `target_norm`."""
    counts = term_counts(passages)
    weights = (1 + np.log(counts.values)) * idf[counts.columns]
    row_sizes = counts.sizes[counts.sizes > 0]
    norms = np.sqrt(np.add.reduceat(weights**2, np.cumsum(row_sizes) - row_sizes))
    return SparseRows(
        counts.sizes,
        counts.columns,
        weights * np.repeat(target_norm / norms, row_sizes),
    )


def _build_match_bitmasks(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return bitmasks of the matching passage words, indexed by region position and row."""
    passage_terms = passages.T.copy()
    region_terms = regions.T.copy()
    mask_bytes = np.zeros((PASSAGE_WORDS // 8, *region_terms.shape), np.uint8)
    for position in reversed(range(PASSAGE_WORDS)):
        mask_byte = mask_bytes[position // 8]
        mask_byte += mask_byte
        mask_byte += (region_terms == passage_terms[position]).view(np.uint8)
    return np.stack(mask_bytes, axis=-1).view("<u4")[..., 0] * (region_terms != 0)


def _mask_terms(passages: np.ndarray, bitmasks: np.ndarray) -> np.ndarray:
    return np.where(bitmasks[:, None] >> np.arange(PASSAGE_WORDS) & 1, passages, 0)


def mask_absent_terms(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Zero out passage words that do not occur anywhere in the corresponding region."""
    return _mask_terms(
        passages, np.bitwise_or.reduce(_build_match_bitmasks(passages, regions))
    )


def lcs_length(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of each passage and its region.

    Each row of the dynamic programming table is packed into one integer (Hyyrö, "Bit-parallel
    LCS-length computation revisited", 2004).
    """
    unmatched = np.full(len(passages), 2**PASSAGE_WORDS - 1, np.uint32)
    for match_mask in _build_match_bitmasks(passages, regions):
        new_matches = unmatched & match_mask
        unmatched = (unmatched + new_matches) | (unmatched - new_matches)
    return np.bitwise_count(~unmatched).astype(np.int64)


def mask_unquoted_terms(
    passages: np.ndarray, regions: np.ndarray, run_words: int
) -> np.ndarray:
    """Zero out passage words outside any run of `run_words` words that also occurs in the region."""
    matches = np.pad(_build_match_bitmasks(passages, regions), ((0, run_words), (0, 0)))
    run_starts = matches[:-run_words].copy()
    for offset in range(1, run_words):
        run_starts &= matches[offset : offset - run_words] >> offset
    quoted_mask = np.bitwise_or.reduce(run_starts)
    for _ in range(1, run_words):
        quoted_mask |= quoted_mask << 1
    return _mask_terms(passages, quoted_mask)
