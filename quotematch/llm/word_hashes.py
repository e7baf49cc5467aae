"""Vectorized 64-bit word hashing for batches of texts, without allocating a Python object per word."""

import numpy as np

_WORD_BYTE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ASCII_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def group_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within it, given the sizes of contiguous groups."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts, in order, and the word count of each text."""
    joined = b" ".join([b"", *texts, b" " * 8])
    is_word_byte = np.frombuffer(joined.translate(_WORD_BYTE_TABLE), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    first_chunks = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _mix_bits(first_chunks + lengths.view(np.uint64) * _GOLDEN_RATIO_64)

    long_words = np.flatnonzero(lengths > 8)
    long_word_idx, chunk_idx = group_positions((lengths[long_words] - 1) // 8)
    word_idx = long_words[long_word_idx]
    byte_offsets = 8 * (chunk_idx + 1)
    tail_chunks = uint64_windows[starts[word_idx] + byte_offsets]
    tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    np.add.at(
        hashes,
        word_idx,
        _mix_bits(_mix_bits(tail_chunks) + byte_offsets.view(np.uint64)),
    )

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_folded_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Apply `hash_words` after lowercasing ASCII letters and replacing ASCII punctuation with spaces."""
    return hash_words([text.translate(_ASCII_FOLD_TABLE) for text in texts])


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every word n-gram, indexed by the position of its first word."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + count]
    return _mix_bits(ngram_hashes)
