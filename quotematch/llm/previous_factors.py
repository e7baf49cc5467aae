"""Suffix array and longest previous factor (LPF) array construction for one shard, using NumPy.

Among all suffixes that start before a given suffix, the longest match is either the nearest
predecessor or the nearest successor in suffix array order (Crochemore and Ilie, 2008).
"""

import numpy as np

# Approximate chunk size, in bytes, for comparing adjacent suffixes in the suffix array.
_COMPARE_CHUNK_BYTES = 1 << 19


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes at `starts` and their longest common prefix (LCP) array.

    Suffixes are compared on their first `prefix_length` bytes and must be at least that long.
    The sort is stable.
    """

    def get_prefixes(length: int, offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[
            offsets
        ]

    # Presort on integer keys, which is much faster than sorting strings and leaves them nearly sorted.
    presort_order = np.argsort(
        get_prefixes(min(prefix_length, 8), starts).astype("S8").view(">u8"),
        kind="stable",
    )
    prefixes = get_prefixes(prefix_length, starts[presort_order])
    order = np.argsort(prefixes, kind="stable")
    lcp = np.zeros(len(order), np.int32)
    chunk_size = _COMPARE_CHUNK_BYTES // prefix_length + 1
    for offset in range(1, len(order), chunk_size):
        chunk = (
            prefixes[order[offset - 1 : offset + chunk_size]]
            .view(np.uint8)
            .reshape(-1, prefix_length)
        )
        mismatches = np.ones((len(chunk) - 1, prefix_length + 1), bool)
        np.not_equal(chunk[1:], chunk[:-1], out=mismatches[:, :prefix_length])
        lcp[offset : offset + chunk_size] = mismatches.argmax(axis=1)
    return presort_order[order].astype(np.int32), lcp


def _find_previous_smaller(
    values: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's previous smaller value and the minimum of `lcp` over the range between them.

    Uses vectorized binary lifting over a sparse table, so no input order is pathologically slow.
    Since `lcp[0]` is 0, a position with no previous smaller value gets a match length of 0.
    """
    sparse_table = [(np.append(np.int32(-1), values), np.append(np.int32(0), lcp))]
    while (step := 1 << len(sparse_table) - 1) * 2 < len(values):
        sparse_table.append(
            tuple(
                np.append(mins[:step], np.minimum(mins[step:], mins[:-step]))
                for mins in sparse_table[-1]
            )
        )
    cursor = np.arange(len(values))
    match_lengths = lcp.copy()
    for level, (min_values, min_lcp) in reversed(list(enumerate(sparse_table))):
        active = np.flatnonzero(min_values[cursor] > values)
        match_lengths[active] = np.minimum(
            match_lengths[active], min_lcp[cursor[active]]
        )
        cursor[active] -= 1 << level
    return sparse_table[0][0][cursor], match_lengths


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each suffix's longest match with an earlier suffix, and that suffix's index.

    Takes the output of `build_suffix_array`. Both results are in the original suffix order, and
    the index is undefined where the length is 0.
    """
    predecessors, predecessor_lcp = _find_previous_smaller(suffix_array, lcp)
    successors, successor_lcp = (
        arr[::-1]
        for arr in _find_previous_smaller(suffix_array[::-1], np.roll(lcp[::-1], 1))
    )
    lengths = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(predecessor_lcp, successor_lcp)
    sources[suffix_array] = np.where(
        predecessor_lcp >= successor_lcp, predecessors, successors
    )
    return lengths, sources
