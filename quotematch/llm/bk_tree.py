"""Array-backed BK-trees over 64-bit fingerprints, with vectorized batch search.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query
is at distance `d` from a node, only subtrees with edge labels from `d - radius` to `d + radius` can
contain matches (Burkhard and Keller, "Some approaches to best-match file searching", 1973).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_NUM_DISTANCES = 65


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def build_bk_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Insert fingerprints in order and return each node's parent index. Node 0 is the root."""
    parents = np.zeros(len(fingerprints), np.int64)
    pending = np.arange(1, len(fingerprints))
    while len(pending):
        current_parents = parents[pending]
        edge_keys = current_parents * _NUM_DISTANCES + _hamming_distance(
            fingerprints[pending], fingerprints[current_parents]
        )
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse_indices]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return parents


def search(
    fingerprints: np.ndarray, parents: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query indices and node indices of all pairs within Hamming distance `radius`."""
    # The root is never a child, so 0 can serve as the sentinel for a missing edge.
    children = np.zeros((len(fingerprints), _NUM_DISTANCES + 2 * radius), np.int32)
    edge_distances = _hamming_distance(fingerprints[1:], fingerprints[parents[1:]])
    children[parents[1:], edge_distances + radius] = np.arange(1, len(fingerprints))
    child_windows = sliding_window_view(children, 2 * radius + 1, axis=1)

    query_indices = np.arange(len(queries))
    node_indices = np.zeros_like(query_indices)
    matches = [np.empty((2, 0), np.int64)]
    while len(query_indices):
        distances = _hamming_distance(
            queries[query_indices], fingerprints[node_indices]
        )
        is_match = distances <= radius
        matches.append(np.stack([query_indices[is_match], node_indices[is_match]]))
        candidates = child_windows[node_indices, distances].ravel()
        valid_indices = np.flatnonzero(candidates)
        query_indices = query_indices[valid_indices // (2 * radius + 1)]
        node_indices = candidates[valid_indices]
    return tuple(np.concatenate(matches, axis=1))
