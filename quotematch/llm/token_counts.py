"""Count tokens with a linear-time longest-match automaton.

Greedy WordPiece tokenization takes the longest piece at each position, so a naive implementation
rescans the word for every piece. Here each node of the vocabulary trie also stores a failure link
to follow when the next byte has no edge, and the number of pieces completed by following it (Song
et al., "Fast WordPiece Tokenization", 2021). Each word is scanned once without materializing pieces.
"""

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quotematch.llm.corpus import as_bytes, deduplicate_by_id, split_batches_by_bytes
from quotematch.llm.vocabulary import Vocabulary
from quotematch.session import TuningConfig

# The trie has one root for word-initial pieces and one for continuation pieces.
_WORD_START, _PIECE_START, _NOWHERE = 0, 1, -1

# Estimated memory per trie node or cached word in a Python worker, and the word cache's size limit.
_NODE_BYTES = 150
_MAX_CACHE_BYTES = 64 << 20

# Edges keyed by `node << 8 | byte`, and each node's failure link and number of popped pieces.
Automaton = tuple[dict[int, int], list[int], list[int]]


def build_automaton(vocabulary: Vocabulary) -> Automaton:
    """Build the vocabulary trie, then compute its failure links and pop counts breadth-first."""
    edges: dict[int, int] = {}
    children: list[list[tuple[int, int]]] = [[], []]
    terminal_nodes = set()
    for root, pieces in (_WORD_START, vocabulary.initial), (
        _PIECE_START,
        vocabulary.continuing,
    ):
        for piece in sorted(pieces):
            node = root
            for byte in piece:
                if node << 8 | byte not in edges:
                    edges[node << 8 | byte] = len(children)
                    children[node].append((byte, len(children)))
                    children.append([])
                node = edges[node << 8 | byte]
            terminal_nodes.add(node)

    failure_links = [_NOWHERE] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_WORD_START, _PIECE_START])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent]:
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _PIECE_START, 1
                continue
            fallback = failure_links[parent]
            count = pop_counts[parent]
            while fallback != _NOWHERE and fallback << 8 | byte not in edges:
                fallback, count = failure_links[fallback], count + pop_counts[fallback]
            if fallback != _NOWHERE:
                failure_links[node], pop_counts[node] = (
                    edges[fallback << 8 | byte],
                    count,
                )
    return edges, failure_links, pop_counts


def count_pieces(word: bytes, automaton: Automaton) -> int:
    """Return the number of pieces greedy matching splits the word into, or 0 if it cannot be tokenized."""
    edges, failure_links, pop_counts = automaton
    node, count = _WORD_START, 0
    for byte in word:
        while (child := edges.get(node << 8 | byte)) is None:
            node, count = failure_links[node], count + pop_counts[node]
            if node == _NOWHERE:
                return 0
        node = child
    while node > _PIECE_START:
        node, count = failure_links[node], count + pop_counts[node]
    return count if node == _PIECE_START else 0


class _PieceCountCache(dict):
    """Cache of `count_pieces` results by word, cleared entirely when it exceeds its size limit."""

    def __init__(self, automaton: Automaton):
        self._automaton, self._bytes = automaton, 0

    def __missing__(self, word: bytes) -> int:
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += len(word) + _NODE_BYTES
        return self.setdefault(word, count_pieces(word, self._automaton))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` per document, counting without a shuffle.

    A word that cannot be tokenized counts as one token and is included in `n_unknown`. There is no
    length limit on words or texts. Null and empty texts have zero counts. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    automaton = build_automaton(vocabulary)
    if len(automaton[0]) * _NODE_BYTES > TuningConfig.BROADCAST_BYTES.default:
        raise ValueError("The vocabulary is too large to be held by every task.")
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_piece_count = _PieceCountCache(broadcast_automaton.value).__getitem__
        for batch in split_batches_by_bytes(batches):
            doc_stats = []
            for text in batch["text"].to_pylist():
                piece_counts = list(map(get_piece_count, text.split()))
                num_unknown = piece_counts.count(0)
                doc_stats.append(
                    (len(piece_counts), sum(piece_counts) + num_unknown, num_unknown)
                )
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, zip(*doc_stats))],
                names=["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    return as_bytes(deduplicate_by_id(docs)).mapInArrow(
        count_partition_tokens,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )
