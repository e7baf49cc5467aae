"""Derive the trigrams that a text must contain to match a regular expression.

The result is a Boolean query for an inverted index (Cox, "Regular expression matching with a
trigram index", 2012). It may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as opcodes
from re import _parser as regex_syntax

# A subpattern whose exact match set exceeds this size is treated as unknown.
_MAX_EXACT_STRINGS = 16

# Patterns are parsed here by Python but executed by Java, and the two disagree on this syntax: nested
# and intersected classes, \v, octal escapes, and the flags for comments and Unicode case.
_UNSUPPORTED_SYNTAX = re.compile(
    r"\[(?:[^\]\\]|\\.)*(?:\[|&&)|\\[v0]|\(\?[a-zA-Z-]*[xu][a-zA-Z-]*[:)]"
)

_REPEAT_OPCODES = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)
_ASSERTION_OPCODES = (opcodes.AT, opcodes.ASSERT, opcodes.ASSERT_NOT)


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if `needs_all`) or OR over `parts`, each a trigram or a nested query."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    parts = (query.parts if query.needs_all else {query} for query in queries)
    return Query(True, frozenset().union(*parts))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def fold_text(text: str) -> str:
    """Normalize text for the index: replace non-ASCII characters with `?` and lowercase the rest."""
    return text.encode("ascii", "replace").decode().lower()


def _query_for_strings(strings: set[str]) -> Query:
    return _any_of(
        Query(
            True, frozenset(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in strings
    )


def _expand_character_class(members: list) -> set[str] | None:
    code_points: list[int] = []
    for opcode, member in members:
        if opcode is opcodes.LITERAL:
            code_points.append(member)
        elif opcode is opcodes.RANGE and member[1] - member[0] < _MAX_EXACT_STRINGS:
            code_points.extend(range(member[0], member[1] + 1))
        else:
            return None
    return {fold_text(chr(code_point)) for code_point in code_points}


def _analyze_element(opcode, argument) -> tuple[set[str] | None, Query]:
    """Return a pattern element's exact match set (None if unknown) and any further query it requires."""
    if opcode is opcodes.LITERAL:
        return {fold_text(chr(argument))}, MATCH_ALL
    if opcode is opcodes.IN:
        return _expand_character_class(argument), MATCH_ALL
    if opcode in _ASSERTION_OPCODES:
        return {""}, MATCH_ALL
    if opcode is opcodes.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is opcodes.ATOMIC_GROUP:
        return _analyze_sequence(argument)
    if opcode is opcodes.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        exact_sets = [strings for strings, _ in branches]
        return None if None in exact_sets else set().union(*exact_sets), _any_of(
            query for _, query in branches
        )
    return None, MATCH_ALL


def _unroll_repeats(elements: Iterable) -> Iterator[tuple]:
    """Expand each repeat into up to three required copies, then a wildcard if more can follow."""
    for opcode, argument in elements:
        if opcode not in _REPEAT_OPCODES:
            yield opcode, argument
        elif argument[:2] == (0, 1):
            yield opcodes.BRANCH, (None, [argument[2], []])
        else:
            min_count, max_count, body = argument
            yield from _unroll_repeats(list(body) * min(min_count, 3))
            if max_count > min(min_count, 3):
                yield opcodes.ANY, None


def _analyze_sequence(elements: Iterable) -> tuple[set[str] | None, Query]:
    """Return a sequence's exact match set (None if unknown) and its trigram query.

    `segment` holds the exact match set of the current run of elements. It is flushed to the query
    when the set becomes unknown or too large.
    """
    segment, is_exact, required = {""}, True, []
    for strings, query in (
        _analyze_element(*element) for element in _unroll_repeats(elements)
    ):
        if strings is not None and len(segment) * len(strings) <= _MAX_EXACT_STRINGS:
            segment = {prefix + suffix for prefix in segment for suffix in strings}
            continue
        required += [_query_for_strings(segment), query]
        segment, is_exact = strings or {""}, False
    return segment if is_exact else None, _all_of(
        [*required, _query_for_strings(segment)]
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every text matching `pattern` satisfies.

    Return `MATCH_ALL` if no trigram is required or the pattern cannot be analyzed safely.
    """
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(regex_syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL
