"""Scan a corpus for credentials using a trigram inverted index.

Each rule's regular expression is compiled to a Boolean trigram query. The query is evaluated
against each document's postings, and the regex runs only on documents that match. Rules with no
required trigrams fall back to a full scan. Everything is implemented with native Spark expressions.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.values import let
from quotematch.llm.corpus import join_by_id, deduplicate_by_id
from quotematch.llm.spans import find_spans
from quotematch.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from quotematch.operators.frames import union_all

# Trigrams per chunk. Texts are chunked before indexing to avoid copying a long value for every trigram.
_CHUNK_LENGTH = 512


@dataclass(frozen=True)
class SecretRule:
    """A secret kind and its Java regex. Matches whose capture `group` is shorter than `min_length` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]++-----)?",
    ),
    SecretRule(
        "github", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization:\x20*+bearer\x20++[\w.~+/=-]{16,}"),
    SecretRule("url_password", r"(?<=[a-z])://[^\s/:@]++:[^\s/@]{3,}+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def _extract_postings(docs: DataFrame) -> DataFrame:
    def split_into_overlapping_chunks(normalized: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.length(normalized) - 2, F.lit(1)),
            F.lit(_CHUNK_LENGTH),
        )
        return F.transform(
            starts, lambda start: F.substr(normalized, start, F.lit(_CHUNK_LENGTH + 2))
        )

    normalized = F.lower(F.regexp_replace("text", r"[^\x00-\x7f]", "?")).cast("binary")
    starts = F.when(F.length("piece") > 2, F.sequence(F.lit(1), F.length("piece") - 2))
    return (
        docs.select(
            "doc_id",
            F.explode(let(normalized, split_into_overlapping_chunks)).alias("piece"),
        )
        .select("doc_id", "piece", F.explode(starts).alias("start"))
        .select(
            F.substr("piece", "start", F.lit(3)).cast("string").alias("trigram"),
            "doc_id",
        )
        .distinct()
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return the `(trigram, doc_id)` postings of all texts, normalized as in `trigram_queries.fold_text`.

    Store the index sorted by trigram to try new rules without rescanning the corpus.
    """
    return _extract_postings(deduplicate_by_id(docs))


def _matches_query(query: Query | str, doc_trigrams: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(doc_trigrams, query)
    conditions = (_matches_query(subquery, doc_trigrams) for subquery in query.parts)
    return reduce(operator.and_ if query.needs_all else operator.or_, conditions)


def find_candidate_docs(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each `doc_id` whose postings match at least one query, with the matching query names in `rules`."""
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    doc_trigrams = F.col("present")
    matched_rules = (
        F.when(_matches_query(query, doc_trigrams), name)
        for name, query in queries.items()
    )
    return (
        index.where(F.col("trigram").isin(sorted(query_trigrams)))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("present"))
        .select("doc_id", F.array_compact(F.array(*matched_rules)).alias("rules"))
        .where(F.size("rules") > 0)
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret with `doc_id`, `kind`, and the offsets described in `spans.find_spans`.

    Matches are leftmost and non-overlapping within a rule, but may overlap across rules. The result
    omits the secret values and can be passed to `spans.redact`. If no `index` from
    `build_trigram_index` is given, only the postings that the rules need are computed.

    Null and empty texts produce no rows, and long texts are searched in full. Rows with a null id
    are dropped, documents are deduplicated by id, other columns are ignored, and empty input
    returns an empty result.
    """
    patterns = {rule.kind: rule.pattern for rule in rules}
    if not rules or len(patterns) < len(rules):
        raise ValueError("Give at least one rule, and each its own kind.")
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    queries = {kind: build_trigram_query(pattern) for kind, pattern in patterns.items()}
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }

    span_dfs = []
    if indexed_queries:
        candidates = find_candidate_docs(
            _extract_postings(docs) if index is None else index, indexed_queries
        )
        indexed_patterns = {kind: patterns[kind] for kind in indexed_queries}
        span_dfs.append(
            find_spans(
                join_by_id(docs, candidates, "inner"), indexed_patterns, rules="rules"
            )
        )
    if full_scan_patterns := {
        kind: pattern
        for kind, pattern in patterns.items()
        if kind not in indexed_queries
    }:
        span_dfs.append(find_spans(docs, full_scan_patterns))

    spans = union_all(*span_dfs)
    for rule in rules:
        if rule.min_length:
            length = F.length(F.regexp_extract("value", rule.pattern, rule.group))
            spans = spans.where(
                (F.col("rule") != rule.kind) | (length >= rule.min_length)
            )
    return spans.select(
        "doc_id", F.col("rule").alias("kind"), "start", "end", "start_byte", "end_byte"
    )
