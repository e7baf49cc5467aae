"""Test divergences computed from count-level bitmaps against a brute-force sum over all terms."""

import re
from collections import Counter, defaultdict
from itertools import permutations
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotematch.llm import count_levels, queries
from quotematch.llm.divergence import (
    audit_divergence,
    build_level_bitmaps,
    smoothed_probability,
)
from tests.llm.samples import (
    documents_by_id,
    edge_case_rows,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)


def brute_force_divergence(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    texts = documents_by_id(rows)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for doc_id, (lang, source) in {
        row[0]: row[2:] for row in rows if row[0] is not None
    }.items():
        terms = re.findall(rb"[a-z\x80-\xff]+", (texts[doc_id] or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_probabilities(
        counts: Counter, vocabulary: list[bytes]
    ) -> dict[bytes, int]:
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    result = []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_probs = compute_probabilities(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        source_probs = {
            source: compute_probabilities(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in source_probs.items():
            pair_scores = [
                (
                    -sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary),
                    other_source.encode(),
                )
                for other_source, q in source_probs.items()
                if other_source != source
            ]
            term_scores = [
                (-((p[term] - q) ** 2 // q), term)
                for term, q in lang_probs.items()
                if counts_by_source[source][term] and p[term] > q
            ]
            for part, items in ("pair", sorted(pair_scores)), (
                "term",
                sorted(term_scores)[:top_terms],
            ):
                for rank, (value, item) in enumerate(items, 1):
                    result.append((lang, source, part, item.decode(), -value, rank))
    return sorted(result)


def test_matches_brute_force_with_skewed_sources_and_edge_case_rows(table, at_any_size):
    rows = [
        (doc_id, generate_text(400, doc_id, 9_000), "en", f"s{doc_id**2 % 11}")
        for doc_id in range(150)
    ]
    rows += [
        (doc_id, "É é Zz zz’s a1b_c ｚ 😀 ｚ", "fr", "ｚ😀 "[doc_id % 3])
        for doc_id in range(200, 207)
    ]
    rows += [
        (210, "é é é", "fr", "😀"),
        (211, None, "fr", "silent"),
        (212, "12 + 3", "fr", None),
    ]
    rows += [
        (220, "too rare", "de", "a"),
        (221, "too rare", "de", "b"),
        (222, "alone", "es", "a"),
    ]
    rows += [(*row, None, "odd") for row in edge_case_rows()] + [
        (230, generate_text(90, 2), "", None)
    ]
    audit_df = audit_divergence(with_clashing_columns(table(rows)), top_terms=20)
    expected = brute_force_divergence(rows, 3, 20)
    assert (
        sorted(audit_df.collect()) == expected
        and ("de", "a", "pair", "b", 0, 1) in expected
    )


def test_matches_brute_force_with_many_sources_and_full_vocabulary(table):
    rows = [
        (doc_id, generate_text(150, doc_id), "en", f"s{doc_id}")
        for doc_id in range(120)
    ]
    assert sorted(
        audit_divergence(table(rows), 1, 2).collect()
    ) == brute_force_divergence(rows, 1, 2)


def test_level_bitmaps_encode_term_ids_per_count(spark):
    counts = {0: 2, 63: 2, 65: 2, 1: 7, 514: 2}
    rows = [("en", term_id, [("a", count)]) for term_id, count in counts.items()]
    ddl = "lang string, term_id bigint, uses array<struct<source:string,count:bigint>>"
    levels = build_level_bitmaps(spark.createDataFrame(rows, ddl)).collect()
    expected = {(0, 2): [1 - 2**63, 2], (0, 7): [2, 0], (1, 2): [4, 0]}
    assert {(row.block, row["count"]): row.bits[:2] for row in levels} == expected


_TERM_COUNTS_STRATEGY = st.dictionaries(
    st.sampled_from("abcde"), st.sampled_from([1, 2, 3, 10**6, 10**15]), min_size=1
)


@settings(max_examples=200, derandomize=True, deadline=None)
@given(
    st.dictionaries(st.integers(0, 1_600), _TERM_COUNTS_STRATEGY, max_size=30),
    st.sampled_from([1, 9, 99]),
)
def test_zero_counts_by_complement_match_sum_over_all_terms(terms, pairs_per_batch):
    def probability(source: str, count: int) -> int:
        return 1 + 10**9 * (count + 1) // max(
            sum(freqs.get(source, 0) + 1 for freqs in terms.values()), 1
        )

    bitmaps = defaultdict(
        lambda: [0] * count_levels.BLOCK_WORDS,
        {(source, None, 0): None for source in "abcde"},
    )
    for term_id, freqs in terms.items():
        block, offset = divmod(term_id, 64 * count_levels.BLOCK_WORDS)
        for source, count in freqs.items():
            bitmaps[source, block, count][offset // 64] |= 1 << offset % 64
    sources, blocks, counts = zip(*bitmaps)
    columns = {"lang": ["en"] * len(sources), "source": sources, "count": counts}
    columns |= {
        "block": pa.array(blocks, pa.int64()),
        "p": list(map(probability, sources, counts)),
    }
    batch = pa.record_batch(
        columns | {"bits": pa.array(bitmaps.values(), pa.list_(pa.uint64()))}
    )
    with patch.object(count_levels, "_PAIRS_AT_ONCE", pairs_per_batch):
        actual = pa.Table.from_batches(
            count_levels.compare_sources([batch])
        ).to_pylist()
    expected = []
    for left, right in permutations("abcde", 2):
        probs = [
            (
                probability(left, freqs.get(left, 0)),
                probability(right, freqs.get(right, 0)),
            )
            for freqs in terms.values()
        ]
        expected.append(("en", left, right, sum((p - q) ** 2 // q for p, q in probs)))
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_smoothed_probability_is_exact_for_large_counts(table):
    count, total = 7 * 10**15 - 2, 21 * 10**15
    probability_df = table([(count, total)], "count bigint, mass bigint").select(
        smoothed_probability("count", "mass")
    )
    assert probability_df.first()[0] == 1 + 10**9 * (count + 1) // total


def test_empty_input_returns_no_rows(table):
    audit_df = audit_divergence(table([]))
    assert audit_df.collect() == [] and audit_df.columns == [
        "lang",
        "source",
        "part",
        "item",
        "value",
        "rank",
    ]


def test_source_divergence_matches_reference_sql(spark, corpus):
    expected = run_duckdb_query(corpus, queries.SOURCE_DIVERGENCE_SQL)
    assert sorted(queries.source_divergence(spark, corpus).collect()) == sorted(
        expected
    )
