"""Test the trigram-indexed secret scan against running every regex on every document.

All credentials in this module are fake and grant no access.
"""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotematch.llm import queries
from quotematch.llm.secret_scan import (
    RULES,
    SecretRule,
    find_candidate_docs,
    find_secrets,
    build_trigram_index,
)
from quotematch.llm.spans import redact
from quotematch.llm.trigram_queries import MATCH_ALL, fold_text, build_trigram_query
from tests.llm.samples import (
    documents_by_id,
    collect_by_key,
    edge_case_rows,
    plan_uses_python,
    run_duckdb_query,
    with_clashing_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

OTHER_FORMATS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-made-up-for-a-test",
    "stripe": "sk_live_" + "X" * 20,
    "google": "AIza" + "X" * 35,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Authorization: Bearer " + "X" * 20,
    "url_password": "ftp://nobody:madeup@example.org",
}


def base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in fold_text(text)
    return (all if query.needs_all else any)(
        matches_query(text, subquery) for subquery in query.parts
    )


PATTERNS_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "ab", "Abé", "bab", "[ab]", "[^a]", ".", "(?=b)"]),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.tuples(inner, inner).map(lambda pair: "(?:{}|{})".format(*pair))
    | st.tuples(inner, st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{4}"])).map(
        lambda pair: "({}){}".format(*pair)
    ),
    max_leaves=7,
)
TEXTS = [
    "".join(random.Random(seed).choices(["a", "b", "ab", "Abé", "bab"], k=12))
    for seed in range(60)
]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(PATTERNS_STRATEGY)
def test_trigram_query_has_no_false_negatives(pattern):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(match[0], query)
        for text in TEXTS
        for match in re.finditer(pattern, text)
    )


def test_queries_are_selective():
    query = build_trigram_query(r"(?i)(token|api_?key)\s*=.*end+")
    assert matches_query("APIKEY = end", query) and matches_query("end of token", query)
    assert not matches_query("token", query) and not matches_query("api key end", query)
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", [r"abc|d", r"(abc)*", r"\p{L}abc", r"[a[b]]cde", r"(?iu)key", r"ab\vc"]
)
def test_patterns_without_guaranteed_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_contains_all_trigrams_and_supports_custom_rules(table):
    rows = [
        (1, "x" * 510 + "PIN:4é2"),
        (2, "pin"),
        (3, "ab"),
        (4, None),
        (5, "y" * 511 + "pin:77"),
    ]
    index = build_trigram_index(table(rows))
    folded_texts = {doc_id: fold_text(text or "") for doc_id, text in rows}
    postings = {
        (text[start : start + 3], doc_id)
        for doc_id, text in folded_texts.items()
        for start in range(len(text) - 2)
    }
    assert sorted(map(tuple, index.collect())) == sorted(postings)
    rule = SecretRule("pin", "pin:[0-9]+")
    candidates_df = find_candidate_docs(
        index, {"pin": build_trigram_query(rule.pattern)}
    )
    assert collect_by_key(candidates_df, "rules") == {1: ["pin"], 5: ["pin"]}
    assert collect_by_key(find_secrets(table(rows), [rule], index), "start", "end") == {
        5: (511, 517)
    }


def test_detects_all_secret_formats_and_handles_edge_cases(table, at_any_size):
    rng = random.Random(0)
    fragments = [
        "TOKEN",
        "api_key",
        "toKen",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "0123abcdef",
        "XYZ123456",
        "😀",
        "İ",
    ]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(100)]
    texts += [
        "token=token: abcdefgh",
        "é token='" + "ab" * 12 + "' é",
        "f" * 100_000,
        "secret=abcdef " * 5000,
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        *enumerate(OTHER_FORMATS.values(), 500),
        (0, texts[0]),
    ]
    docs = with_clashing_columns(table(rows))
    spans = find_secrets(docs)
    actual = sorted(
        map(tuple, spans.select("doc_id", "kind", "start", "end").collect())
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in documents_by_id(rows).items()
        for span in base_spans(text)
    ]
    assert [span for span in actual if span[1] in REFERENCE_RULES] == sorted(expected)
    assert [span[:2] for span in actual if span[1] not in REFERENCE_RULES] == list(
        enumerate(OTHER_FORMATS, 500)
    )
    assert collect_by_key(redact(docs, spans), "text")[101] == "é [ASSIGN]' é"


def test_accepts_empty_input_and_rejects_empty_rules(table):
    assert find_secrets(table([])).collect() == []
    with pytest.raises(ValueError, match="rule"):
        find_secrets(table([]), [])


def test_report_on_sample_corpus(spark, corpus):
    def build_expected_row(text):
        spans = base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    report = queries.secrets(spark, corpus)
    texts = run_duckdb_query(corpus, "SELECT doc_id, text FROM documents")
    assert collect_by_key(report, *report.columns[1:]) == {
        doc_id: build_expected_row(text) for doc_id, text in texts
    }
    assert not plan_uses_python(report)
