"""Test PII detection against reference regexes and evaluate the model on held-out sentences.

All addresses and numbers in this module are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from quotematch.llm import queries
from quotematch.llm.boosting import BoostedTrees, threshold_for_precision
from quotematch.llm.personal_data import find_personal_data
from quotematch.llm.personal_examples import generate_annotated_examples
from quotematch.llm.spans import redact
from quotematch.llm.tables import DOCUMENTS
from quotematch.session import materialize
from quotematch.sources.tables import create_literal_df
from tests.llm import sentences
from tests.llm.samples import (
    documents_by_id,
    collect_by_key,
    edge_case_rows,
    plan_uses_python,
    run_duckdb_query,
    with_clashing_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def validated_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


REDACTION_CASES = {
    "😀 Mail é.ada@mail.example.org or 10.0.0.255!": "😀 Mail é[EMAIL] or [IP]!",
    "+1 (202) 555-0143 and 4111 1111 1111 1111": "[PHONE] and [CARD]",
    "Please call 202-555-0143 tomorrow.": "Please call [PHONE] tomorrow.",
    "We are at (202) 555-0188, ask for Jo": "We are at [PHONE], ask for Jo",
    "write to ada [at] example [dot] org today": "write to [EMAIL] today",
    "SSN 987-65-4320": "SSN [SSN]",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    "login from 2001:db8::8a2e:370:7334.": "login from [IP].",
    "both 4111111111111111 5555555555554444 failed": "both [CARD] [CARD] failed",
    "SSN 987654320, 987654321": "SSN [SSN], [SSN]",
    "Call 2025550143 or 2025550144 or 2025550145": "Call [PHONE] or [PHONE] or [PHONE]",
    "Any time, 202-555-0143": "Any time, [PHONE]",
    "my credit card 4111 1111 1111 1112 has a typo": "my credit card [CARD] has a typo",
}
NON_PII_TEXTS = [
    "The meeting of 2024-03-15 began at 10:30:15.",
    "order 202-555-0143 has shipped",
    "it costs $1,299.50 or 1150.25 EUR",
    "build 10.0.19045.3803 of 1999-2004",
    "then 4111111111111112 came up",
    "cell count was 1250000 today",
]


def generate_fuzz_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [
        "1",
        "25",
        "007",
        "256",
        ".",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "@",
        "a",
        "b.c",
        "é",
        "4111111111111111",
    ]
    return ["".join(rng.choices(fragments, k=80)) for _ in range(200)] + [
        "a@b.c+d@e.f_g@h.i",
        "1.2.3.4.5.6.7.8.9",
        "000.0255.1.00 1.2.3.2550",
        "7" * 3000,
        "1 " * 9000,
        "a@b" + ".c" * 9000,
    ]


ROWS = (
    edge_case_rows()
    + list(enumerate([*REDACTION_CASES, *NON_PII_TEXTS, *generate_fuzz_texts()]))
    + [(0, next(iter(REDACTION_CASES)))]
)
ROWS += enumerate(map(sentences.plain, sentences.SENTENCES), 5000)


@pytest.fixture(scope="module")
def unseen(spark):
    return generate_annotated_examples(spark, count=1000, seed=1).selectExpr(
        "doc_id + 20000 AS doc_id", "text", "marks"
    )


@pytest.fixture(scope="module")
def docs(spark, unseen):
    rows = [{"doc_id": row[0], "text": row[1]} for row in ROWS + unseen.collect()]
    return with_clashing_columns(create_literal_df(spark, rows, DOCUMENTS.ddl))


@pytest.fixture(scope="module")
def spans(docs):
    return materialize(find_personal_data(docs))


def test_validated_spans_match_reference_rules(spans):
    validated_df = spans.where(
        "validated AND doc_id NOT BETWEEN 20000 AND 30000"
    ).select("doc_id", "kind", "start", "end")
    expected = [
        (doc_id, *span)
        for doc_id, text in documents_by_id(ROWS).items()
        for span in validated_spans(text)
    ]
    assert sorted(map(tuple, validated_df.collect())) == sorted(expected)


def test_model_redacts_additional_formats_without_false_positives(docs, spans):
    redacted_df = redact(docs, spans)
    texts = collect_by_key(redacted_df, "text")
    expected = [*REDACTION_CASES.values(), *NON_PII_TEXTS]
    assert [texts[doc_id] for doc_id in range(len(expected))] == expected
    assert documents_by_id(edge_case_rows()).items() <= texts.items()
    assert redacted_df.columns == docs.columns


def test_precision_and_recall_on_held_out_examples(unseen, spans):
    expected = set(map(tuple, unseen.selectExpr("doc_id", "inline(marks)").collect()))
    predicted_df = spans.where("doc_id BETWEEN 20000 AND 30000").select(
        "doc_id", "kind", "start", "end"
    )
    predicted = set(map(tuple, predicted_df.collect()))
    assert len(predicted & expected) >= 0.95 * max(len(expected), len(predicted))


def test_precision_and_recall_on_handwritten_sentences(spans):
    indexed_sentences = enumerate(sentences.SENTENCES, 5000)
    expected = {
        (doc_id, *span)
        for doc_id, sentence in indexed_sentences
        for span in sentences.parse_annotations(sentence)
    }
    predicted_df = spans.where("doc_id BETWEEN 5000 AND 6000").select(
        "doc_id", "kind", "start", "end"
    )
    predicted = set(map(tuple, predicted_df.collect()))
    assert len(predicted & expected) >= 0.9 * max(len(expected), len(predicted))


def test_empty_input_and_empty_training_set(spark, table):
    assert (
        find_personal_data(
            table([]), generate_annotated_examples(spark, count=0)
        ).collect()
        == []
    )


def test_boosted_trees_are_calibrated_and_match_sql_scoring(table):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (6000, 2))
    true_probabilities = np.where(
        (features[:, 0] > 3) != (features[:, 1] > 6), 0.9, 0.1
    )
    labels = (rng.random(6000) < true_probabilities).astype(int)
    model = BoostedTrees.fit(features[:4000], labels[:4000]).calibrated(
        features[4000:], labels[4000:]
    )
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.05
    scored_df = table(features[:50].tolist(), "a int, b int").select(
        model.as_column(["a", "b"])
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx(
        model.probabilities(features[:50])
    )


def test_threshold_increases_to_meet_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 1, 0, 1, 1])
    assert threshold_for_precision(probabilities, labels, 0.75) == 0.5
    assert threshold_for_precision(probabilities, labels, 0.9) == 0.7


def test_report_on_sample_corpus(spark, corpus):
    report = queries.personal_data(spark, corpus)
    actual = collect_by_key(
        report, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    assert not plan_uses_python(report)
    for doc_id, text in run_duckdb_query(corpus, "SELECT doc_id, text FROM documents"):
        base_spans = validated_spans(text)
        labels = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        *counts, digest, serialized_spans = actual.pop(doc_id)
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(labels).encode()).hexdigest()
        assert [
            label for label in serialized_spans.split(",") if label in labels
        ] == labels
        assert not serialized_spans or re.search(
            "@|[0-9]{4}|[0-9][.][0-9]+[.][0-9]", text
        )
    assert not actual
