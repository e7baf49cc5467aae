"""Test the packed-counter filter audit against applying the filters sequentially in every order."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from quotematch.llm import queries
from quotematch.llm.filter_audit import (
    PackedCounters,
    audit_filters,
    profile_documents,
    default_failure_conditions,
)
from quotematch.llm.tables import LABELS
from tests.llm.samples import (
    documents_by_id,
    edge_case_rows,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
    split_words,
)


def failed_filters(text: str, seen_texts: set[str]) -> set[str]:
    words = split_words(text)
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= char <= "Z" for char in text) > 3 * len(text),
        "D": any(char in text for char in "#$%&*|"),
        "E": text in seen_texts,
    }
    return {name for name, fails in failures.items() if fails}


def brute_force_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    partition_by_doc = {row[0]: row[2] or "" for row in rows}
    failures_by_doc = {}
    seen_texts = set()
    for doc_id, text in documents_by_id(rows).items():
        failures_by_doc[doc_id] = failed_filters(text or "", seen_texts)
        seen_texts.add(text or "")
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} for column in (1, 2)
    )
    steps, shapley = [], Counter()
    for partition in {partition_by_doc[doc_id] for doc_id in failures_by_doc}:
        doc_ids = {
            doc_id
            for doc_id in failures_by_doc
            if partition_by_doc[doc_id] == partition
        }
        for order in map("".join, permutations("ABCDE")):
            retained = doc_ids
            for step, name in enumerate(order, 1):
                failing = {
                    doc_id for doc_id in doc_ids if name in failures_by_doc[doc_id]
                }
                removed = retained & failing
                retained = retained - failing
                exclusive = {
                    doc_id for doc_id in failing if len(failures_by_doc[doc_id]) == 1
                }
                outcomes = (
                    retained,
                    removed,
                    failing - removed,
                    exclusive,
                    removed & good_ids,
                    removed & toxic_ids,
                )
                steps.append((partition, order, step, *map(len, outcomes)))
                shapley[partition, name] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def run_audit(docs, labels):
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        profile_documents(docs, labels), default_failure_conditions(), losses=losses
    )


def test_matches_brute_force_on_failure_combinations_and_edge_cases(table, at_any_size):
    def build_text(mask: int) -> str:
        words = [
            f"w{i % (9 if mask & 2 else 999)}" for i in range(199 if mask & 1 else 200)
        ]
        text = " ".join(words) + "*" * (mask & 8)
        return text.upper() if mask & 4 else text

    rng = random.Random(5)
    rows = [
        (doc_id, build_text(rng.randrange(16)), rng.choice(["en", "de", "", None]))
        for doc_id in range(120)
    ]
    boundary_texts = [
        " ".join(map(str, [*range(100)] * 2)),
        "ÉABC" + "😀" * 96,
        "ABC" + "😀" * 96,
        "a a a A",
    ]
    rows += [(doc_id, text, "en") for doc_id, text in enumerate(boundary_texts, 200)]
    rows += [
        (300, generate_text(250, 7, 10**9), "clean"),
        *((*row, None) for row in edge_case_rows()),
    ]
    labels = [
        (doc_id, *rng.choices([0, 1, None], k=2))
        for doc_id in [*range(90), *range(30), None, 777]
    ]
    result = run_audit(
        with_clashing_columns(table(rows)),
        with_clashing_columns(table(labels, LABELS.ddl)),
    )
    assert sorted(result.collect()) == brute_force_audit(rows, labels)


def test_custom_filters(table):
    df = table([(1, 7), (1, 7), (5, 7), (None, 7)], "mask int, part int")
    failures = {"low": F.col("mask") < 3, "odd": F.col("mask") % 2 == 1}
    assert sorted(
        audit_filters(df, failures, part="part", separator=">").collect()
    ) == [
        ("7", "low>odd", 1, 2, 2, 0, 0, 2),
        ("7", "low>odd", 2, 1, 1, 2, 1, 4),
        ("7", "odd>low", 1, 1, 3, 0, 1, 4),
        ("7", "odd>low", 2, 1, 0, 2, 0, 2),
    ]
    with pytest.raises(ValueError, match="kept"):
        audit_filters(df, failures, "part", {"Kept": F.lit(True)})
    with pytest.raises(ValueError, match="filters"):
        audit_filters(df, {}, "part")


def test_counters_overflow_only_above_capacity():
    counters = PackedCounters(5)
    unit_counts, max_counts = (
        counters.unpack(counters.add({0b100: count}))
        for count in (1, counters.capacity)
    )
    for outcome, counts in unit_counts.items():
        assert max_counts[outcome].tolist() == [
            count * counters.capacity for count in counts.tolist()
        ]
    assert len(unit_counts["shapley"]) == 600 and unit_counts["shapley"].max() == 120
    with pytest.raises(OverflowError):
        counters.add({0: counters.capacity, 1: 1})


def test_empty_input(table):
    result = run_audit(table([]), table([], LABELS.ddl))
    assert result.collect() == [] and result.columns[-3:] == [
        "good_lost",
        "toxic_lost",
        "shapley",
    ]


def test_report_matches_reference_sql(spark, corpus):
    expected = run_duckdb_query(corpus, queries.FILTER_INTERACTIONS_SQL)
    assert sorted(queries.filter_interactions(spark, corpus).collect()) == sorted(
        expected
    )
