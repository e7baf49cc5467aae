"""Test longest previous factors and the resulting duplicate spans against a brute-force sliding window."""

import os.path
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotematch.llm import queries, suffix_dedup
from quotematch.llm.previous_factors import longest_previous_factors, build_suffix_array
from quotematch.llm.suffix_dedup import find_duplicate_spans, remove_duplicate_spans
from quotematch.session import TuningConfig
from tests.llm.samples import (
    documents_by_id,
    collect_by_key,
    edge_case_rows,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)


def brute_force_dedup(
    rows: list[tuple], min_bytes: int, keep_first: bool
) -> dict[int, tuple]:
    """Return each document's retained bytes, original byte count, removed byte count and removed spans."""
    texts = {
        doc_id: (text or "").encode() for doc_id, text in documents_by_id(rows).items()
    }
    positions_by_window = defaultdict(list)
    for doc_id, text in texts.items():
        for start in range(len(text) - min_bytes + 1):
            positions_by_window[text[start : start + min_bytes]].append((doc_id, start))
    removal_masks = {
        doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()
    }
    for positions in positions_by_window.values():
        for doc_id, start in positions[keep_first:] if positions[1:] else ():
            removal_masks[doc_id][start : start + min_bytes] = True
    result = {}
    for doc_id, text in texts.items():
        boundaries = np.flatnonzero(
            np.diff(removal_masks[doc_id], prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(text, np.uint8)[~removal_masks[doc_id]].tobytes()
        result[doc_id] = (
            retained,
            len(text),
            len(text) - len(retained),
            list(zip(boundaries[::2], boundaries[1::2])),
        )
    return result


def collect_dedup_results(deduped_df) -> dict[int, tuple]:
    return collect_by_key(deduped_df, "kept", "n_bytes", "n_removed", "spans")


@settings(max_examples=300, derandomize=True, deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=8, max_size=70).map(bytes),
    st.integers(1, 8),
)
def test_previous_factor_is_longest_match_with_any_earlier_suffix(data, depth):
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert suffix_array.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    for start, (length, source) in enumerate(
        zip(*longest_previous_factors(suffix_array, lcp))
    ):
        match_lengths = [
            len(os.path.commonprefix([prefixes[start], prefix]))
            for prefix in prefixes[:start]
        ]
        assert length == max(match_lengths, default=0)
        assert not length or match_lengths[source] == length


def test_keeps_first_occurrence_unless_keep_first_is_false(table):
    docs = table(
        [(2, "..abcde..bcdef"), (1, "abcdef"), (3, "abc"), (4, "def"), (5, "zzzzzz")]
    )
    later_occurrences = [(2, 2, 7), (2, 9, 14), (5, 1, 6)]
    assert sorted(find_duplicate_spans(docs, 5).collect()) == later_occurrences
    all_occurrences = [(1, 0, 6), *later_occurrences[:2], (5, 0, 6)]
    assert (
        sorted(find_duplicate_spans(docs, 5, keep_first=False).collect())
        == all_occurrences
    )


def test_span_can_split_multibyte_character(table):
    deduped_df = remove_duplicate_spans(table([(1, "abcdé"), (2, "abcdè!")]), 5)
    assert collect_by_key(deduped_df, "kept", "text") == {
        1: ("abcdé".encode(), "abcdé"),
        2: (b"\xa8!", "�!"),
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_brute_force_on_injected_duplicates_and_edge_cases(table, keep_first):
    passage = generate_text(300, 50).encode()[:1_000].decode()
    rows = [
        (doc_id, f"{generate_text(doc_id, doc_id)}{doc_id}{passage}{doc_id}")
        for doc_id in range(10, 30)
    ]
    rows += [(40, f"<{passage[:399]}>"), (41, f"[{passage[7:407]}]")]
    rows += [
        (42, passage[:200]),
        (43, passage[200:]),
        (44, generate_text(100, 44) * 3),
        *edge_case_rows(),
    ]
    deduped_df = remove_duplicate_spans(
        with_clashing_columns(table(rows)), keep_first=keep_first
    )
    expected = brute_force_dedup(rows, 400, keep_first)
    assert collect_dedup_results(deduped_df) == expected and (
        expected[40][2],
        expected[41][2],
    ) == (0, 400)


@pytest.mark.parametrize("min_bytes", [1, 2, 9])
def test_matches_brute_force_on_small_alphabet(table, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("ab\0é", k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    assert collect_dedup_results(
        remove_duplicate_spans(table(rows), min_bytes)
    ) == brute_force_dedup(rows, min_bytes, True)


@pytest.mark.parametrize("keep_first", [True, False])
def test_skewed_anchors_are_split_without_changing_results(
    spark, table, as_if_large, monkeypatch, keep_first
):
    sort_shard = suffix_dedup._runs_of_shard
    window_limit = TuningConfig.BLOCK_BYTES.of(spark) // 60

    def sort_shard_with_size_check(segments, min_bytes):
        if segments["windows"].to_numpy().sum() > 4 * window_limit:
            raise MemoryError("a crowded anchor has come to one task")
        return sort_shard(segments, min_bytes)

    monkeypatch.setattr(suffix_dedup, "_runs_of_shard", sort_shard_with_size_check)
    boilerplate = generate_text(40, 1)[:75]
    rows = [
        (
            doc_id,
            generate_text(9, doc_id)
            + boilerplate[doc_id % 20 :]
            + generate_text(9, 1_000 + doc_id),
        )
        for doc_id in range(600)
    ]
    rows += [(doc_id, generate_text(30, 2)) for doc_id in range(600, 900)]
    assert collect_dedup_results(
        remove_duplicate_spans(table(rows), 60, keep_first)
    ) == brute_force_dedup(rows, 60, keep_first)


def test_accepts_empty_input_and_rejects_zero_min_bytes(table):
    assert remove_duplicate_spans(table([])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        find_duplicate_spans(table([]), 0)


def test_report_matches_reference_sql(spark, corpus):
    report = sorted(queries.duplicate_spans(spark, corpus).collect())
    assert report == sorted(run_duckdb_query(corpus, queries.DUPLICATE_SPANS_SQL))
    assert any(0 < row.n_removed < row.n_bytes for row in report)
