"""Test latent retrieval against dense linear algebra and brute-force passage comparison."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from quotematch.llm import decontamination, queries
from quotematch.llm.decontamination import (
    LeakSettings,
    drop_leaks,
    find_leaks,
    find_undetectable_items,
)
from quotematch.llm.passages import Passages, lcs_length, tf_idf
from quotematch.llm.randomized_svd import SparseRows, right_singular_vectors
from quotematch.llm.run_index import NgramIndex
from quotematch.llm.tables import BENCHMARK
from tests.llm.samples import (
    documents_by_id,
    collect_by_key,
    edge_case_rows,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)


def collect_pairs(leaks_df) -> set[tuple]:
    pairs = [(row.doc_id, row.item_id) for row in leaks_df.collect()]
    assert len(pairs) == len(set(pairs))
    return set(pairs)


def plainly(passage, region) -> int:
    """Return the longest common subsequence length using standard dynamic programming."""
    row = [0] * (len(region) + 1)
    for term in passage:
        prev_row, row = row, [0]
        for i, region_term in enumerate(region):
            row.append(
                prev_row[i] + 1
                if term == region_term != 0
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def test_lcs_length_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    passages = rng.integers(0, 6, (100, 32))
    regions = rng.integers(0, 6, (100, 64))
    passages[0], regions[0] = 1, 1
    assert lcs_length(passages, regions).tolist() == list(
        map(plainly, passages, regions)
    )


@pytest.mark.parametrize("overlapping", [True, False])
def test_passages_cover_every_word_and_stay_within_their_text(overlapping):
    texts = [
        np.arange(length) + 1000 * i + 1
        for i, length in enumerate([0, 1, 32, 33, 48, 100])
    ]
    passages = Passages.of(texts, overlapping)
    for i, terms in enumerate(texts):
        assert set(passages.terms(passages.text == i, int(overlapping)).ravel()) - {
            0
        } == set(terms)


def test_sparse_matrix_products_match_dense():
    rng = np.random.default_rng(0)
    passages = rng.integers(0, 9, (300, 32))
    idf = rng.random(9).astype(np.float32) + 0.1
    passages[7] = 0
    counts = np.stack([np.bincount(row, minlength=9) for row in passages]) * (
        np.arange(9) > 0
    )
    dense = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    sparse = tf_idf(passages, idf)
    assert sparse @ np.eye(9) == pytest.approx(dense, abs=1e-5)
    assert sparse.transposed(9) @ dense == pytest.approx(dense.T @ dense, abs=1e-3)


def test_randomized_svd_finds_top_singular_vectors(table):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(400, 60))
        * 0.7 ** np.arange(60)
        @ np.linalg.qr(rng.normal(size=(60, 60))).Q
    )

    def to_sparse_rows(batches):
        for batch in batches:
            values = batch["row"].flatten().to_numpy()
            yield SparseRows(
                np.full(len(batch), 60), np.tile(np.arange(60), len(batch)), values
            )

    matrix_df = table([(row,) for row in matrix.tolist()], "row array<float>")
    vectors = right_singular_vectors(matrix_df, to_sparse_rows, width=60, rank=5)
    assert np.abs(np.linalg.svd(matrix).Vh[:5] @ vectors) == pytest.approx(
        np.eye(5), abs=1e-3
    )


def test_recall_on_reworded_items_is_close_to_exhaustive_search(table):
    rng = random.Random(0)
    items = [(i, generate_text(rng.randint(15, 90), 500 + i)) for i in range(120)]
    rows, injected_pairs = [], set()
    for doc_id in range(300):
        words = generate_text(rng.randint(0, 200), doc_id).split()
        if doc_id % 2:
            item_id, text = rng.choice(items)
            edit_rate = rng.choice([0, 0.1, 0.25])
            words.insert(
                len(words) // 2,
                " ".join(
                    "other" if rng.random() < edit_rate else word
                    for word in text.split()
                ),
            )
            injected_pairs.add((doc_id, item_id))
        rows.append((doc_id, " ".join(words)))
    docs_df = table(rows)
    benchmark_df = table(items, "item_id bigint, text string")
    actual = collect_pairs(find_leaks(docs_df, benchmark_df))
    exhaustive_pairs = collect_pairs(
        find_leaks(docs_df, benchmark_df, LeakSettings(min_cosine=-2))
    )
    assert actual <= exhaustive_pairs <= injected_pairs
    assert len(actual) >= 0.95 * len(injected_pairs)


def test_short_item_leaks_in_large_benchmark_match_exhaustive_search(table):
    items = [(i, generate_text(8 + i % 13, 500 + i)) for i in range(1500)]
    rows = []
    for i, text in items[:130]:
        words = text.split()
        if i % 2 and len(words) >= 10:
            words[5::6] = ["other"] * len(words[5::6])
        rows.append(
            (
                i,
                " ".join(
                    [generate_text(i % 40, i), *words, generate_text(30, 200 + i)]
                ),
            )
        )
    docs_df = table(rows)
    benchmark_df = table(items, "item_id bigint, text string")
    actual = collect_pairs(find_leaks(docs_df, benchmark_df))
    assert actual >= {(i, i) for i, _ in rows}
    assert actual == collect_pairs(
        find_leaks(docs_df, benchmark_df, LeakSettings(min_cosine=-2))
    )


def brute_force_ordered_pairs(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    """Return `(doc_id, item_id)` for each copied or reworded item.

    Only valid for items of 8 to 32 plain words and documents of up to 48 words.
    """
    words_by_doc = {doc_id: text.split() for doc_id, text in rows}
    passages = [
        set(chunk)
        for words in words_by_doc.values()
        for chunk in (words[:32], words[32:])
        if chunk
    ]
    frequency = Counter(word for passage in passages for word in passage)

    def sum_idf(words) -> float:
        return sum(
            math.log((len(passages) + 2) / (frequency[word] + 1)) for word in set(words)
        )

    pairs = set()
    for item_id, item in ((item_id, text.split()) for item_id, text in items):
        min_shared_idf = 0.45 * sum_idf(item)
        for doc_id, words in words_by_doc.items():
            if (shared_idf := sum_idf(set(item).intersection(words))) < min_shared_idf:
                continue
            lcs_len = plainly(item, words)
            is_significant = (len(passages) + 1) * len(items) * math.exp(
                -shared_idf
            ) <= 0.01
            has_answer = (
                sum_idf(set(item[-8:]).intersection(words)) >= sum_idf(item[-8:]) / 2
            )
            is_copied = lcs_len >= 0.7 * len(item) and (lcs_len >= 8 or is_significant)
            if is_copied or (lcs_len >= max(8, 0.45 * len(item)) and has_answer):
                pairs.add((doc_id, item_id))
    return pairs


def test_latent_retrieval_agrees_with_independent_brute_force(table):
    rng = random.Random(1)
    items = [(i, generate_text(8 + i % 25, 500 + i)) for i in range(2_000)]
    rows = []
    for i, text in items[:200]:
        words = ["other" if rng.random() < 0.25 else word for word in text.split()]
        rows.append(
            (
                i,
                " ".join(
                    [*generate_text(i % 16, i).split(), *words, generate_text(1, 9 * i)]
                ),
            )
        )
    docs_df = table(rows)
    benchmark_df = table(items, "item_id bigint, text string")
    expected = brute_force_ordered_pairs(rows, items)

    def find_pairs(**settings) -> set[tuple]:
        return collect_pairs(
            find_leaks(
                docs_df,
                benchmark_df,
                LeakSettings(reordered_cosine=2, run_words=32, **settings),
            )
        )

    assert find_pairs(min_cosine=-2) == expected
    retrieved = find_pairs()
    assert retrieved <= expected and len(retrieved) >= 0.95 * len(expected)
    assert len(find_pairs(min_cosine=2, rank=1)) < 0.1 * len(expected)


def test_detects_short_and_reordered_items(table):
    question = (
        "After the Varnic armies crossed the frozen Ossel delta in 1412, which exiled cartographer "
        "redrew the borders of Tessaly for queen Ilmara?"
    )
    reordered = (
        "For queen Ilmara the borders of Tessaly were redrawn by which cartographer, exiled, once in "
        "1412 the frozen Ossel delta was crossed by the Varnic armies?"
    )
    items = [
        (1, "Which planet has the moon named Triton?", "Neptune"),
        (2, question, "Bodo Karsk"),
    ]
    items += [(3, "Yes"), (4, None), (5, generate_text(2, 1, vocabulary=2))]
    rows = [(doc_id, generate_text(200, doc_id)) for doc_id in range(100, 200)] + [
        (
            1,
            f"{generate_text(45, 1)} Which planet has the moon named Triton? Neptune. Yes.",
        ),
        (2, "Which planet has the moon named Triton? Nobody knows."),
        (3, "Neptune is the planet which has the moon named Triton."),
        (
            4,
            f"{generate_text(21, 4)} {reordered} It was Bodo Karsk. {generate_text(50, 5)}",
        ),
        (
            5,
            f"{generate_text(21, 4)} {reordered} It is forgotten. {generate_text(50, 5)}",
        ),
    ]
    docs_df = table(rows)
    benchmark_df = table(items, BENCHMARK.ddl)
    assert collect_by_key(find_leaks(docs_df, benchmark_df), "item_id", "kind") == {
        1: (1, "quoted"),
        4: (2, "reordered"),
    }
    assert collect_pairs(
        find_leaks(docs_df, benchmark_df, LeakSettings(min_cosine=2))
    ) == {(1, 1)}
    assert collect_pairs(find_leaks(table(rows[-5:]), benchmark_df)) >= {(1, 1), (4, 2)}
    assert sorted(find_undetectable_items(docs_df, benchmark_df).collect()) == [
        (3,),
        (4,),
        (5,),
    ]


def test_encodes_corpus_once_for_multi_megabyte_benchmark(spark, table, monkeypatch):
    calls = []
    original_encode = decontamination._coded
    monkeypatch.setattr(
        decontamination,
        "_coded",
        lambda *args: calls.append(1) or original_encode(*args),
    )
    text_expr = "array_join(transform(sequence(1, 30), n -> left(md5(string(id * 30 + n)), 4)), ' ') AS text"
    benchmark_df = spark.range(15_000).selectExpr("id AS item_id", text_expr)
    words = benchmark_df.where("item_id = 7").first().text.split()
    words[::6] = ["other"] * 5
    assert collect_pairs(find_leaks(table([(1, " ".join(words))]), benchmark_df)) == {
        (1, 7)
    } and calls == [1]


def test_ngram_index_matches_brute_force():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 4, length, np.uint8) for length in range(0, 120, 7)]
    items = [rng.integers(1, 4, length, np.uint8) for length in range(1, 30)]
    expected = {
        (text_idx, item_idx)
        for text_idx, text in enumerate(map(bytes, texts))
        for item_idx, item in enumerate(map(bytes, items))
        if any(
            item[start : start + 6] in text for start in range(max(len(item) - 5, 1))
        )
    }
    passages = Passages.of(texts)
    blocks = NgramIndex(Passages.of(items).terms(), 6).search(passages)
    assert {
        pair
        for passage_idx, item_idx in blocks
        for pair in zip(passages.text[passage_idx], item_idx)
    } == expected


def test_contiguous_excerpt_is_a_leak_unless_short_or_boilerplate(table):
    words = generate_text(90, 500).split()
    boilerplate = "which one of the following is the best answer to the question below"
    items = [(1, " ".join(words)), (2, f"{boilerplate} {generate_text(40, 501)}")]
    excerpts = [words[start : start + 13] for start in range(78)] + [words[:20]]
    short_excerpts = [words[:12] + ["other"], words[:7] + ["other"] + words[7:14]]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(doc_id % 37, doc_id),
                    *excerpt,
                    generate_text(60, 100 + doc_id),
                    boilerplate,
                ]
            ),
        )
        for doc_id, excerpt in enumerate(excerpts + short_excerpts)
    ]
    actual = collect_pairs(
        find_leaks(table(rows), table(items, "item_id bigint, text string"))
    )
    assert actual == {(doc_id, 1) for doc_id in range(len(excerpts))}


def test_handles_answers_edge_case_rows_and_sharded_benchmark(table):
    question = (
        "Which river flows through the old capital of the northern kingdom "
        "before it reaches the cold grey sea?"
    )
    reworded = (
        "Name the river that runs through the former capital of a northern realm "
        "before reaching the cold sea."
    )
    chinese = "长江是亚洲最长的河流也是世界上第三长的河流"
    items = [
        (1, question, "Silver Wend"),
        (1, question, "Silver Wend"),
        (2, chinese),
        (3, None),
        (4, "yes"),
        (None, question),
    ]
    rows = edge_case_rows() + [
        (1, f"{generate_text(20_000, 5)} “{question.upper().replace(' ', '—')}”"),
        (2, f"{reworded} It is the Silver Wend."),
        (3, f"{reworded} Nobody knows. Yes."),
        (4, f"他说：{chinese}。"),
        (4, f"他说：{chinese}。"),
    ]
    docs_df = with_clashing_columns(table(rows))
    benchmark_df = with_clashing_columns(table(items, BENCHMARK.ddl))
    assert collect_pairs(
        find_leaks(docs_df, benchmark_df, LeakSettings(shard_bytes=100))
    ) == {(1, 1), (2, 1), (4, 2)}
    cleaned_df = drop_leaks(docs_df, benchmark_df)
    assert collect_by_key(cleaned_df, "text").keys() == documents_by_id(rows).keys() - {
        1,
        2,
        4,
    }
    assert cleaned_df.columns == docs_df.columns


def test_empty_input_returns_no_leaks(table):
    assert (
        find_leaks(
            table([]), table([(1, generate_text(30, 0))], BENCHMARK.ddl)
        ).collect()
        == []
    )
    assert find_leaks(table([(1, "text")]), table([], BENCHMARK.ddl)).collect() == []


def test_benchmark_leaks_flags_contaminated_sample_documents(spark, corpus):
    def extract_ngrams(text):
        words = (text or "").lower().split()
        return set(zip(*(words[offset:] for offset in range(6))))

    items = dict(run_duckdb_query(corpus, "SELECT item_id, text FROM benchmark"))
    actual = collect_by_key(
        queries.benchmark_leaks(spark, corpus), "contaminated", "item_id"
    )
    assert any(contaminated for contaminated, _ in actual.values())
    for doc_id, text in run_duckdb_query(corpus, "SELECT doc_id, text FROM documents"):
        contaminated, item_id = actual[doc_id]
        if contaminated:
            assert extract_ngrams(text) & extract_ngrams(items[item_id])
        else:
            assert not any(item in (text or "") for item in items.values())
