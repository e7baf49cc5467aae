"""Test token counts against naive greedy matching and the Hugging Face WordPiece tokenizer."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from quotematch.llm import queries
from quotematch.llm.token_counts import build_automaton, count_tokens, count_pieces
from quotematch.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    documents_by_id,
    collect_by_key,
    edge_case_rows,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
    split_words,
)

LETTERS = "abcdefghijklmnopqrstuvwxyz"
WORD_PIECES = [
    *LETTERS,
    *(f"##{letter}" for letter in LETTERS[1:]),
    "the",
    "xx",
    "##xxx",
    "##er",
    "gr",
    "##eat",
]


def greedy_token_count(
    word: bytes, vocabulary: Vocabulary, max_piece_bytes: int = 130
) -> int:
    start, count = 0, 0
    while start < len(word):
        pieces = vocabulary.continuing if start else vocabulary.initial
        ends = range(min(start + max_piece_bytes, len(word)), start, -1)
        start, count = (
            next((end for end in ends if word[start:end] in pieces), 0),
            count + 1,
        )
        if not start:
            return 0
    return count


def expected_counts(
    text: str | None, vocabulary: Vocabulary, max_piece_bytes: int = 130
) -> tuple:
    counts = [
        greedy_token_count(word.encode(), vocabulary, max_piece_bytes)
        for word in split_words(text)
    ]
    return len(counts), sum(count or 1 for count in counts), counts.count(0)


def test_failure_transition_emits_multiple_pieces():
    automaton = build_automaton(
        Vocabulary.of_word_pieces(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    )
    counts = [
        count_pieces(word, automaton)
        for word in (b"abcdz", b"abcdx", b"abcdy", b"abc", b"abcd", b"b")
    ]
    assert counts == [4, 1, 3, 3, 0, 0]


VOCABULARY_STRATEGY = st.frozensets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=14
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=12).map(str.encode)),
)
def test_automaton_agrees_with_greedy_matching(initial, continuing, words):
    vocabulary = Vocabulary(initial, continuing)
    automaton = build_automaton(vocabulary)
    assert [count_pieces(word, automaton) for word in words] == [
        greedy_token_count(word, vocabulary) for word in words
    ]


def test_automaton_agrees_with_wordpiece_tokenizer(tmp_path):
    token_ids = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *WORD_PIECES])
    }
    tokenizer = Tokenizer(models.WordPiece(token_ids, unk_token="[UNK]"))
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(token_ids))
    vocabulary = Vocabulary.load(tmp_path / "pieces.json")
    assert vocabulary == Vocabulary.load(tmp_path / "pieces.txt")
    automaton = build_automaton(vocabulary)
    for word in generate_text(500, 0).split() + ["greater", "theatre"]:
        assert (count_pieces(word.encode(), automaton) or 1) == len(
            tokenizer.encode(word).ids
        )


def test_byte_level_vocabulary_loads_identically_from_tiktoken_and_json():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tiktoken_vocab, json_vocab = (
        Vocabulary.load(tokenizer_dir / f"byte_bpe_50k.{suffix}")
        for suffix in ("tiktoken", "json")
    )
    assert tiktoken_vocab == json_vocab and b"the" in tiktoken_vocab.initial
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load(tokenizer_dir / "word_bpe_49k.json")


def test_edge_case_rows(table):
    vocabulary = Vocabulary.of_word_pieces(WORD_PIECES)
    counts_df = count_tokens(with_clashing_columns(table(edge_case_rows())), vocabulary)
    actual = collect_by_key(counts_df, "n_words", "n_tokens", "n_unknown")
    assert actual == {
        doc_id: expected_counts(text, vocabulary, 5)
        for doc_id, text in documents_by_id(edge_case_rows()).items()
    }
    assert actual[9001] == actual[9002] == actual[9003] == (0, 0, 0)
    assert count_tokens(table([]), vocabulary).collect() == []


def test_report_on_sample_corpus(spark, corpus):
    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    texts = run_duckdb_query(corpus, "SELECT doc_id, text FROM documents")
    actual = collect_by_key(
        queries.token_counts(spark, corpus), "n_words", "n_tokens", "n_unknown"
    )
    assert actual == {
        doc_id: expected_counts(text, vocabulary) for doc_id, text in texts
    }
