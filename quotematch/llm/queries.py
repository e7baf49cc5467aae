"""Report queries that run each corpus operator with its production settings on the tables in a folder."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.functions.text import null_to_empty
from quotematch.llm.boilerplate import drop_boilerplate, extract_host, extract_page_text
from quotematch.llm.corpus import deduplicate_by_id, words
from quotematch.llm.decontamination import find_leaks
from quotematch.llm.divergence import audit_divergence
from quotematch.llm.filter_audit import (
    audit_filters,
    profile_documents,
    default_failure_conditions,
)
from quotematch.llm.importance import select_by_labels
from quotematch.llm.mixing import assign_cyclic_weights, plan_mix
from quotematch.llm.personal_candidates import PII_KINDS
from quotematch.llm.personal_data import find_personal_data
from quotematch.llm.secret_scan import BASE_RULES, RULES, find_secrets
from quotematch.llm.simhash import group_near_duplicates
from quotematch.llm.spans import format_span_list
from quotematch.llm.substrings import remove_repeats
from quotematch.llm.suffix_dedup import remove_duplicate_spans
from quotematch.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from quotematch.llm.token_counts import count_tokens
from quotematch.llm.top_k import search_top_k
from quotematch.llm.vocabulary import Vocabulary
from quotematch.session import materialize
from quotematch.sources.tables import read_table

# Brute-force reference SQL for some of the reports, to be run in DuckDB over views of the tables.
REPEATED_PASSAGES_SQL = (
    Path(__file__).with_name("repeated_passages.sql").read_text(encoding="utf-8")
)
NEAREST_VECTORS_SQL = (
    Path(__file__).with_name("nearest_vectors.sql").read_text(encoding="utf-8")
)
SOURCE_DIVERGENCE_SQL = (
    Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")
)
DUPLICATE_SPANS_SQL = (
    Path(__file__).with_name("duplicate_spans.sql").read_text(encoding="utf-8")
)
FILTER_INTERACTIONS_SQL = (
    Path(__file__).with_name("filter_interactions.sql").read_text(encoding="utf-8")
)


def _left_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(findings.hint("merge"), "doc_id", "left")
    )


def _kind_position(kinds: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(kinds)), F.col("kind"))


def _build_span_report(
    docs: DataFrame,
    spans: DataFrame,
    kinds: Sequence[str],
    is_base: Column,
    order: list,
) -> DataFrame:
    """Return each document's base span counts by kind, a hash of its base spans, and its full span list."""
    counts = {
        f"n_{kind}": F.count_if(is_base & (F.col("kind") == kind)) for kind in kinds
    }
    findings = spans.groupBy("doc_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        format_span_list(order, is_base).alias("base"),
        format_span_list(order).alias("spans"),
    )
    return (
        _left_join_findings(docs, findings)
        .fillna(0, list(counts))
        .select(
            "doc_id",
            *counts,
            F.sha2(null_to_empty("base"), 256).alias("base_sha256"),
            null_to_empty("spans").alias("spans"),
        )
    )


def token_counts(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and greedy word-piece tokens in each document.

    `vocabulary` is the path to a tokenizer file and defaults to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`.
    """
    path = vocabulary or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, folder, DOCUMENTS), Vocabulary.load(path))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document as repeats of 20 or more words, and hash the remaining text."""
    kept_sha256 = F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256")
    deduplicated = remove_repeats(read_table(spark, folder, DOCUMENTS), min_words=20)
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count validated email, IP, card and phone matches per document, and list all spans to redact."""
    docs = read_table(spark, folder, DOCUMENTS)
    order = [_kind_position(PII_KINDS), "start", "end"]
    kinds = ["email", "ip", "card", "phone"]
    return _build_span_report(
        docs, find_personal_data(docs), kinds, F.col("validated"), order
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count secret assignments, access keys and hex strings per document, and list all secret spans."""
    docs = read_table(spark, folder, DOCUMENTS)
    order = ["start", _kind_position([rule.kind for rule in RULES])]
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        docs, find_secrets(docs), kinds, F.col("kind").isin(kinds), order
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's `contaminated` flag, matched benchmark item count and highest-overlap match."""
    docs = read_table(spark, folder, DOCUMENTS)
    match_details = F.struct(
        "item_id", "overlap", "kind", F.round("cosine", 2).alias("cosine")
    )
    best_match = F.max_by(match_details, F.struct("overlap", F.bitwise_not("item_id")))
    findings = (
        find_leaks(docs, read_table(spark, folder, BENCHMARK))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best_match.alias("closest"))
    )
    return (
        _left_join_findings(docs, findings)
        .selectExpr(
            "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "closest.*"
        )
        .fillna(0, ["n_items", "overlap"])
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's importance weight relative to those labelled good, and whether it is sampled."""
    return select_by_labels(
        read_table(spark, folder, DOCUMENTS), read_table(spark, folder, LABELS)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words `taken` per document with source weights cycling 1, 2, 3 and at most 3 epochs."""
    docs = read_table(spark, folder, DOCUMENTS)
    return plan_mix(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), max_epochs=3
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, EMBEDDINGS)
    return search_top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5, scale=256)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex SimHash of 3-word shingles and its cluster at Hamming distance <= 3."""
    groups = group_near_duplicates(
        read_table(spark, folder, DOCUMENTS), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_content(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's text without per-host boilerplate, with original and dropped line counts."""
    line_count = F.size(F.array_remove(F.split(null_to_empty("text"), "\n"), ""))
    pages = materialize(
        deduplicate_by_id(read_table(spark, folder, PAGES), "page_id", "html")
        .select(
            "page_id",
            extract_host("url").alias("host"),
            extract_page_text("html").alias("text"),
        )
        .withColumn("n_lines", line_count)
    )
    cleaned = drop_boilerplate(pages, key="page_id", copies_once=True)
    return cleaned.withColumn("n_dropped", F.col("n_lines") - line_count)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's divergence from others in the same language and its 200 most distinctive terms."""
    return audit_divergence(
        read_table(spark, folder, DOCUMENTS), min_documents=3, top_terms=200
    )


def duplicate_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes removed per document when every occurrence of a repeated 400-byte string is dropped."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, folder, DOCUMENTS), min_bytes=400, keep_first=False
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what the five default filters remove at each step of all 120 permutations."""
    profiles = profile_documents(
        read_table(spark, folder, DOCUMENTS), read_table(spark, folder, LABELS)
    )
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        profiles, default_failure_conditions(), part="lang", losses=losses
    )
