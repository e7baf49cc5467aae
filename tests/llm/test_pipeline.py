"""Test the pipeline stages individually on edge cases and end to end on the sample corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from quotematch.llm.tables import BENCHMARK, LABELS
from quotematch.session import materialize
from tests.llm.samples import (
    CLASHING_NAMES,
    collect_by_key,
    edge_case_rows,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = generate_text(40, 999)


def build_corpus_rows() -> list[tuple]:
    texts = {doc_id: generate_text(150, doc_id) for doc_id in range(100, 200)}
    texts |= {
        doc_id: f"all rights reserved\n{texts[doc_id]}" for doc_id in range(100, 130)
    }
    texts |= {
        doc_id: generate_text(150, doc_id).replace(" ", " | ")
        for doc_id in range(200, 230)
    }
    texts |= {
        300: texts[140],
        301: generate_text(150, 100),
        302: f"{generate_text(80, 302)} {BENCHMARK_ITEM} {generate_text(80, 303)}",
    }
    return [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in texts.items()
    ]


@pytest.fixture
def folder(table, tmp_path) -> str:
    labels = [
        (doc_id, int(doc_id < 200), 0)
        for doc_id in [*range(100, 160), *range(200, 230)]
    ]
    table(labels, LABELS.ddl).write.parquet(f"{tmp_path}/labels.parquet")
    table([(1, BENCHMARK_ITEM)], BENCHMARK.ddl).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, table, folder):
    docs, edge_cases_df = (
        with_clashing_columns(table(rows))
        for rows in (build_corpus_rows(), edge_case_rows())
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs.union(edge_cases_df), folder))
        assert docs.columns == columns and tuple(docs.first())[5:] == CLASHING_NAMES
        rows = collect_by_key(docs, "text", "n_chars")
        assert None not in rows and (9001 in rows) == (name != "quality")
        stage_outputs[name] = {
            doc_id: row for doc_id, row in rows.items() if 0 < doc_id < 9000
        }

    clean_ids = set(range(100, 200))
    assert (
        stage_outputs["quality"].keys()
        == stage_outputs["line_dedup"].keys()
        == clean_ids | {300, 301, 302}
    )
    assert all(
        stage_outputs["line_dedup"][doc_id]
        == (generate_text(150, doc_id), len(generate_text(150, doc_id)))
        for doc_id in clean_ids
    )
    assert stage_outputs["near_dedup"].keys() == clean_ids | {302}
    assert stage_outputs["decontamination"].keys() == clean_ids
    mixed_rows = (
        STAGES["mixing"](spark, docs.union(edge_cases_df), folder)
        .where("source IS NOT NULL")
        .collect()
    )
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts["b"] == pytest.approx(2 * source_counts["a"], abs=2)


def test_keeps_one_intact_copy_of_duplicate_article_and_drops_empty_text(
    spark, table, folder
):
    article = "\n".join(generate_text(50, seed) for seed in (1, 2, 3))
    rows = [
        ("a", f"{generate_text(150, doc_id)}\nmenu", doc_id)
        for doc_id in range(100, 140)
    ] + [("a", "menu", 400)]
    rows += [("a", article, doc_id) for doc_id in range(5)]
    docs = table(rows, "source string, text string, doc_id int")
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == ["source", "text", "doc_id"] + ["epoch"] * (
            name == "mixing"
        )
    expected = {doc_id: generate_text(150, doc_id) for doc_id in range(100, 140)} | {
        0: article
    }
    assert collect_by_key(docs.select("doc_id", "text"), "text") == expected


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, table, folder, name):
    result = STAGES[name](spark, table([]), folder)
    assert result.collect() == [] and result.columns[:5] == table([]).columns


def test_end_to_end_on_sample_corpus(spark, corpus):
    mixed_rows = corpus_pipeline.run(spark, corpus).collect()
    texts = {row.doc_id: row.text for row in mixed_rows}
    assert (
        len({(row.doc_id, row.epoch) for row in mixed_rows})
        == len(mixed_rows)
        > len(texts)
    )
    assert len(set(texts.values())) == len(texts)
    benchmark_items = run_duckdb_query(corpus, "SELECT text FROM benchmark")
    assert not any(
        item in text for (item,) in benchmark_items for text in texts.values()
    )
    low_quality_ids = {
        doc_id
        for (doc_id,) in run_duckdb_query(
            corpus, "SELECT doc_id FROM labels WHERE quality = 0"
        )
    }
    assert len(low_quality_ids & texts.keys()) <= 0.15 * len(low_quality_ids)
