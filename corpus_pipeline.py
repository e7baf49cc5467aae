"""Five-stage pipeline that builds a training mix from raw documents.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing
the tables listed in `quotematch.llm.tables`. A stage processes the full output of the previous
stage and preserves its input columns, regardless of their names; the last stage adds `epoch`.
Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`, processes texts without
truncation, and returns an empty result for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.boilerplate import drop_boilerplate
from quotematch.llm.corpus import WORD_PATTERN, deduplicate_by_id, anti_join_docs
from quotematch.llm.decontamination import drop_leaks
from quotematch.llm.importance import select_by_labels
from quotematch.llm.mixing import assign_cyclic_weights, mix_sources
from quotematch.llm.simhash import drop_near_duplicates
from quotematch.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from quotematch.session import materialize_with_cleanup, temporary_scratch
from quotematch.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality.

    Documents with no words are dropped.
    """
    docs = deduplicate_by_id(docs)
    selection_df = select_by_labels(docs, read_table(spark, sf_dir, LABELS))
    return anti_join_docs(docs, selection_df.where("NOT selected"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in more than 5% of a source's distinct texts.

    Recomputes `n_chars` if present. Documents are retained even if no words remain.
    """
    cleaned_df = drop_boilerplate(docs, host="source", max_ratio=0.05, copies_once=True)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each SimHash cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return drop_leaks(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match per-source weights.

    Weights cycle through 1, 2, 3 across sources, with the null source last. Documents with no
    words are dropped.
    """
    return mix_sources(
        docs.where(F.col("text").rlike(WORD_PATTERN)),
        assign_cyclic_weights(docs, (1, 2, 3)),
        max_epochs=3,
    )


STAGES = [
    ("quality", select_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix. Each stage is written as Parquet to `spark.checkpoint.dir` and read again."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    session = SparkSession.builder.getOrCreate()
    with temporary_scratch(session):
        run(session, arguments.tables).write.parquet(arguments.output)
