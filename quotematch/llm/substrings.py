"""Remove repeated passages using seed-and-extend matching.

A window is `min_words` consecutive words of a document. Winnowing selects the n-gram with the
minimum hash in each window as its anchor. Identical windows have the same anchor, and adjacent
windows usually share one, so only about one n-gram in seven is shuffled.

1. Join each occurrence of an anchor to its first occurrence only, producing a seed. This keeps
   the work linear even when millions of documents share a passage.
2. Fetch the words around those first occurrences and extend each seed in both directions while
   the words match.
3. A window not covered by any extension may still duplicate an occurrence other than its anchor's
   first. That occurrence is then also uncovered, so these few windows are reseeded against each
   other, using the whole window as the anchor. This guarantees that no repeat is missed.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotematch.functions.text import null_to_empty
from quotematch.llm.corpus import (
    SPACE_PATTERN,
    WORD_PATTERN,
    as_bytes,
    join_by_id,
    deduplicate_by_id,
    semi_join_docs,
    split_batches_by_bytes,
    words,
)
from quotematch.llm.word_hashes import hash_ngrams, hash_words, group_positions
from quotematch.operators.skew import salted_join
from quotematch.session import materialize_with_cleanup, materialize

# Number of words per block fetched from a source document.
_BLOCK_WORDS = 64

# Matches have a source. Unresolved windows instead have a 128-bit digest as their anchor.
_EXTENDED_SEEDS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "position": pa.int32(),
        "length": pa.int32(),
        "source_id": pa.int64(),
        "shift": pa.int32(),
        "anchor": pa.binary(),
    }
)


def _extract_anchors(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return each anchor's hash, position, and offsets from the starts of its first and last windows."""

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, word_counts = hash_words(batch["text"].to_pylist())
            row_idx, positions = group_positions(word_counts)
            window_starts = np.flatnonzero(
                positions + min_words <= word_counts[row_idx]
            )
            if not len(window_starts):
                continue
            ngram_hashes = hash_ngrams(hashes, seed_words)
            min_offsets = sliding_window_view(
                ngram_hashes, min_words - seed_words + 1
            ).argmin(axis=1)
            window_anchors = window_starts + min_offsets[window_starts]
            first_window = np.flatnonzero(np.diff(window_anchors, prepend=-1))
            last_window = np.append(first_window[1:], len(window_anchors)) - 1
            anchor_idx = window_anchors[first_window]
            yield pa.record_batch(
                {
                    "anchor": ngram_hashes[anchor_idx].view(np.int64),
                    "doc_id": batch["doc_id"].take(row_idx[anchor_idx]),
                    "position": positions[anchor_idx].astype(np.int32),
                    "first_lead": (anchor_idx - window_starts[first_window]).astype(
                        np.int32
                    ),
                    "last_lead": (anchor_idx - window_starts[last_window]).astype(
                        np.int32
                    ),
                }
            )

    return as_bytes(docs).mapInArrow(
        winnow,
        "anchor bigint, doc_id bigint, position int, first_lead int, last_lead int",
    )


def _join_to_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Join each later occurrence of an anchor to the first, located in `source_id` at `position + shift`."""
    location = F.struct("doc_id", "position")
    repeated_anchors = materialize(
        occurrences.groupBy("anchor")
        .agg(F.min(location).alias("source"), F.count("*").alias("count"))
        .where("count > 1")
    )
    return (
        salted_join(
            occurrences,
            repeated_anchors.drop("count"),
            ["anchor"],
            counts=repeated_anchors,
        )
        .where(location != F.col("source"))
        .withColumn("source_id", F.col("source.doc_id"))
        .withColumn("shift", F.col("source.position") - F.col("position"))
        .drop("anchor", "source")
    )


def _collect_source_blocks(
    docs: DataFrame, seeds: DataFrame, min_words: int
) -> DataFrame:
    """For each document with seeds, collect the source `blocks` aligned with its seeds' windows."""
    block_range = F.sequence(
        F.expr(f"greatest(position + shift - first_lead, 0) DIV {_BLOCK_WORDS}"),
        F.expr(f"(position + shift - last_lead + {min_words - 1}) DIV {_BLOCK_WORDS}"),
    )
    required_blocks = materialize(
        seeds.select(
            "doc_id", "source_id", F.explode(block_range).alias("block")
        ).distinct()
    )
    blocks_by_source = (
        required_blocks.select(F.col("source_id").alias("doc_id"), "block")
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list("block").alias("blocks"))
    )

    def extract_block(block):
        excerpt = F.slice("words", (block * _BLOCK_WORDS + 1).cast("int"), _BLOCK_WORDS)
        return F.struct(
            block.alias("block"), F.array_join(excerpt, " ").alias("excerpt")
        )

    source_blocks = (
        join_by_id(docs, blocks_by_source, "inner")
        .select("doc_id", "blocks", words("text").alias("words"))
        .select(
            F.col("doc_id").alias("source_id"),
            F.inline(F.transform("blocks", extract_block)),
        )
    )
    block_struct = F.struct("source_id", "block", F.col("excerpt").cast("binary"))
    return (
        salted_join(required_blocks, source_blocks, ["source_id", "block"])
        .groupBy("doc_id")
        .agg(F.collect_list(block_struct).alias("blocks"))
    )


def _extend_document_seeds(
    text: bytes, seeds: list, blocks: list, min_words: int
) -> Iterator[tuple]:
    """Yield one document's matches of at least `min_words`, then the seeded windows left uncovered."""
    doc_words = text.split()
    words_by_block = {
        (source_id, block): excerpt.split() for source_id, block, excerpt in blocks
    }

    def matches_source(word_idx: int, source_id: int, shift: int) -> bool:
        block, offset = divmod(word_idx + shift, _BLOCK_WORDS)
        excerpt = words_by_block.get((source_id, block), ())
        return (
            0 <= word_idx < len(doc_words)
            and offset < len(excerpt)
            and excerpt[offset] == doc_words[word_idx]
        )

    seeded = bytearray(len(doc_words))
    covered = bytearray(len(doc_words))
    for position, first_lead, last_lead, source_id, shift in sorted(seeds):
        windows = slice(position - first_lead, position - last_lead + 1)
        if all(covered[windows]):
            continue
        seeded[windows] = b"\1" * (first_lead - last_lead + 1)
        start = end = position
        while matches_source(start - 1, source_id, shift):
            start -= 1
        while matches_source(end, source_id, shift):
            end += 1
        if (num_windows := end - start - min_words + 1) > 0:
            covered[start : start + num_windows] = b"\1" * num_windows
            yield start, end - start, source_id, shift, None
    for start in np.flatnonzero(np.greater(seeded, covered)).tolist():
        digest = blake2b(
            b" ".join(doc_words[start : start + min_words]), digest_size=16
        ).digest()
        yield start, min_words, None, None, digest


def _join_and_extend_seeds(
    docs: DataFrame, seeds: DataFrame, min_words: int
) -> DataFrame:
    """Join each document to its seeds and source blocks, then extend the seeds."""

    def to_tuples(structs: pa.ListScalar) -> list[tuple]:
        fields = structs.values.flatten()
        return list(
            zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))
        )

    def extend_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            rows = [
                (doc_id.as_py(), *result)
                for doc_id, text, doc_seeds, blocks in zip(*batch.columns)
                for result in _extend_document_seeds(
                    text.as_py(), to_tuples(doc_seeds), to_tuples(blocks), min_words
                )
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_EXTENDED_SEEDS_SCHEMA)

    seed_struct = F.struct("position", "first_lead", "last_lead", "source_id", "shift")
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        F.collect_list(seed_struct).alias("seeds")
    )
    return (
        as_bytes(semi_join_docs(docs, seeds))
        .join(seeds_by_doc.hint("merge"), "doc_id")
        .join(_collect_source_blocks(docs, seeds, min_words).hint("merge"), "doc_id")
        .mapInArrow(extend_seeds, from_arrow_schema(_EXTENDED_SEEDS_SCHEMA))
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy(
        "position", "length", "source_id", "shift"
    )
    end = F.col("position") + F.col("length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("is_apart", F.col("position") > prev_max_end)
        .withColumn("repeat", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "repeat")
        .agg(
            F.min(F.struct("position", "source_id", "shift")).alias("head"),
            F.max(end).alias("end"),
        )
        .selectExpr(
            "doc_id",
            "head.position AS start",
            "end",
            "head.source_id",
            "head.position + head.shift AS source_start",
        )
    )


def _find_repeated_spans(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words.")
    seeds = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _join_to_first_occurrence(
            materialize(_extract_anchors(docs, min_words, seed_words))
        ),
    )
    extended = materialize(_join_and_extend_seeds(docs, seeds, min_words))
    reseeded = _join_to_first_occurrence(
        extended.where("anchor IS NOT NULL").drop("source_id", "shift")
    )
    return _merge_overlapping_matches(
        extended.where("anchor IS NULL").drop("anchor").unionByName(reseeded)
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs).select(F.col("doc_id").cast("bigint"), "text")


def find_repeats(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Find the maximal word spans covered by windows that also occur earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower position in the same document.
    Each row has the `doc_id`, the span's `start` and exclusive `end` as zero-based word offsets,
    and an earlier location of its first window: `source_id` and `source_start`. `seed_words`
    affects performance but not the spans. Edge cases are handled as in `remove_repeats`.
    """
    return _find_repeated_spans(_prepare_texts(docs), min_words, seed_words)


def remove_repeats(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each document.

    Returns `doc_id`, the remaining `text`, the original word count `n_words`, and `n_removed`.
    Each word is removed with its trailing whitespace; everything else is preserved. Null, empty
    and short texts are unchanged, and among identical texts the one with the smallest id is kept.
    Long texts are searched in full. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    docs = _prepare_texts(docs)
    spans_by_doc = (
        _find_repeated_spans(docs, min_words, seed_words)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list("end")).alias("ends"),
            F.sum(F.col("end") - F.col("start")).alias("n_removed"),
        )
    )
    spaced_words = F.regexp_extract_all(
        null_to_empty("text"), F.lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0
    )
    retained_parts = F.zip_with(
        F.array_prepend("ends", 0),
        F.array_append("starts", F.size("spaced_words")),
        lambda start, end: F.array_join(
            F.slice("spaced_words", start + 1, end - start), ""
        ),
    )
    deduplicated_text = F.concat_ws(
        "", F.regexp_extract("text", rf"\A{SPACE_PATTERN}*", 0), retained_parts
    )
    return (
        join_by_id(docs, spans_by_doc, "left")
        .withColumn("spaced_words", spaced_words)
        .select(
            "doc_id",
            F.when(F.isnull("starts"), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.size("spaced_words").cast("bigint").alias("n_words"),
            F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        )
    )
