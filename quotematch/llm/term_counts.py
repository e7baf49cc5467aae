"""Compute term frequency and document frequency by language and source."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.llm.corpus import split_batches_by_bytes
from quotematch.operators.blocks import dictionary_encode

# Approximate amount of text a task pre-aggregates before emitting partial counts.
_COUNT_BUFFER_BYTES = 1 << 24

_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

_PARTIAL_COUNTS_DDL = "lang string, term string, uses array<struct<source:string,count:int,documents:int>>"


def _tokenize_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and term index of each term occurrence, plus the distinct terms."""
    normalized = b" ".join([b"", *texts, b""]).translate(_CASE_FOLD_TABLE)
    is_term_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2]))
    buffers = map(pa.py_buffer, (offsets, normalized.translate(None, b" ")))
    encoded = pc.dictionary_encode(
        pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    )
    terms_per_text = np.diff(
        np.searchsorted(
            boundaries[::2], np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
    )
    return (
        np.repeat(np.arange(len(texts)), terms_per_text),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _count_language_terms(docs: pa.Table) -> pa.RecordBatch:
    """Return one row of counts per term. `docs` must share one language and be sorted by source."""
    source_codes, sources = dictionary_encode(docs["source"])
    doc_idx, term_idx, terms = _tokenize_terms(docs["text"].to_pylist())
    keys = np.sort(term_idx.astype(np.int64) << 32 | doc_idx)
    term_doc_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    term_idx = keys[term_doc_starts] >> 32
    source_idx = source_codes[keys[term_doc_starts] & 0xFFFFFFFF]
    term_source_starts = np.flatnonzero(
        np.diff(term_idx << 32 | source_idx, prepend=-1)
    )
    counts = np.diff(term_doc_starts[term_source_starts], append=len(keys)), np.diff(
        term_source_starts, append=len(term_idx)
    )
    source_counts = pa.StructArray.from_arrays(
        [
            sources.take(source_idx[term_source_starts]),
            *(pa.array(values, pa.int32()) for values in counts),
        ],
        ["source", "count", "documents"],
    )
    offsets = pa.array(
        np.searchsorted(term_idx[term_source_starts], np.arange(len(terms) + 1)),
        pa.int32(),
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(docs["lang"][0], len(terms)),
            "term": terms.cast(pa.string()),
            "uses": pa.ListArray.from_arrays(offsets, source_counts),
        }
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in split_batches_by_bytes(batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _COUNT_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in _buffer_batches(batches):
        docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")])
        docs_per_lang = np.bincount(dictionary_encode(docs["lang"])[0])
        for end, num_docs in zip(np.cumsum(docs_per_lang), docs_per_lang):
            yield _count_language_terms(docs[end - num_docs : end])


def count_terms(docs: DataFrame) -> DataFrame:
    """Aggregate non-null `(lang, source, text)` rows into `(lang, term, source, count, documents)`.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each task
    pre-aggregates its documents and shuffles one row per term for all of that term's sources. The
    result is partitioned by language and term.
    """
    texts = docs.select("lang", "source", F.col("text").cast("binary"))
    return (
        texts.mapInArrow(_iter_partial_counts, _PARTIAL_COUNTS_DDL)
        .repartition("lang", "term")
        .select("lang", "term", F.inline("uses"))
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )
