"""Remove long duplicate byte strings using suffix arrays and longest previous factors (LPF).

A *window* is the first `min_bytes` of a suffix. It duplicates an earlier window if its LPF is at
least that long. Building one suffix array for the whole corpus would shuffle many times the corpus
size, so suffixes are sharded by content and each shard is sorted independently:

1. Compute each window's `anchor`, the minimum hash of its shorter substrings, so identical windows
   have the same anchor. Adjacent windows usually share one and are grouped into a *segment*.
2. Count the anchors. Most occur only once, so the bytes of their segments are never shuffled.
3. Shard the remaining segments by anchor. Each shard's LPF array identifies its duplicates and
   their sources. Actual bytes are compared, so hash collisions cost time but do not affect results.
4. Salt any hot anchor with too many windows for one task, splitting it into pieces. Windows that
   are not duplicates within their piece repeat these steps with longer, and thus rarer, anchors.
"""

import random
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotematch.functions.values import let
from quotematch.llm.corpus import (
    as_bytes,
    join_by_id,
    deduplicate_by_id,
    split_batches_by_bytes,
)
from quotematch.llm.previous_factors import longest_previous_factors, build_suffix_array
from quotematch.llm.word_hashes import group_positions
from quotematch.operators.blocks import dictionary_encode
from quotematch.operators.frames import union_all
from quotematch.operators.skew import is_broadcastable, broadcast_or_salted_join
from quotematch.session import (
    TuningConfig,
    materialize_with_cleanup,
    materialize,
    cpu_partition_count,
)

# Number of windows hashed at a time, and the approximate number of windows per shard.
_WINDOWS_PER_CHUNK = 1 << 15

# `offset` is a text fragment's position in its document; `start` is a segment's position in the fragment.
_SEGMENTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "offset", "start", "windows", "anchor", "occurrences"], pa.int64()
    )
)
# A run of windows has the role `copy`, `source` (of a copy) or `open` (unresolved). Only open runs have `text`.
_RUNS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "end"], pa.int64())
    | {"role": pa.string(), "text": pa.binary()}
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_segments(fragments: DataFrame, min_bytes: int, attempt: int) -> DataFrame:
    """Group the windows of `(doc_id, offset, text)` into segments that share an anchor, omitting the text.

    `occurrences` exceeds 1 if the anchor recurs within the segment, which may then contain duplicates.
    """
    ngrams_per_window = max(3 * min_bytes // 4 >> 3 * attempt, 1)
    anchor_bytes = min_bytes - ngrams_per_window + 1
    hash_base = random.Random(attempt).getrandbits(64) | 1

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        powers, inverse_powers = (
            np.cumprod(np.full(_WINDOWS_PER_CHUNK + min_bytes + 1, factor, np.uint64))
            for factor in (hash_base, pow(hash_base, -1, 1 << 64))
        )
        prefix_sums = np.zeros_like(powers)
        for batch in split_batches_by_bytes(batches):
            texts = batch["text"].to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            text_offsets = np.cumsum([0, *map(len, texts)])
            starts = text_offsets[:-1]
            stops = text_offsets[1:] - min_bytes + 1
            boundaries = np.union1d(starts, stops)
            chunk_results = []
            for chunk_start in range(0, stops[-1], _WINDOWS_PER_CHUNK):
                chunk = data[
                    chunk_start : chunk_start + _WINDOWS_PER_CHUNK + min_bytes - 1
                ]
                num_ngrams = len(chunk) - anchor_bytes + 1
                np.cumsum(
                    chunk * powers[1 : len(chunk) + 1],
                    out=prefix_sums[1 : len(chunk) + 1],
                )
                hashes = (
                    prefix_sums[anchor_bytes:][:num_ngrams] - prefix_sums[:num_ngrams]
                ) * inverse_powers[:num_ngrams]
                anchors = _sliding_minimum(hashes, ngrams_per_window)
                change_points = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                edges = np.union1d(
                    change_points, np.clip(boundaries - chunk_start, 0, len(anchors))
                )
                recurrence_idx = np.flatnonzero(
                    hashes[ngrams_per_window:] == anchors[:-1]
                )
                occurrences = 1 + np.diff(np.searchsorted(recurrence_idx, edges))
                chunk_results.append(
                    [
                        chunk_start + edges[:-1],
                        np.diff(edges),
                        anchors[edges[:-1]],
                        occurrences,
                    ]
                )
            positions, window_counts, segment_anchors, occurrences = map(
                np.concatenate, zip(*chunk_results)
            )
            row_idx = np.searchsorted(starts, positions, "right") - 1
            fragment_keys = [batch[name].take(row_idx) for name in ("doc_id", "offset")]
            columns = [
                *fragment_keys,
                positions - starts[row_idx],
                window_counts,
                segment_anchors.view(np.int64),
                occurrences,
            ]
            yield pa.record_batch(columns, schema=_SEGMENTS_SCHEMA).filter(
                positions < stops[row_idx]
            )

    return fragments.mapInArrow(
        split_into_segments, from_arrow_schema(_SEGMENTS_SCHEMA)
    )


def _with_segment_text(
    segments: DataFrame, fragments: DataFrame, min_bytes: int
) -> DataFrame:
    """Add each segment's `text` and make its `start` relative to the document."""
    segment_list = F.collect_list(
        F.struct("start", "windows", "anchor", "shard", "piece")
    ).alias("segments")
    segments_by_fragment = materialize(
        segments.groupBy("doc_id", "offset").agg(segment_list)
    )
    if is_broadcastable(doc_ids := segments_by_fragment.select("doc_id")):
        fragments = fragments.join(F.broadcast(doc_ids), "doc_id", "left_semi")
    text = F.col("text").substr(F.col("start") + 1, F.col("windows") + (min_bytes - 1))
    return (
        fragments.join(segments_by_fragment.hint("merge"), ["doc_id", "offset"])
        .select("doc_id", "offset", "text", F.inline("segments"))
        .withColumns({"text": text, "start": F.col("offset") + F.col("start")})
        .drop("offset")
    )


def _runs_of_shard(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Classify a shard's windows into runs by role. Only the first of identical segments is suffix-sorted."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    window_counts = segments["windows"].to_numpy()
    starts = segments["start"].to_numpy()
    text_codes, distinct_texts = dictionary_encode(segments["text"])
    _, first_rows, text_counts = np.unique(
        text_codes, return_index=True, return_counts=True
    )
    text_idx, positions = group_positions(window_counts[first_rows])
    data = b"".join(distinct_texts.to_pylist())
    suffixes = np.arange(len(text_idx)) + text_idx * (min_bytes - 1)
    lengths, sources = longest_previous_factors(
        *build_suffix_array(np.frombuffer(data, np.uint8), suffixes, min_bytes)
    )
    is_copy = lengths >= min_bytes
    is_source = text_counts[text_idx] > 1
    is_source[sources[is_copy]] = True

    def build_runs(
        role: str,
        row_idx: np.ndarray,
        first: np.ndarray | int,
        last: np.ndarray,
        text=None,
    ) -> pa.Table:
        span_columns = [
            segments["doc_id"].take(row_idx),
            starts[row_idx] + first,
            starts[row_idx] + last + min_bytes,
        ]
        return pa.table(
            [
                *span_columns,
                pa.repeat(role, len(row_idx)),
                text or pa.nulls(len(row_idx)),
            ],
            schema=_RUNS_SCHEMA,
        )

    duplicate_rows = np.delete(np.arange(len(text_codes)), first_rows)
    run_tables = [
        build_runs("copy", duplicate_rows, 0, window_counts[duplicate_rows] - 1)
    ]
    role_masks = {"copy": is_copy, "source": is_source & ~is_copy}
    if not segments["piece"].null_count:
        role_masks["open"] = ~is_copy
    for role, mask in role_masks.items():
        continues_run = mask[1:] & mask[:-1] & (positions[1:] > 0)
        first = np.flatnonzero(mask & ~np.append(False, continues_run))
        last = np.flatnonzero(mask & ~np.append(continues_run, False))
        byte_ranges = (
            zip(suffixes[first], suffixes[last] + min_bytes) if role == "open" else ()
        )
        text = [data[start:end] for start, end in byte_ranges]
        run_tables.append(
            build_runs(
                role,
                first_rows[text_idx[first]],
                positions[first],
                positions[last],
                text,
            )
        )
    return pa.concat_tables(run_tables)


def _find_duplicate_runs(
    fragments: DataFrame, min_bytes: int, attempt: int
) -> DataFrame:
    """Run one pass of steps 1 to 3 from the module docstring."""
    spark = fragments.sparkSession
    windows_per_shard = min(
        max(TuningConfig.BLOCK_BYTES.of(spark) // min_bytes, 2), _WINDOWS_PER_CHUNK
    )
    segments = materialize(_build_segments(fragments, min_bytes, attempt))
    repeated_anchors = materialize(
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("windows").alias("load"))
        .where("occurrences > 1")
        .drop("occurrences")
    )
    fits_in_shard = F.col("load") <= windows_per_shard
    num_pieces = F.ceil(F.col("load") / windows_per_shard)
    num_shards = (
        repeated_anchors.where(fits_in_shard).agg(F.sum("load")).first()[0] or 0
    ) // windows_per_shard + 1
    sharded_segments = broadcast_or_salted_join(
        segments, repeated_anchors, ["anchor"]
    ).withColumns(
        {
            "shard": F.when(
                fits_in_shard, F.pmod("anchor", F.lit(num_shards))
            ).otherwise(F.col("anchor")),
            "piece": F.when(
                ~fits_in_shard,
                F.pmod(F.xxhash64("doc_id", "offset", "start"), num_pieces),
            ),
        }
    )
    return (
        _with_segment_text(sharded_segments, fragments, min_bytes)
        .repartition(cpu_partition_count(spark), "shard", "piece")
        .groupBy("shard", "piece")
        .applyInArrow(
            lambda shard: _runs_of_shard(shard, min_bytes),
            from_arrow_schema(_RUNS_SCHEMA),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _compute_duplicate_spans(
    texts: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    fragments = texts.where(F.length("text") >= min_bytes).withColumn(
        "offset", F.lit(0).cast("bigint")
    )
    pass_results = []
    for attempt in count():
        pass_results.append(
            materialize_with_cleanup(
                texts.sparkSession,
                lambda: _find_duplicate_runs(fragments, min_bytes, attempt),
            )
        )
        fragments = (
            pass_results[-1]
            .where("role = 'open'")
            .selectExpr("doc_id", "start AS offset", "text")
        )
        if fragments.isEmpty():
            break
    roles_to_remove = ["copy"] if keep_first else ["copy", "source"]
    return _merge_spans(
        union_all(*pass_results).where(F.col("role").isin(roles_to_remove))
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 400, keep_first: bool = True
) -> DataFrame:
    """Find the maximal byte spans `(doc_id, start, end)` covered by duplicate strings of `min_bytes`.

    Offsets are zero-based UTF-8 byte positions, and `end` is exclusive. With `keep_first`, an
    occurrence is reported only if the string also starts earlier: under a smaller `doc_id`, or at
    a lower offset in the same text. Otherwise, every occurrence is reported. Occurrences may
    overlap but never cross document boundaries.

    Null, empty and shorter texts have no spans, and long texts are searched in full. Rows with a
    null id are dropped. Rows are deduplicated by id, so rows sharing an id do not match each other.
    """
    return _compute_duplicate_spans(
        as_bytes(deduplicate_by_id(docs)), min_bytes, keep_first
    )


def _concat_outside_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted spans, joining them as strings, which Spark does not validate."""
    gap_starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    gap_ends = F.array_append(spans["start"], F.length(text).cast("bigint"))
    retained_parts = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: text.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(retained_parts, "").cast("binary")


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans`, all of which are computed on the original input.

    Returns `doc_id`, the remaining content as `kept` (binary) and `text` (string), the original
    size `n_bytes`, `n_removed`, and the removed `spans`. If a span splits a multibyte character,
    its leftover bytes become U+FFFD in `text`. Null text is treated as empty, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    texts = as_bytes(deduplicate_by_id(docs))
    spans_by_doc = (
        _compute_duplicate_spans(texts, min_bytes, keep_first)
        .groupBy("doc_id")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_removed"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
    text, spans = F.col("text"), F.col("spans")
    retained_bytes = F.when(spans.isNull(), text).otherwise(
        let(text, lambda full_text: _concat_outside_spans(full_text, spans))
    )
    return join_by_id(texts, spans_by_doc, "left").select(
        "doc_id",
        F.make_valid_utf8(retained_bytes.cast("string")).alias("text"),
        retained_bytes.alias("kept"),
        F.length(text).cast("bigint").alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(spans, F.array()).alias("spans"),
    )
