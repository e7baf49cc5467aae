"""Detect benchmark items in a corpus, including paraphrases, using latent semantic retrieval.

1. The corpus is read once and encoded as term ids from the benchmark vocabulary. Passage
   frequencies for those terms are computed over the full corpus.
2. A distributed randomized SVD of the TF-IDF corpus and benchmark passages yields a latent space.
   The few benchmark passages are upweighted because the space must discriminate between them.
3. Corpus windows of roughly item length are projected, and each becomes a candidate for the
   benchmark passages with high cosine similarity. This is the only source of paraphrase candidates;
   an exact-match index only adds contiguous quotations, so that none of those is missed.
4. A candidate is `quoted` if it contains the whole item or `run_words` consecutive words of it, and
   `copied` if the longest common subsequence (LCS) covers most of the benchmark passage. If the
   item's answer is nearby, it is `reworded` when the LCS covers about half, and `reordered` when
   the cosine similarity is very high and the distinctive words appear in any order.

Only the benchmark is collected and broadcast, after a size check. A benchmark of up to `shard_bytes`
takes five scans, one of the raw text and four of the term ids; larger benchmarks are sharded.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotematch.functions.text import null_to_empty
from quotematch.llm.corpus import (
    deduplicate_by_id,
    split_batches_by_bytes,
    anti_join_docs,
)
from quotematch.llm.latent_search import LatentSpace
from quotematch.llm.leak_checks import BenchmarkShard, LeakChecker, LeakSettings
from quotematch.llm.passages import (
    Passages,
    encode_terms,
    decode_term_ids,
    hash_normalized_words,
)
from quotematch.llm.run_index import NgramIndex
from quotematch.operators.frames import union_all
from quotematch.session import materialize_with_cleanup, materialize

# Approximate number of candidates verified at a time.
_CANDIDATE_BLOCK_SIZE = 4096

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_share": pa.float64(),
        "cosine": pa.float64(),
        "start": pa.int64(),
        "kind": pa.string(),
    }
)


def _sanitize_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(null_to_empty(text))


def _items(
    shard: pa.Table, vocabulary: np.ndarray, answer_words: int
) -> BenchmarkShard:
    texts = encode_terms(shard["text"], vocabulary)
    provided_answers = encode_terms(shard["answer"], vocabulary)
    answers = [
        np.unique(answer if len(answer) else terms[-answer_words:])
        for terms, answer in zip(texts, provided_answers)
    ]
    passages = Passages.of(texts)
    return BenchmarkShard(
        shard["item_id"].to_pylist(),
        list(map(len, texts)),
        answers,
        passages.terms(),
        passages.text,
    )


def _coded(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            terms = [
                term_ids.tobytes()
                for term_ids in encode_terms(batch["text"], vocabulary_bc.value)
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "terms": terms})

    texts = docs.select(
        F.col("doc_id").cast("bigint"), _sanitize_utf8("text").alias("text")
    )
    return texts.mapInArrow(encode_batches, "doc_id bigint, terms binary")


def _fit_shard(
    docs: DataFrame, shard: DataFrame, settings: LeakSettings
) -> tuple[DataFrame, BenchmarkShard, LatentSpace] | None:
    """Return the encoded corpus, items and fitted latent space, or None if the item texts have no words."""
    shard_table = shard.toArrow().sort_by("item_id")
    text_hashes, answer_hashes = (
        np.unique(hash_normalized_words(shard_table[name])[0])
        for name in ("text", "answer")
    )
    if not len(text_hashes):
        return None
    vocabulary = np.union1d(text_hashes, answer_hashes)
    items = _items(shard_table, vocabulary, settings.answer_words)
    encoded_docs = materialize(_coded(docs, vocabulary))
    space = LatentSpace.fit(
        encoded_docs,
        items.passages,
        len(vocabulary) + 1,
        settings.rank,
        settings.benchmark_weight,
        settings.seed,
    )
    return encoded_docs, items, space


def _rebatch_candidates(
    candidates: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Rebatch candidate columns into blocks of roughly `_CANDIDATE_BLOCK_SIZE` rows."""
    buffer, size = [], 0
    for columns in chain(candidates, [None]):
        if columns:
            buffer.append(columns)
            size += len(columns[0])
        if size >= (_CANDIDATE_BLOCK_SIZE if columns else 1):
            merged = map(np.concatenate, zip(*buffer))
            yield from zip(
                *(
                    np.array_split(column, max(size // _CANDIDATE_BLOCK_SIZE, 1))
                    for column in merged
                )
            )
            buffer, size = [], 0


def _find_shard_leaks(
    docs: DataFrame, shard: DataFrame, settings: LeakSettings
) -> DataFrame:
    spark = docs.sparkSession
    if not (fitted := _fit_shard(docs, shard, settings)):
        return spark.createDataFrame(_LEAKS_SCHEMA.empty_table())
    encoded_docs, *model = fitted
    model_bc = spark.sparkContext.broadcast(list(map(tuple, model)))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = BenchmarkShard(*model_bc.value[0])
        space = LatentSpace(*model_bc.value[1])
        checker = LeakChecker(items, space, settings)
        ngram_index = NgramIndex(
            items.passages * checker.is_telling()[:, None], settings.run_words
        )
        for batch in split_batches_by_bytes(batches, "terms"):
            texts = decode_term_ids(batch, items.passages.dtype)
            doc_ids = batch["doc_id"].to_pylist()
            passages, best_matches = Passages.of(texts), {}
            latent_candidates = space.search(
                passages,
                items.passages,
                np.flatnonzero(~checker.is_short),
                settings.min_cosine,
            )
            exact_candidates = (
                (
                    corpus_idx,
                    benchmark_idx,
                    space.cosines(
                        passages.terms(corpus_idx), items.passages[benchmark_idx]
                    ),
                )
                for corpus_idx, benchmark_idx in _rebatch_candidates(
                    ngram_index.search(passages)
                )
            )
            for candidates in chain(
                _rebatch_candidates(latent_candidates), exact_candidates
            ):
                for text, item_id, metrics in checker.confirm(
                    texts, passages, *candidates
                ):
                    best_matches[doc_ids[text], item_id] = max(
                        best_matches.get((doc_ids[text], item_id), ()), metrics
                    )
            if best_matches:
                yield pa.record_batch(
                    list(zip(*(key + best_matches[key] for key in best_matches))),
                    schema=_LEAKS_SCHEMA,
                )

    return encoded_docs.mapInArrow(search_batches, from_arrow_schema(_LEAKS_SCHEMA))


def _find_shard_undetectable_items(
    docs: DataFrame, shard: DataFrame, settings: LeakSettings
) -> DataFrame:
    if not (fitted := _fit_shard(docs, shard, settings)):
        return shard.select("item_id")
    _, items, space = fitted
    detectable_idx = items.owners[LeakChecker(items, space, settings).is_telling()]
    return docs.sparkSession.createDataFrame(
        pa.table({"item_id": np.delete(items.ids, detectable_idx)})
    )


def _map_shards(
    shard_fn: Callable[..., DataFrame],
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings,
) -> DataFrame:
    docs = deduplicate_by_id(docs)
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = deduplicate_by_id(benchmark, "item_id").select(
        F.col("item_id").cast("bigint"),
        _sanitize_utf8("text").alias("text"),
        _sanitize_utf8(answer).alias("answer"),
    )
    total_bytes = items.select(
        F.sum(F.octet_length("text") + F.octet_length("answer"))
    ).first()[0]
    num_shards = max(math.ceil((total_bytes or 0) / settings.shard_bytes), 1)
    shards = (
        items.where(F.pmod(F.xxhash64("item_id"), num_shards) == shard_id)
        for shard_id in range(num_shards)
    )
    return union_all(
        *(
            materialize_with_cleanup(
                docs.sparkSession, partial(shard_fn, docs, shard, settings)
            )
            for shard in shards
        )
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and benchmark item it contains, whether copied, reworded or excerpted.

    `benchmark` has `item_id`, `text` and optionally `answer`. Matching ignores case and punctuation.
    Each row has `doc_id`, `item_id` and the metrics of the pair's best passage: the common subsequence
    `overlap`, the `answer_share`, the latent `cosine` similarity, the `start` word offset, and the
    `kind` of leak. Ties go to the last passage, and each duplicate of a contaminated text gets its
    own rows. A short item matches only in full and with its answer; see `find_undetectable_items`.

    Null and empty texts on either side never match, and long texts are not truncated. Rows with a
    null id are dropped, duplicate ids count once, and other columns are ignored. The result is empty
    if either input is empty.
    """
    return _map_shards(_find_shard_leaks, docs, benchmark, settings)


def find_undetectable_items(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the `item_id` of each item that `find_leaks` skips for this corpus.

    These items have no words, or their words are so few and common that they would match by chance.
    """
    return _map_shards(_find_shard_undetectable_items, docs, benchmark, settings)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the documents not flagged by `find_leaks`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return anti_join_docs(docs, find_leaks(docs, benchmark, settings))
