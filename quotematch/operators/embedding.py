"""Text encoders that embed names as vectors. The catalog and its requests must use the same encoder."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from quotematch.functions.text import null_to_empty, words
from quotematch.functions.vectors import as_lists, as_matrix, as_packed
from quotematch.operators.skew import salted_join, sort_into_even_partitions
from quotematch.operators.vector_sums import sum_vectors
from quotematch.operators.word_sums import pack_terms
from quotematch.schemas import EMBEDDING_DIMENSION
from quotematch.session import TuningConfig


class Encoder(Protocol):
    """Text encoder interface. Embeddings are comparable only between encoders with the same `name`."""

    name: str
    dimension: int

    def embed_text(self, df: DataFrame, column: str, packed: bool = False) -> DataFrame:
        """Add the `embedding` of a text column, or null if the text cannot be embedded.

        The result is a float array, or a packed vector if `packed` is set and the encoder supports it.
        """


class _Vocabulary(NamedTuple):
    words: Broadcast
    vectors: Broadcast


def _normalize_text(column: str) -> Column:
    return null_to_empty(F.array_join(words(column), " "))


def _count_known_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count in-vocabulary words per text in CSR layout: sorted distinct word ids, counts and text offsets."""
    tokens = pc.split_pattern(texts, " ")
    word_ids = pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
    pair_keys = tokens.value_parent_indices().to_numpy() * len(vocabulary) + word_ids
    pair_keys, term_counts = np.unique(pair_keys[word_ids >= 0], return_counts=True)
    text_ids, word_ids = divmod(pair_keys, max(len(vocabulary), 1))
    return word_ids, term_counts, np.searchsorted(text_ids, np.arange(len(tokens) + 1))


class WordVectorEncoder:
    """Encodes a text as the sum of its in-vocabulary word vectors, from a `(word, embedding)` table.

    The vocabulary is broadcast if it fits within the broadcast limit, and joined otherwise.
    """

    def __init__(
        self,
        word_vectors: DataFrame,
        dimension: int = EMBEDDING_DIMENSION,
        name: str = "word-vectors",
    ):
        self._word_vectors = word_vectors.select("word", "embedding")
        self.dimension = dimension
        self.name = name

    def embed_text(self, df: DataFrame, column: str, packed: bool = False) -> DataFrame:
        return self.embed_and_count(df, column, packed).drop("known_words")

    def embed_and_count(
        self, df: DataFrame, column: str, packed: bool = False
    ) -> DataFrame:
        """Add `embedding` and `known_words`, the number of in-vocabulary words including repeats."""
        df = df.withColumn("_words", _normalize_text(column))
        encoded = (
            self._by_broadcast(df, packed) if self._vocabulary else self._by_join(df)
        )
        return encoded.drop("_words")

    @property
    def broadcast_vectors(self) -> Broadcast | None:
        """The broadcast word vector matrix, or None if it exceeds the broadcast limit."""
        return self._vocabulary and self._vocabulary.vectors

    def embed_as_terms(self, df: DataFrame, column: str) -> DataFrame:
        """Add `terms`, a sparse encoding of the text that indexes the rows of `broadcast_vectors`."""
        broadcast_words = self._vocabulary.words

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            dict_array = pc.dictionary_encode(texts)
            return pack_terms(
                *_count_known_words(dict_array.dictionary, broadcast_words.value)
            ).take(dict_array.indices)

        return df.withColumn("terms", encode(_normalize_text(column)))

    @cached_property
    def _vocabulary(self) -> _Vocabulary | None:
        spark = self._word_vectors.sparkSession
        size_bytes = self._word_vectors.agg(
            F.sum(F.octet_length("word") + 4 * self.dimension)
        ).first()[0]
        if (size_bytes or 0) > TuningConfig.BROADCAST_BYTES.of(spark):
            return None
        table = self._word_vectors.toArrow()
        matrix = as_matrix(table["embedding"], self.dimension)
        return _Vocabulary(
            *map(spark.sparkContext.broadcast, (table["word"].combine_chunks(), matrix))
        )

    def _by_broadcast(self, df: DataFrame, packed: bool) -> DataFrame:
        vocabulary = self._vocabulary
        to_arrow, vector_type = (
            (as_packed, "binary") if packed else (as_lists, "array<float>")
        )

        @F.arrow_udf(f"known_words int, embedding {vector_type}")
        def encode(texts: pa.Array) -> pa.Array:
            dict_array = pc.dictionary_encode(texts)
            matrix = vocabulary.vectors.value
            word_ids, term_counts, offsets = _count_known_words(
                dict_array.dictionary, vocabulary.words.value
            )
            text_ids = dict_array.indices.to_numpy()
            known_counts = np.diff(
                np.append(0, np.cumsum(term_counts))[offsets]
            ).astype(np.int32)[text_ids]
            # Write vectors directly into the output array to avoid a second copy of the batch in memory.
            sums = np.empty(
                (np.count_nonzero(known_counts), matrix.shape[1]), np.float32
            )
            first_rows = {}
            for row, text_id in enumerate(text_ids[known_counts > 0].tolist()):
                span = slice(offsets[text_id], offsets[text_id + 1])
                first_row = first_rows.setdefault(text_id, row)
                sums[row] = (
                    sums[first_row]
                    if first_row < row
                    else term_counts[span] @ matrix[word_ids[span]]
                )
            fields = {
                "known_words": known_counts,
                "embedding": to_arrow(sums, known_counts > 0),
            }
            return pa.record_batch(fields).to_struct_array()

        return df.withColumn("_encoded", encode("_words")).select(
            *df.columns, "_encoded.*"
        )

    def _by_join(self, df: DataFrame) -> DataFrame:
        term_counts = (
            df.select("_words")
            .distinct()
            .select(
                F.sha2("_words", 256).alias("_text"), F.explode(F.split("_words", " "))
            )
            .groupBy("_text", F.col("col").alias("word"))
            .agg(F.count("*").alias("weight"))
        )
        term_vectors = salted_join(term_counts, self._word_vectors, ["word"])
        sums = sum_vectors(term_vectors, "_text", self.dimension).withColumnRenamed(
            "weight", "_known"
        )
        encoded = salted_join(
            df.withColumn("_text", F.sha2("_words", 256)), sums, ["_text"], "left"
        )
        known_words = F.coalesce("_known", F.lit(0)).cast("int").alias("known_words")
        return encoded.select(*df.columns, known_words, "embedding")


def summed_vectors(encoder: Encoder) -> Broadcast | None:
    """Return the broadcast word vectors the encoder sums, if any. Excludes subclasses, which may embed differently."""
    return encoder.broadcast_vectors if type(encoder) is WordVectorEncoder else None


def embed_probes(encoder: Encoder, df: DataFrame, column: str) -> DataFrame:
    """Add `terms` for a text column if the encoder has `summed_vectors`, otherwise add `embedding`."""
    if summed_vectors(encoder):
        return encoder.embed_as_terms(df, column)
    return encoder.embed_text(df, column, packed=True)


class SentenceModel(Protocol):
    def encode(self, texts: list[str]) -> np.ndarray:
        """Return a float matrix with one row per text."""


class SentenceModelEncoder:
    """Encodes text with a pretrained model, which `load_model` loads once per Python worker.

    Inference costs far more than a shuffle, so identical texts are co-located and deduplicated
    within each batch. An all-zero vector from the model becomes a null embedding.
    """

    def __init__(
        self,
        load_model: Callable[[], SentenceModel],
        dimension: int = EMBEDDING_DIMENSION,
        batch_size: int = 2048,
        name: str = "sentence-model",
    ):
        self._load_model = load_model
        self._batch_size = batch_size
        self.dimension = dimension
        self.name = name

    def embed_text(self, df: DataFrame, column: str, packed: bool = False) -> DataFrame:
        sorted_df = sort_into_even_partitions(df, column, F.xxhash64(*df.columns))
        encoded = sorted_df.withColumn(
            "embedding", self._predict(null_to_empty(column))
        )
        is_zero = (F.array_min("embedding") == 0) & (F.array_max("embedding") == 0)
        valid_embedding = F.when(
            F.col(column).isNotNull() & ~is_zero, F.col("embedding")
        )
        return encoded.withColumn("embedding", valid_embedding)

    @cached_property
    def _predict(self) -> Callable:
        load_model = self._load_model
        dimension = self.dimension

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            model = load_model()

            def predict(texts: np.ndarray) -> np.ndarray:
                unique_texts, inverse_indices = np.unique(texts, return_inverse=True)
                vectors = np.asarray(model.encode(unique_texts.tolist()), np.float32)
                if vectors.shape != (len(unique_texts), dimension):
                    raise ValueError(
                        f"The model's vectors do not have {dimension} elements."
                    )
                return vectors[inverse_indices]

            return predict

        vector_type = ArrayType(FloatType())
        return predict_batch_udf(
            make_predict_fn, return_type=vector_type, batch_size=self._batch_size
        )
