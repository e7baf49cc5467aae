"""A named entity recognition (NER) tagger trained on annotated texts.

Texts are tokenized, and a logistic regression assigns each token a BIO tag: the beginning of an
entity, inside one, or outside. Its hashed features are the words and word shapes around the token,
so it can recognize unseen people and places from their context.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotematch.operators.frames import filter_without_pushdown
from quotematch.session import materialize

# BIO class encoding: 0 is outside any entity; 2n - 1 begins and 2n continues the n-th label.
LABELS = ("person", "organization", "place", "date")

# Matches a word, a number, a newline or any other symbol, including its leading whitespace.
_TOKEN = r"\G[^\S\n]*+(?:\p{L}[\p{L}\p{M}]*+|\p{N}++|\n|\S)"

# The model has this many weights per class, regardless of the training set size.
_NUM_FEATURES = 1 << 14


def _token_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("place")


def _token_shape(token: Column) -> Column:
    """Return the word shape: `Xx`, `X` or `x` for words, the length (up to 5) for numbers, else the token."""
    return (
        F.when(token.rlike(r"\A\p{Lu}.*\p{Ll}"), "Xx")
        .when(token.rlike(r"\A\p{Lu}"), "X")
        .when(token.rlike(r"\A\p{L}"), "x")
        .when(
            token.rlike(r"\A\p{N}"), F.least(F.length(token), F.lit(5)).cast("string")
        )
        .otherwise(token)
    )


def _tokenize(texts: DataFrame) -> DataFrame:
    """Explode `(id, text)` into tokens with their span, features (`cues`) and untrimmed text (`piece`)."""

    def context_feature(column: str, *offsets: int) -> Column:
        values = (
            F.lead(column, offset, "").over(_token_window()) for offset in offsets
        )
        return F.concat_ws(" ", F.lit(f"{column}{offsets}"), *values)

    features = F.array(
        *(context_feature("word", offset) for offset in range(-3, 4)),
        *(
            F.concat("shape", context_feature("word", offset))
            for offset in (-2, -1, 1, 2)
        ),
        *(context_feature("word", offset, offset + 1) for offset in (-2, 1)),
        *(
            context_feature("shape", offset - 1, offset, offset + 1)
            for offset in (-1, 0, 1)
        ),
        context_feature("shape", 0),
    )
    token = F.regexp_replace("piece", r"\A[^\S\n]++", "")
    end = F.sum(F.length("piece")).over(_token_window()) + 1
    return (
        texts.select("id", F.posexplode(F.regexp_extract_all("text", F.lit(_TOKEN), 0)))
        .toDF("id", "place", "piece")
        .withColumns(
            {
                "word": F.lower(token),
                "shape": _token_shape(token),
                "length": F.length(token),
            }
        )
        .withColumns({"start": end - F.col("length"), "cues": features})
        .drop("word", "shape")
    )


def train_tagger(annotated: DataFrame) -> PipelineModel | None:
    """Train a tagger on `(id, text, marks)`. Return None if no annotated text contains an entity.

    `marks` holds `(start_pos, length, label)` annotations, in 1-based code points. Texts with null
    `marks` and tokens annotated with an unknown label are skipped. If annotations conflict, the
    highest class is used.
    """
    annotated = annotated.where("marks IS NOT NULL")
    label_index = F.nullif(
        F.array_position(F.lit(list(LABELS)), F.col("label")), F.lit(0)
    )
    span_positions = F.sequence("start_pos", F.col("start_pos") + F.col("length") - 1)
    tags = (
        annotated.select("id", F.inline("marks"))
        .where("length > 0")
        .withColumn("start", F.explode(span_positions))
        .groupBy("id", "start")
        .agg(
            F.max(
                2 * label_index - (F.col("start") == F.col("start_pos")).cast("int")
            ).alias("label")
        )
        .fillna(-1, ["label"])
    )
    labeled = (
        _tokenize(annotated).join(tags, ["id", "start"], "left").fillna(0, ["label"])
    )
    examples = materialize(labeled.where("label >= 0").select("cues", "label"))
    if examples.where("label > 0").isEmpty():
        return None
    hashing_tf = HashingTF(
        inputCol="cues", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    classifier = LogisticRegression(family="multinomial", maxIter=25, regParam=0.002)
    return Pipeline(stages=[hashing_tf, classifier]).fit(examples)


def tag_texts(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return `(id, start_pos, length, label, entity)` for each entity mention found in `(id, text)`."""
    tokens = _tokenize(texts)
    predictions = (
        model.transform(tokens)
        if model
        else tokens.withColumn("prediction", F.lit(0.0))
    )
    tag = F.col("prediction")
    label_index = F.ceil(F.col("prediction") / 2).cast("int")
    expected_continuation = F.lag(F.array(F.col("place") + 1, label_index)).over(
        _token_window()
    )
    is_mention_start = (tag % 2 == 1) | ~expected_continuation.eqNullSafe(
        F.array("place", label_index)
    )
    length = (F.max(F.col("start") + F.col("length")) - F.min("start")).cast("int")
    token_texts = F.sort_array(F.collect_list(F.struct("place", "piece")))["piece"]
    return (
        filter_without_pushdown(predictions, tag > 0)
        .withColumn("begins", is_mention_start)
        .withColumn("mention", F.count_if("begins").over(_token_window()))
        .groupBy("id", "mention")
        .agg(
            F.min("start").cast("int").alias("start_pos"),
            length.alias("length"),
            F.element_at(F.lit(list(LABELS)), F.min(label_index)).alias("label"),
            F.right(F.array_join(token_texts, ""), length).alias("entity"),
        )
        .drop("mention")
    )
