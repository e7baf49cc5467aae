"""Naive Bayes over token sets, with the model stored as a DataFrame.

Training is a count aggregation and scoring is a join, so neither the vocabulary nor the labels need
to fit in memory on one machine. The models for all held-out folds share the same aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.operators.skew import salted_join
from quotematch.session import materialize

# Fold id of the model trained on all examples.
FULL_MODEL = -1

# Added to every text, so its counts are the class sizes and every label gets a score.
_BIAS_TOKEN = ""
# Pseudo-count per token, distributed by class prior, to smooth the weights of rare tokens.
_SMOOTHING = 4.0
# Weights are quantized to this step so that floating-point sums are exact and order-independent.
_QUANTIZATION_STEP = 2.0**-20


def _explode_tokens() -> Column:
    return F.explode(F.array_union("tokens", F.array(F.lit(_BIAS_TOKEN)))).alias(
        "token"
    )


def fit(
    examples: DataFrame, held_out_folds: int = 0, equal_priors: bool = False
) -> DataFrame:
    """Train on `(tokens, label, fold)` examples and return `(fold, token, label, weight)` rows.

    In addition to the full model, each fold below `held_out_folds` gets a model trained on the
    examples of all other folds.
    """
    model_folds = F.explode(F.lit([FULL_MODEL, *range(held_out_folds)]))
    counts = materialize(
        examples.select("fold", "label", _explode_tokens())
        .groupBy("fold", "token", "label")
        .count()
        .withColumn("model", model_folds)
        .where((F.col("model") == FULL_MODEL) | (F.col("model") != F.col("fold")))
        .groupBy(F.col("model").alias("fold"), "token", "label")
        .agg(F.sum("count").alias("count"))
    )
    label_counts = counts.where(F.col("token") == _BIAS_TOKEN)
    label_stats = label_counts.join(
        label_counts.groupBy("fold").agg(F.sum("count").alias("total")), "fold"
    )
    weight = F.log1p(F.col("count") / (_SMOOTHING * F.col("share")))
    if not equal_priors:
        weight = F.when(F.col("token") == _BIAS_TOKEN, F.log("share")).otherwise(weight)
    return counts.join(
        label_stats.selectExpr("fold", "label", "count / total AS share"),
        ["fold", "label"],
    ).select(
        "fold",
        "token",
        "label",
        (F.rint(weight / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).alias("weight"),
    )


def predict(texts: DataFrame, key_col: str, model: DataFrame) -> DataFrame:
    """Predict `(key_col, label, confidence)` for distinct `(key_col, tokens, fold)` texts.

    Each text is scored by its fold's model, and dropped if that fold has no model.
    Tokens are strongly correlated, so scores are divided by the square root of the token count.
    """
    tokens = texts.select(
        key_col, "fold", (F.size("tokens") + 1).alias("length"), _explode_tokens()
    )
    scores = (
        salted_join(tokens, model, ["fold", "token"])
        .groupBy(key_col, "label")
        .agg((F.sum("weight") / F.sqrt(F.max("length"))).alias("score"))
        .groupBy(key_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("score", "label")), asc=False).alias(
                "ranking"
            )
        )
    )
    top_prediction = F.col("ranking")[0]
    softmax_denominator = F.aggregate(
        "ranking",
        F.lit(0.0),
        lambda acc, x: acc + F.exp(x["score"] - top_prediction["score"]),
    )
    return scores.select(
        key_col,
        top_prediction["label"].alias("label"),
        (1 / softmax_denominator).alias("confidence"),
    )
