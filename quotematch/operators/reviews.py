"""Use reviews of past matches to tune the hybrid score and its settings and to rate suppliers."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.trigrams import trigram_similarity
from quotematch.functions.vectors import cosine_similarity
from quotematch.operators.embedding import Encoder
from quotematch.operators.frames import filter_without_pushdown
from quotematch.operators.matching import Matcher, join_to_items
from quotematch.operators.scoring import DEFAULT_SETTINGS, SCORE_PLACES, MatchSettings
from quotematch.operators.skew import salted_join, repartition_across_cores
from quotematch.schemas import MATCH_WEIGHTS
from quotematch.session import materialize
from quotematch.sources.tables import create_literal_df

VECTOR_PERCENTS = range(0, 101, 10)
THRESHOLD_PERCENTS = range(40, 91, 10)

_FEATURE_EXPRS = ("1", "vector_similarity", "pn_score")
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100


def get_reviewed_pairs(
    reviews: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per reviewed pair of a known item and product, with accept and reject counts."""
    review_counts = reviews.groupBy("item_id", "product_id").agg(
        F.count_if("accepted").alias("accepts"),
        F.count_if(~F.col("accepted")).alias("refusals"),
    )
    item_attrs = items.select("item_id", "name", "part_number").distinct()
    product_attrs = products.selectExpr(
        "id AS product_id",
        "part_number AS offered_part_number",
        "embedding AS offered_embedding",
    )
    pairs = repartition_across_cores(
        salted_join(review_counts, item_attrs, ["item_id"]), "item_id", "product_id"
    )
    return pairs.join(product_attrs, "product_id")


def with_pn_score(pairs: DataFrame) -> DataFrame:
    score = trigram_similarity(F.col("part_number"), F.col("offered_part_number"))
    return pairs.withColumn("pn_score", score)


def with_vector_similarity(pairs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add `cosine` for the item name and product embeddings, and its rounded value as `vector_similarity`."""
    cosine = cosine_similarity("embedding", "offered_embedding", encoder.dimension)
    encoded = encoder.embed_text(pairs, "name", packed=True).withColumn(
        "cosine", cosine
    )
    return encoded.withColumn("vector_similarity", F.round("cosine", SCORE_PLACES))


def build_scored_examples(pairs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the reviewed pairs that have at least one decision and no null score component."""
    labeled = pairs.where("accepts + refusals > 0")
    scored = with_pn_score(with_vector_similarity(labeled, encoder))
    complete = filter_without_pushdown(
        scored, (F.col("vector_similarity") + F.col("pn_score")).isNotNull()
    )
    return complete.select("accepts", "refusals", "vector_similarity", "pn_score")


def tune_match_settings(examples: DataFrame) -> DataFrame:
    """Compute precision and recall of the hybrid score over a grid of weights and thresholds."""
    # An all-zero row affects no count, but ensures every grid point appears even for empty input.
    zero_rows = [dict.fromkeys(examples.columns, 0)]
    padded = examples.union(
        create_literal_df(examples.sparkSession, zero_rows, examples.schema.toDDL())
    )
    weight = F.col("vector_pct") / 100
    score = weight * F.col("vector_similarity") + (1 - weight) * F.col("pn_score")
    is_match = (F.col("score") >= F.col("threshold_pct") / 100).cast("int")
    confusion_counts = (
        padded.withColumn("vector_pct", F.explode(F.lit(list(VECTOR_PERCENTS))))
        .withColumn("score", F.round(score, SCORE_PLACES))
        .withColumn("threshold_pct", F.explode(F.lit(list(THRESHOLD_PERCENTS))))
        .groupBy("vector_pct", "threshold_pct")
        .agg(
            F.sum(F.col("accepts") * is_match).alias("true_pos"),
            F.sum(F.col("refusals") * is_match).alias("false_pos"),
            F.sum(F.col("accepts") * (1 - is_match)).alias("false_neg"),
        )
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS match_precision",
        "try_divide(true_pos, true_pos + false_neg) AS match_recall",
    )


def _log_loss(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian in one pass over the examples."""
    logit = " + ".join(
        f"{value:.17e} * {x}"
        for value, x in zip(coefficients, _FEATURE_EXPRS, strict=True)
    )
    terms = [
        "(accepts + refusals) * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - accepts * logit",
        *(f"((accepts + refusals) * chance - accepts) * {x}" for x in _FEATURE_EXPRS),
        *(
            f"(accepts + refusals) * chance * (1 - chance) * {x} * {y}"
            for x, y in itertools.product(_FEATURE_EXPRS, repeat=2)
        ),
    ]
    predictions = examples.selectExpr(
        "*", f"{logit} AS logit", "1 / (1 + exp(-logit)) AS chance"
    )
    means = predictions.selectExpr(
        *(f"sum({term}) / sum(accepts + refusals)" for term in terms)
    )
    (loss,), gradient, hessian = np.split(
        np.array(means.first()), [1, 1 + len(_FEATURE_EXPRS)]
    )
    return float(loss), gradient, hessian.reshape(len(_FEATURE_EXPRS), -1)


def _fit_newton(
    examples: DataFrame, initial_coefs: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the fitted coefficients and their log loss, halving any step that increases the objective."""
    ridge = np.diag([0, penalty, penalty])
    coefs = initial_coefs
    step = np.zeros_like(initial_coefs)
    best_objective = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = coefs + step
        loss, gradient, hessian = _log_loss(examples, trial_coefs)
        objective = loss + trial_coefs @ ridge @ trial_coefs
        if objective > best_objective + _TOLERANCE:
            step /= 2
            continue
        coefs, best_objective = trial_coefs, objective
        step = -np.linalg.solve(hessian + 2 * ridge, gradient + 2 * ridge @ coefs)
        if np.abs(step).max() <= _TOLERANCE:
            return coefs + step, loss
    raise ArithmeticError(
        f"The weights have not settled after {_MAX_ITERATIONS} passes."
    )


def learn_match_weights(examples: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression of acceptance on the two score components and return it as one row.

    Minimizes the mean log loss plus an L2 `penalty` on the two weights. With only three
    coefficients, Newton's method converges to full precision in a few passes. Unless both accepts
    and rejects are present, no model is fitted and only the `examples` column is populated.
    """
    examples = materialize(examples)
    num_accepts, num_rejects = (
        n or 0 for n in examples.agg(F.sum("accepts"), F.sum("refusals")).first()
    )
    result = {"examples": num_accepts + num_rejects}
    if num_accepts and num_rejects:
        initial_coefs = np.array([np.log(num_accepts / num_rejects), 0, 0])
        coefficients, result["log_loss"] = _fit_newton(examples, initial_coefs, penalty)
        result |= zip(
            ("intercept", "vector_weight", "pn_weight"), coefficients, strict=True
        )
    return create_literal_df(examples.sparkSession, [result], MATCH_WEIGHTS.ddl)


def compute_supplier_history(
    reviews: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return each supplier's review counts and `history_score`, its Laplace-smoothed acceptance rate."""
    review_counts = (
        reviews.groupBy(F.col("product_id").alias("id"))
        .agg(
            F.count_if("accepted").alias("accepted"),
            F.count("accepted").alias("decided"),
        )
        .join(products.select("id", "supplier_id"), "id")
        .groupBy("supplier_id")
        .agg(F.sum("accepted").alias("accepted"), F.sum("decided").alias("decided"))
    )
    return (
        suppliers.selectExpr("id AS supplier_id")
        .join(review_counts, "supplier_id", "left")
        .fillna(0)
        .withColumn("history_score", (F.col("accepted") + 1) / (F.col("decided") + 2))
    )


def rerank_with_history(
    items: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    reviews: DataFrame,
    encoder: Encoder,
    history_weight: float = 0.1,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each item's top matches after boosting their scores by supplier history.

    The boost only reorders pairs that meet the threshold; it never lifts a pair over it.
    """
    history = materialize(compute_supplier_history(reviews, products, suppliers))
    rated = products.join(history, "supplier_id")
    boosted = rated.withColumn("boost", history_weight * F.col("history_score"))
    matches = Matcher(
        boosted, suppliers, encoder, settings, carried=["history_score"]
    ).by_request(items)
    return join_to_items(items, ["item_id"], matches).select(
        "item_id", "match_rank", "product_id", "history_score", "boosted_score"
    )
