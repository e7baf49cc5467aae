"""Queries that evaluate matching against past reviews or train models on labeled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.operators import classification, reviews, tagging
from quotematch.operators.scoring import DEFAULT_SETTINGS
from quotematch.queries.dataset import Dataset
from quotematch.schemas import (
    CATEGORY_AGREEMENT,
    CATEGORY_MODEL,
    MATCH_WEIGHTS,
    ROUTE_MODEL,
)
from quotematch.session import materialize


def _get_reviewed_pairs(data: Dataset) -> DataFrame:
    return reviews.get_reviewed_pairs(data.reviews, data.items, data.products)


def cosine_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine similarity of the name embeddings for each reviewed item-product pair."""
    data = Dataset(spark, folder)
    scored = reviews.with_vector_similarity(_get_reviewed_pairs(data), data.encoder)
    return scored.select("item_id", "product_id", "vector_similarity")


def trigram_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trigram similarity of the part numbers for each reviewed item-product pair."""
    scored = reviews.with_pn_score(_get_reviewed_pairs(Dataset(spark, folder)))
    return scored.select("item_id", "product_id", "pn_score")


def hybrid_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reviewed pair's hybrid score with its accept and reject counts, to expose disagreements."""
    data = Dataset(spark, folder)
    scored = reviews.with_pn_score(
        reviews.with_vector_similarity(_get_reviewed_pairs(data), data.encoder)
    )
    score = DEFAULT_SETTINGS.hybrid_score(F.col("cosine"), F.col("pn_score"))
    return scored.select(
        *(
            "item_id",
            "product_id",
            "accepts",
            "refusals",
            "vector_similarity",
            "pn_score",
        ),
        score.alias("hybrid_score"),
    )


def tune_match_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall against the review labels over a grid of weights and thresholds."""
    data = Dataset(spark, folder)
    return reviews.tune_match_settings(
        reviews.build_scored_examples(_get_reviewed_pairs(data), data.encoder)
    )


def learn_match_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the weights of name similarity and part number similarity to the review labels."""
    data = Dataset(spark, folder)
    weights = reviews.learn_match_weights(
        reviews.build_scored_examples(_get_reviewed_pairs(data), data.encoder)
    )
    return data.stored(MATCH_WEIGHTS, weights)


def supplier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each supplier's review outcomes and derive its history score."""
    data = Dataset(spark, folder)
    return reviews.compute_supplier_history(data.reviews, data.products, data.suppliers)


def rerank_with_history(
    spark: SparkSession, folder: str, history_weight: float = 0.1
) -> DataFrame:
    """Return each item's top five products after boosting suppliers with a good review history."""
    data = Dataset(spark, folder)
    return reviews.rerank_with_history(
        data.items,
        data.products,
        data.suppliers,
        data.reviews,
        data.encoder,
        history_weight,
    )


def infer_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every line item with a model trained on catalog product names.

    Also stores the model and its agreement with the categories of the items' accepted products.
    """
    data = Dataset(spark, folder)
    with data.new_store().run("categories") as run:
        model = run.replace(
            CATEGORY_MODEL, classification.fit_categories(data.products)
        )
        categories = materialize(
            classification.infer_categories(data.items, model, data.encoder)
        )
        run.replace(
            CATEGORY_AGREEMENT,
            classification.compute_category_agreement(
                categories, data.items, data.products, data.reviews
            ),
        )
    return categories


def classify_source_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether the structured parser applies to each email, using out-of-fold predictions.

    The stored model can route new mail through `classification.predict_routes`.
    """
    data = Dataset(spark, folder)
    tokens = materialize(classification.tokenize_mail(data.mail))
    model = data.stored(ROUTE_MODEL, classification.fit_routes(tokens))
    return classification.predict_routes(tokens, model, held_out=True)


def tag_buyer_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Tag people, organizations, places and dates in all buyer notes, training on the annotated ones."""
    notes = Dataset(spark, folder).notes.selectExpr(
        "note_id AS id", "note_text AS text", "marks"
    )
    return tagging.tag_texts(notes, tagging.train_tagger(notes)).withColumnRenamed(
        "id", "note_id"
    )
