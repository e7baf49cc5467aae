"""Naive Bayes classifiers for line item categories and mail routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.mail import build_clean_body
from quotematch.functions.text import words
from quotematch.functions.vectors import l2_norm
from quotematch.operators import naive_bayes
from quotematch.operators.bids import MODEL_ROUTE, STRUCTURED, default_route_name
from quotematch.operators.embedding import Encoder
from quotematch.operators.frames import filter_without_pushdown
from quotematch.operators.mail import filter_readable, with_message_id
from quotematch.operators.naive_bayes import FULL_MODEL
from quotematch.operators.skew import salted_join, repartition_across_cores
from quotematch.sources.mime import decode_mail

ROUTE_FOLDS = 5


def _get_labelled_products(products: DataFrame) -> DataFrame:
    labelled = products.where(F.col("category") != "")
    return labelled.selectExpr("id AS product_id", "name", "lower(category) AS label")


def _tokenize_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"tokens": F.array_distinct(words("name")), "fold": F.lit(FULL_MODEL)}
    )


def fit_categories(products: DataFrame) -> DataFrame:
    """Fit a model that predicts a product's lowercased category from the tokens in its name."""
    return naive_bayes.fit(_tokenize_names(_get_labelled_products(products)))


def infer_categories(items: DataFrame, model: DataFrame, encoder: Encoder) -> DataFrame:
    """Predict each item's `category` and `confidence`; both are null if its name cannot be embedded."""
    names = repartition_across_cores(items.select("name").distinct().dropna())
    predictions = naive_bayes.predict(_tokenize_names(names), "name", model)
    encoded = encoder.embed_text(
        repartition_across_cores(predictions, "name"), "name", packed=True
    )
    valid_predictions = filter_without_pushdown(
        encoded, l2_norm("embedding", encoder.dimension) > 0
    )
    item_names = items.select("item_id", "name").distinct()
    return salted_join(item_names, valid_predictions, ["name"], "left").selectExpr(
        "item_id", "label AS category", "confidence"
    )


def compute_category_agreement(
    categories: DataFrame, items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row measuring how often an item's category matches that of its accepted products.

    Items with exactly the same name as a labelled product are excluded to avoid training data leakage.
    """
    labelled = _get_labelled_products(products)
    training_names = labelled.selectExpr("name", "true AS seen").distinct()
    item_names = items.select("item_id", "name").distinct()
    unseen_items = salted_join(item_names, training_names, ["name"], "left").where(
        "seen IS NULL"
    )
    review_counts = (
        reviews.where("accepted")
        .groupBy("item_id", "product_id")
        .count()
        .join(labelled.drop("name"), "product_id")
        .groupBy("item_id", "label")
        .agg(F.sum("count").alias("count"))
        .join(unseen_items, "item_id", "left_semi")
        .join(categories.where(F.col("category").isNotNull()), "item_id")
    )
    return review_counts.selectExpr(
        "coalesce(sum(count), 0) AS reviews",
        "coalesce(sum(if(category = label, count, 0)), 0) AS agreeing",
    ).withColumn("agreement", F.try_divide("agreeing", "reviews"))


def _prefixed_tokens(text: Column, prefix: str) -> Column:
    """Return distinct tokens with a source field prefix, dropping those with digits as they rarely recur."""
    tokens = F.filter(F.array_distinct(words(text)), lambda word: ~word.rlike(r"\p{N}"))
    return F.transform(tokens, lambda word: F.concat(F.lit(prefix), word))


def tokenize_mail(mail: DataFrame) -> DataFrame:
    """Return `tokens` for each readable mail, with its source type's default route as the `label`."""
    tokens = F.concat(
        _prefixed_tokens(F.col("subject"), "subject:"),
        _prefixed_tokens(F.col("email_from"), "from:"),
        _prefixed_tokens(F.array_join("parts.filename", " "), "file:"),
        _prefixed_tokens(build_clean_body(F.col("parts")), ""),
    )
    label = F.when(F.col("source_type").isNotNull(), default_route_name("source_type"))
    decoded = decode_mail(
        with_message_id(mail.select("mail_id", "source_type", "content"))
    )
    return filter_readable(decoded).select(
        "mail_id", "message_id", label.alias("label"), tokens.alias("tokens")
    )


def _fold_id() -> Column:
    return F.pmod(F.xxhash64("message_id"), F.lit(ROUTE_FOLDS)).cast("int")


def fit_routes(tokens: DataFrame) -> DataFrame:
    """Fit a route model on `tokenize_mail` output. Redeliveries are deduplicated and share a fold."""
    messages = tokens.where(F.col("label").isNotNull()).drop("mail_id").distinct()
    return naive_bayes.fit(
        messages.withColumn("fold", _fold_id()), ROUTE_FOLDS, equal_priors=True
    )


def predict_routes(
    tokens: DataFrame, model: DataFrame, held_out: bool = False
) -> DataFrame:
    """Predict the route, and the probability that the structured parser applies, for `tokenize_mail` output.

    Set `held_out` when scoring the training data to get out-of-fold predictions: each mail is then
    scored by the fold model that was not trained on any mail with its message id.
    """
    with_fold = tokens.withColumn("fold", _fold_id() if held_out else F.lit(FULL_MODEL))
    predictions = naive_bayes.predict(with_fold, "mail_id", model)
    confidence = F.col("confidence")
    p_structured = F.when(F.col("label") == STRUCTURED, confidence).otherwise(
        1 - confidence
    )
    p_structured = F.coalesce(p_structured, F.lit(0.5))
    return (
        tokens.selectExpr("mail_id", "label AS labelled_route")
        .join(predictions, "mail_id", "left")
        .select(
            "mail_id",
            "labelled_route",
            F.when(p_structured >= 0.5, STRUCTURED)
            .otherwise(MODEL_ROUTE)
            .alias("predicted_route"),
            p_structured.alias("p_structured"),
        )
    )
