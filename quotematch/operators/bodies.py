"""Extract key-value fields and location mentions from cleaned message bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import (
    LETTER_OR_NUMBER,
    UNICODE_SPACE,
    escape_regex,
    strip,
    words,
)
from quotematch.operators.frames import filter_without_pushdown
from quotematch.operators.skew import broadcast_or_salted_join
from quotematch.session import materialize

_FIELD_LINE = rf"\A[A-Za-z][A-Za-z{UNICODE_SPACE}]*+:"


def extract_request_fields(bodies: DataFrame) -> DataFrame:
    """Return one row per `Key : value` line in each `cleaned_body`."""
    line = F.col("line")
    lines = bodies.select(
        "message_id",
        F.posexplode(F.split("cleaned_body", r"\n")).alias("index", "line"),
    )
    return lines.where(line.rlike(_FIELD_LINE)).select(
        "message_id",
        (F.col("index") + 1).alias("line_no"),
        strip(F.substring_index(line, ":", 1), UNICODE_SPACE).alias("field_name"),
        strip(F.substr(line, F.instr(line, ":") + 1), UNICODE_SPACE).alias(
            "field_value"
        ),
    )


def count_mentions(bodies: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count case-insensitive, whole-word phrase matches, returning `(message_id, phrase, mentions)`.

    Each phrase is indexed by the word it shares with the fewest other phrases, which serves as the
    join key. A body is searched only for phrases whose key it contains, so this scales to any
    number of phrases. `bodies` is read twice.
    """
    phrase_words = (
        phrases.where(F.col("phrase") != "")
        .select("phrase")
        .distinct()
        .withColumn("word", F.explode_outer(F.array_distinct(words("phrase"))))
        .fillna("", ["word"])
    )
    phrase_index = (
        broadcast_or_salted_join(
            phrase_words, phrase_words.groupBy("word").count(), ["word"]
        )
        .groupBy("phrase")
        .agg(F.min(F.struct("count", -F.length("word"), "word"))["word"].alias("word"))
    )
    body_words = F.explode(F.array_union(words("cleaned_body"), F.array(F.lit(""))))
    candidates = (
        broadcast_or_salted_join(
            bodies.select("message_id", body_words.alias("word")),
            phrase_index,
            ["word"],
        )
        .groupBy("message_id")
        .agg(F.collect_list("phrase").alias("phrases"))
    )
    # The lookahead means only the character before a mention is consumed, so overlapping mentions all count.
    mention_pattern = F.concat(
        F.lit(f"[^{LETTER_OR_NUMBER}](?="),
        escape_regex(F.lower("phrase")),
        F.lit(f"(?![{LETTER_OR_NUMBER}]))"),
    )
    mention_counts = (
        bodies.select(
            "message_id", F.concat(F.lit(" "), F.lower("cleaned_body")).alias("text")
        )
        .join(candidates, "message_id")
        .select("message_id", "text", F.explode("phrases").alias("phrase"))
        .select(
            "message_id",
            "phrase",
            F.regexp_count("text", mention_pattern).alias("mentions"),
        )
    )
    return filter_without_pushdown(mention_counts, F.col("mentions") > 0)


def detect_delivery_regions(bodies: DataFrame, products: DataFrame) -> DataFrame:
    """Count the mentions of each catalog `origin` in each `cleaned_body`."""
    mentions = count_mentions(
        materialize(bodies), products.selectExpr("origin AS phrase")
    )
    return mentions.withColumnRenamed("phrase", "origin")
