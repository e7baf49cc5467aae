"""Fuzzy trigram matching of part numbers, tolerant of case, punctuation, word order and typos."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotematch.functions.text import words
from quotematch.functions.values import let

# Captures overlapping three-character windows, except those that span two words.
_TRIGRAM_PATTERN = "(?=(.(?!  )..))."


def pad_words(text: Column | str) -> Column:
    """Join the words with two spaces before each and one after the last. Nulls are preserved."""
    return F.concat(F.lit("  "), F.array_join(words(text), "  "), F.lit(" "))


def extract_padded_trigrams(padded_text: Column | str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(padded_text, F.lit(_TRIGRAM_PATTERN), 1)
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the text's padded words."""
    return extract_padded_trigrams(pad_words(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the intersection over union of two sets, or 0 if both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return intersection_size / F.greatest(
        F.array_size(left) + F.array_size(right) - intersection_size, F.lit(1)
    )


def trigram_similarity(requested: Column, offered: Column) -> Column:
    """Score the similarity of a requested and an offered part number, from 0 to 1.

    Returns 0 if the requested part number is null. If only the offered part number is null, the
    two cannot be compared and the result is null.
    """
    trigram_sets = F.array(trigrams(requested), trigrams(offered))
    return F.when(requested.isNull(), 0.0).otherwise(
        let(trigram_sets, lambda pair: jaccard_similarity(pair[0], pair[1]))
    )
