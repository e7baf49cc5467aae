"""Find and redact regex match spans using native Spark expressions.

Spark has no function that returns the offsets of all matches. They are computed as a running sum
of match and gap lengths, which stays linear in the text length regardless of the number of matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotematch.functions.values import let
from quotematch.llm.corpus import join_by_id, deduplicate_by_id, unique_column_name

# Number of context characters kept on each side of a match.
CONTEXT_LENGTH = 32


def _extract_matches(rule: str, pattern: str) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                F.lit(rule).alias("rule"),
                i.alias("number"),
                value.alias("value"),
                F.length(gaps[i]).alias("gap"),
                F.octet_length(gaps[i]).alias("gap_bytes"),
                F.right(gaps[i], F.lit(CONTEXT_LENGTH)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_LENGTH)).alias("after"),
            ),
        )

    def build_if_matched(values: Column) -> Column:
        gaps = F.split("text", pattern)
        return F.when(
            F.size(values) > 0,
            let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps)),
        )

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), build_if_matched)


def find_spans(
    docs: DataFrame, patterns: Mapping[str, str], rules: str | None = None
) -> DataFrame:
    """Return the leftmost non-overlapping matches of each pattern. Patterns must not match the empty string.

    Each row has `doc_id`, the pattern name as `rule`, the matched `value`, its `before` and `after`
    context, its `start` and exclusive `end` offsets in code points, and `start_byte` and `end_byte`.
    If `rules` names an array column, each document is searched only for the patterns listed there.
    """
    match_arrays = [
        F.when(
            F.array_contains(rules, rule) if rules else F.lit(True),
            _extract_matches(rule, pattern),
        )
        for rule, pattern in patterns.items()
    ]
    cumulative_window = Window.partitionBy("doc_id", "rule").orderBy("number")
    char_length = F.length("value")
    byte_length = F.octet_length("value")
    return (
        docs.select(
            "doc_id", F.inline(F.flatten(F.array_compact(F.array(*match_arrays))))
        )
        .withColumns(
            {
                "end": F.sum(F.col("gap") + char_length).over(cumulative_window),
                "end_byte": F.sum(F.col("gap_bytes") + byte_length).over(
                    cumulative_window
                ),
            }
        )
        .withColumns(
            {
                "start": F.col("end") - char_length,
                "start_byte": F.col("end_byte") - byte_length,
            }
        )
        .drop("number", "gap", "gap_bytes")
    )


def format_span_list(
    sort_keys: Sequence[Column | str], condition: Column | None = None
) -> Column:
    """Aggregate the spans matching `condition` into a comma-separated `kind:start:end` list ordered by `sort_keys`."""
    key_cols = [
        (F.col(key) if isinstance(key, str) else key).alias(f"k{n}")
        for n, key in enumerate(sort_keys)
    ]
    span = F.struct(*key_cols, F.concat_ws(":", "kind", "start", "end").alias("label"))
    span_list = F.collect_list(span if condition is None else F.when(condition, span))
    return F.array_join(F.sort_array(span_list)["label"], ",")


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in `text` with a `[KIND]` placeholder, preserving all other columns.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the
    longest. Texts without spans, including null texts, are unchanged. Rows with a null id are
    dropped and documents are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    span_window = Window.partitionBy("doc_id").orderBy(
        "start_byte", F.desc("end_byte"), "kind"
    )
    prev_max_end = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    kept_segment = F.struct(
        "reached", (F.col("start_byte") - F.col("reached")).alias("length"), "kind"
    )
    redactions = F.struct(
        F.sort_array(
            F.collect_list(F.when(kept_segment["length"] >= 0, kept_segment))
        ).alias("kept"),
        F.max("end_byte").alias("rest"),
    )
    temp_col = unique_column_name(docs, "cuts")
    redactions_by_doc = (
        spans.withColumn("reached", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy("doc_id")
        .agg(redactions.alias(temp_col))
    )

    def apply_redactions(text_bytes: Column) -> Column:
        def render_segment(segment: Column) -> Column:
            text = F.substr(
                text_bytes,
                (segment["reached"] + 1).cast("int"),
                segment["length"].cast("int"),
            )
            return F.concat(
                text.cast("string"), F.lit("["), F.upper(segment["kind"]), F.lit("]")
            )

        trailing_text = F.substr(
            text_bytes, (F.col(temp_col)["rest"] + 1).cast("int")
        ).cast("string")
        return F.concat_ws(
            "", F.transform(F.col(temp_col)["kept"], render_segment), trailing_text
        )

    redacted_text = F.when(F.isnull(temp_col), F.col("text")).otherwise(
        let(F.col("text").cast("binary"), apply_redactions)
    )
    return (
        join_by_id(docs, redactions_by_doc, "left")
        .withColumn("text", redacted_text)
        .drop(temp_col)
    )
