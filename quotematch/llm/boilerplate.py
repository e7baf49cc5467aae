"""Boilerplate line removal based on per-host document frequency.

Menus, footers and notices repeat across many pages of a host, whereas a line that is common across
the web may still be real content on a given host. Frequency is therefore computed per host, as the
fraction of its pages that contain the line. All logic uses native Spark expressions, and the
counts shuffle line hashes rather than line text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.markup import html_to_text
from quotematch.functions.values import let
from quotematch.llm.corpus import deduplicate_by_id, unique_column_name
from quotematch.operators.skew import broadcast_if_small, broadcast_or_salted_join
from quotematch.session import materialize_with_cleanup, materialize

_BLANK_CHARS = " \t\r\v\f"

# HTML elements whose opening and closing tags are treated as line breaks.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|"
    "main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info, port or leading `www.`; null if absent."""
    host_pattern = r"\A\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(?:www\.)?(\[[^\]]*+\]|[^/?#:\s]++)"
    return F.nullif(F.regexp_extract(F.lower(url), host_pattern, 1), F.lit(""))


def _trim_line(line: Column) -> Column:
    """Trim a line only if needed, since `btrim` scans the whole line and most have no padding."""
    is_padded = F.greatest(
        *(line.startswith(char) | line.endswith(char) for char in _BLANK_CHARS)
    )
    return F.when(is_padded, F.btrim(line, F.lit(_BLANK_CHARS))).otherwise(line)


def extract_page_text(html: Column | str) -> Column:
    """Extract the visible text of a page, with one line per non-empty block element."""
    html_with_newlines = F.regexp_replace(
        html, rf"<(?=/?(?i:{_BLOCK_ELEMENTS})[\s/>])", "\n<"
    )
    lines = F.transform(F.split(html_to_text(html_with_newlines), "\n"), _trim_line)
    return F.array_join(F.array_remove(lines, ""), "\n")


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, copies_once: bool
) -> DataFrame:
    """Return each `page` that has boilerplate, with the zero-based line indices in `lines`."""
    dedup_key = F.xxhash64("text") if copies_once else F.col("page")
    pages = pages.withColumns(
        {"site": F.xxhash64(F.isnull("host"), "host"), "counted_as": dedup_key}
    )
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines_df = materialize(
        pages.select("page", "site", "counted_as", exploded_lines)
        .withColumn("line", _trim_line(F.col("line")))
        .where(F.col("line") != "")
        .withColumn("line", F.xxhash64("line"))
    )
    repeated_lines_df = materialize(
        lines_df.groupBy("site", "line")
        .agg(F.count_distinct("counted_as").alias("containing"))
        .where(F.col("containing") > 1)
    )
    page_count = F.count_distinct("counted_as") if copies_once else F.count("*")
    page_counts_df = (
        pages.groupBy("site").agg(page_count.alias("count")).where(F.col("count") > 1)
    )
    boilerplate_df = (
        broadcast_or_salted_join(repeated_lines_df, page_counts_df, ["site"])
        .where(F.col("containing") / F.col("count") > max_ratio)
        .select("site", "line")
    )
    return (
        broadcast_or_salted_join(lines_df, boilerplate_df, ["site", "line"])
        .groupBy("page")
        .agg(F.collect_list("number").alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str = "host",
    key: str = "doc_id",
    max_ratio: float = 0.03,
    copies_once: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from `text`, preserving all other columns.

    A line is boilerplate if it appears on at least two pages and on strictly more than `max_ratio`
    of its host's pages, however small the host. Lines are split on LF and trimmed for comparison.
    Blank lines are preserved. A line is counted once per page, but every occurrence is removed,
    so a page may end up empty.

    With `copies_once`, pages with identical text on the same host are counted once, so that a
    mirrored article is not misclassified as boilerplate.

    Pages with a null host are grouped as one site. Null and empty texts count as pages and are
    returned unchanged; long texts are not truncated. Rows with a null `key` are dropped and the
    rest are deduplicated by `key`. Empty input produces an empty result.
    """
    pages = deduplicate_by_id(pages, key)
    projected_df = pages.select(key, host, "text").toDF("page", "host", "text")
    boilerplate_df = materialize_with_cleanup(
        pages.sparkSession,
        lambda: _find_boilerplate_lines(projected_df, max_ratio, copies_once),
    )
    page_col = unique_column_name(pages, "page")
    dropped_col = unique_column_name(pages, "dropped")

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_col
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    cleaned_text = F.when(F.isnull(dropped_col), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_retained_lines)
    )
    return (
        pages.join(
            broadcast_if_small(boilerplate_df.toDF(page_col, dropped_col)),
            F.col(key) == F.col(page_col),
            "left",
        )
        .withColumn("text", cleaned_text)
        .drop(page_col, dropped_col)
    )
