"""Tests for stripping markup from synthetic, deliberately malformed HTML."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from quotematch.functions.markup import html_to_text
from quotematch.functions.text import clean_body
from quotematch.sources.tables import create_literal_df
from tests.support import assert_same_rows

HTML_FRAGMENTS = (
    *(
        "<",
        ">",
        "<y",
        "</",
        "<!",
        "<?",
        "-",
        "--",
        "<!--",
        "-->",
        "<!-->",
        " ",
        "\n",
        "a",
        "é😀",
        "/",
    ),
    *(
        "<script",
        "<script>",
        "</script>",
        "</SCRIPT >",
        "<Style ",
        "</style>",
        "<s",
        "cript",
        "tyle",
    ),
)


def reference_strip_html(html: str) -> str:
    """Strip markup by sequentially matching each opening delimiter to its closing delimiter."""
    text_parts, pos = [], 0
    while open_match := re.compile("<[a-zA-Z/!?]").search(html, pos):
        text_parts.append(html[pos : open_match.start()])
        pos = html.find(">", open_match.end()) + 1
        close_match = None
        if not pos:
            return "".join(text_parts) + html[open_match.start() :]
        if html.startswith("<!--", open_match.start()):
            close_match = re.compile("-->").search(html, open_match.start() + 4)
        elif tag_match := re.compile(r"<(script|style)[\s/>]", re.I).match(
            html, open_match.start()
        ):
            close_match = re.compile(rf"</{tag_match[1]}\s*>", re.I).search(html, pos)
        pos = close_match.end() if close_match else pos
    return "".join(text_parts) + html[pos:]


def test_html_to_text_matches_reference_on_random_markup(spark):
    rng = random.Random(1)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    df = create_literal_df(
        spark, [{"html": page} for page in [*pages, None]], "html string"
    )
    expected = [*((page, reference_strip_html(page)) for page in pages), (None, None)]
    assert_same_rows(df.select("html", html_to_text(F.col("html"))), expected)


@pytest.mark.parametrize(
    "opening, repeated, left",
    [
        ("", "x<y ", "x<y "),
        ("", "x<!--", "x<!--"),
        ("", "x<!-- >", "x"),
        ("", "x<!---- >", "x"),
        ("", "x<script>", "x"),
        ("", "x<script ", "x<script "),
        ("", "x<STYLE></script>", "x"),
        (
            "<!-- --><script></script><style></style>",
            "x<script><style><!-- ></style ",
            None,
        ),
    ],
)
def test_large_unclosed_markup_is_processed_within_time_limit(
    spark, opening, repeated, left
):
    repeats = 2**20 // len(repeated)
    df = spark.range(repeats, repeats + 1).select(
        F.concat(F.lit(opening), F.repeat(F.lit(repeated), "id"))
    )
    start_time = time.perf_counter()
    text, _ = df.select(html_to_text(df[0]), clean_body(df[0])).first()
    assert time.perf_counter() - start_time < 20
    matches_expected = text == (left * repeats if left else "x</style ")
    assert matches_expected
