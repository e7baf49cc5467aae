"""Test boilerplate removal by per-host line frequency against counts computed in Python."""

from collections import Counter

from quotematch.llm import queries
from quotematch.llm.boilerplate import drop_boilerplate, extract_host, extract_page_text
from quotematch.llm.tables import PAGES
from quotematch.sources.tables import read_table
from tests.llm.samples import (
    documents_by_id,
    collect_by_key,
    edge_case_rows,
    plan_uses_python,
    run_duckdb_query,
    with_clashing_columns,
)

SITES_SCHEMA = "doc_id bigint, text string, host string"


def test_line_ratio_is_computed_per_host(table, at_any_size):
    def build_page(doc_id):
        lines = [f"story {doc_id}", ""]
        lines += [" menu\r", "menu"] * (doc_id < 6) + ["exactly a quarter"] * (
            doc_id < 5
        )
        return "\n".join(lines + ["refrain"] * 9 * (doc_id == 0))

    rows = [(doc_id, build_page(doc_id), "big") for doc_id in range(20)] + [
        (0, build_page(0), "big")
    ] * 3
    rows += [
        (doc_id, "menu\nfooter" if doc_id < 22 else "footer", None)
        for doc_id in range(20, 28)
    ]
    rows += [
        (30, "menu\n" * 50_000 + "end", "long"),
        (31, "menu", "long"),
        (32, "menu", "long"),
    ]
    rows += [(*row, "odd") for row in edge_case_rows()]
    pages_df = with_clashing_columns(table(rows, SITES_SCHEMA))
    cleaned_df = drop_boilerplate(pages_df, max_ratio=0.25)
    expected = {
        doc_id: build_page(doc_id).replace("\n menu\r\nmenu", "")
        for doc_id in range(20)
    }
    expected |= dict.fromkeys([*range(22, 28), 31, 32], "") | {
        20: "menu",
        21: "menu",
        30: "end",
    }
    expected |= documents_by_id(edge_case_rows())
    assert collect_by_key(cleaned_df, "text", "dropped") == {
        key: (text, "dropped") for key, text in expected.items()
    }
    assert cleaned_df.columns == pages_df.columns and not plan_uses_python(cleaned_df)


def test_ratio_threshold_applies_regardless_of_host_size(table):
    rows = [(doc_id, f"story {doc_id}\nmenu", "small") for doc_id in range(3)] + [
        (3, "only\npage", "single")
    ]
    rows += [
        (doc_id, f"story {doc_id}" + "\nquote" * (doc_id < 15), "large")
        for doc_id in range(10, 210)
    ]
    expected = {doc_id: text.replace("\nmenu", "") for doc_id, text, _ in rows}
    assert (
        collect_by_key(drop_boilerplate(table(rows, SITES_SCHEMA)), "text") == expected
    )


def test_optionally_counts_duplicate_texts_once(table):
    rows = [
        (doc_id, "article\nmenu" if doc_id < 6 else f"story {doc_id}\nmenu", "a")
        for doc_id in range(9)
    ]
    actual = collect_by_key(
        drop_boilerplate(table(rows, SITES_SCHEMA), copies_once=True), "text"
    )
    assert actual == {doc_id: text.replace("\nmenu", "") for doc_id, text, _ in rows}


def test_page_content_counts_dropped_lines_in_sample_pages(spark, corpus):
    pages = (
        read_table(spark, corpus, PAGES)
        .select("page_id", extract_host("url"), extract_page_text("html"))
        .collect()
    )
    lines = {key: (text or "").split("\n") for key, _, text in pages}
    distinct_pages = {(host, text): key for key, host, text in pages}
    page_counts = Counter(host for host, _ in distinct_pages)
    line_counts = Counter(
        (host, line)
        for (host, _), key in distinct_pages.items()
        for line in set(lines[key]) - {""}
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count > max(1, 0.03 * page_counts[key[0]])
    }
    expected = {
        key: sum((host, line) in boilerplate for line in lines[key])
        for key, host, _ in pages
    }
    assert collect_by_key(queries.page_content(spark, corpus), "n_dropped") == expected
    assert sum(expected.values()) > len(pages)


def test_empty_input_returns_no_rows(table):
    assert drop_boilerplate(table([], SITES_SCHEMA)).collect() == []


def test_extracts_host_and_text_from_raw_pages(table):
    html = "<TITLE>A &amp; B</TITLE><script>x = '<p>';</script><ul><li> one</li><li>t<b>w</b>o<br/>3</ul>"
    rows = [
        (1, "HTTPS://user@WWW.Example.org:8080/a?b=//c", html),
        (2, "//m.example.org#top", ""),
        (3, "no url", None),
    ]
    pages_df = table(rows, PAGES.ddl).select(
        "page_id",
        extract_host("url").alias("host"),
        extract_page_text("html").alias("text"),
    )
    expected = {
        1: ("example.org", "A & B\none\ntwo\n3"),
        2: ("m.example.org", ""),
        3: (None, None),
    }
    assert collect_by_key(pages_df, "host", "text") == expected


def test_drops_boilerplate_per_source_in_sample_documents(table, corpus):
    rows = run_duckdb_query(
        corpus, "SELECT doc_id, coalesce(text, ''), source FROM documents"
    )
    page_counts = Counter(host for _, _, host in rows)
    line_counts = Counter(
        (host, line)
        for _, text, host in rows
        for line in set(map(str.strip, text.split("\n")))
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if key[1] and count > 1 and count / page_counts[key[0]] > 0.05
    }
    expected = {
        key: "\n".join(
            line for line in text.split("\n") if (host, line.strip()) not in boilerplate
        )
        for key, text, host in rows
    }
    assert (
        boilerplate
        and collect_by_key(
            drop_boilerplate(table(rows, SITES_SCHEMA), max_ratio=0.05), "text"
        )
        == expected
    )


def test_page_content_strips_repeated_footer_per_host(spark, table, tmp_path):
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            f"<p>story {page_id}<footer>&copy; A</footer>",
        )
        for page_id in range(6)
    ]
    rows += [(6, "http://b.example/", "<p>&copy; A"), (7, None, None), rows[0]]
    table(rows, PAGES.ddl).write.parquet(f"{tmp_path}/pages.parquet")
    expected = {page_id: (f"story {page_id}", 2, 1) for page_id in range(6)}
    expected |= {6: ("© A", 1, 0), 7: (None, 0, 0)}
    assert (
        collect_by_key(
            queries.page_content(spark, str(tmp_path)), "text", "n_lines", "n_dropped"
        )
        == expected
    )
