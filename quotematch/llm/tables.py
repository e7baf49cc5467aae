"""Schemas for the corpus tables, each stored as `<name>.parquet` in the same directory.

On read, narrower numeric types are upcast and missing columns are filled with nulls.
"""

from quotematch.schemas import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")
BENCHMARK = Table("benchmark", "item_id bigint, text string, answer string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")
