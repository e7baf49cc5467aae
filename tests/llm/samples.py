"""Synthetic text and edge-case rows for the tests."""

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that requires escaping.
CLASHING_NAMES = (
    "rank",
    "_rank",
    "count",
    "id",
    "key",
    "size",
    "weight",
    "target",
    "copies",
    "epoch",
    "page",
    "line",
    "dropped",
    "listed_id",
    "cuts",
    "rules",
    "kind",
    "start",
    "end",
    "words",
    "blocks",
    "fingerprint",
    "component_id",
    "n_words",
    "selected",
    "quality",
    "item_id",
    "shard",
    "score",
    "_piece",
    "a.b `c`",
)


def generate_text(num_words: int, seed: int, vocabulary: int = 3000) -> str:
    """Generate `num_words` synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(random.Random(rank).choices(string.ascii_lowercase, k=3 + rank % 9))
        for rank in ranks
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long text, duplicate rows and IDs, and min/max IDs."""
    return [
        (None, generate_text(30, 1)),
        (None, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "Ünï code   İK 😀 nul\x00byte \x1c 漢字"),
        (9005, generate_text(30_000, 2)),
        (9006, "x" * 200_000),
        (9007, generate_text(40, 3)),
        (9007, generate_text(40, 3)),
        (9008, "a smaller text"),
        (9008, "the greater text"),
        (9008, None),
        (-(2**63), generate_text(25, 4)),
        (2**63 - 1, generate_text(25, 4)),
    ]


def documents_by_id(rows: list[tuple]) -> dict[int, str | None]:
    """Map each non-null ID to its lexicographically greatest text, ordered by ID."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[0], row[1] or ""),
    )
    return {row[0]: row[1] for row in sorted_rows}


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_columns)


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values = {
        row[0]: tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        for row in rows
    }
    assert len(values) == len(rows)
    return values


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in "documents", "embeddings", "labels", "benchmark", "pages":
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()


def plan_uses_python(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow|ExistingRDD", df._jdf.queryExecution().toString()
        )
    )
