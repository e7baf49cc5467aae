"""Brute-force reference implementations of the queries, as DuckDB SQL over views of the tables."""

import re
from pathlib import Path


def load_reference_sql(name: str) -> str:
    """Load `<name>.sql`, recursively expanding each `${other}` placeholder to `other.sql` as a subquery."""
    sql = Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
