"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from quotematch.llm.tables import DOCUMENTS
from quotematch.sources.tables import create_literal_df


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the directory of the sample documents, pages, labels, embeddings and benchmark tables."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01"))
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples, filling missing trailing values with null."""

    def create_df(rows, ddl=DOCUMENTS.ddl):
        column_names = [column.split()[0] for column in ddl.split(", ")]
        return create_literal_df(
            spark, [dict(zip(column_names, row)) for row in rows], ddl
        )

    return create_df
