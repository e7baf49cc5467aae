"""Shared test fixtures.

TEST_DATA_DIR points to the directory of sample tables at several scale factors. Queries are tested
on the smallest, with edge-case rows added; set TEST_SCALE to use a different one.
"""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotematch.operators import vector_join
from quotematch.queries.dataset import Dataset
from quotematch.session import TuningConfig
from quotematch.sources.store import Transaction, Store
from tests.support import Tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so test with a large UTC offset.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.001"))
    )


@pytest.fixture(scope="session")
def larger_sample() -> Tables:
    """Return sample tables large enough to evaluate trained models and approximate algorithms."""
    return Tables(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01"))
    )


@pytest.fixture(scope="session")
def tables(sample, tmp_path_factory) -> Tables:
    return sample.with_awkward_rows(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def data(spark, tables) -> Dataset:
    return Dataset(spark, tables.folder)


@pytest.fixture
def run(spark, tables):
    return lambda query, **kwargs: query(spark, tables.folder, **kwargs)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    """Lower size thresholds so small tables use large-table plans: tiling, salting, no broadcasts."""
    settings = {
        TuningConfig.BROADCAST_BYTES.setting: 0,
        TuningConfig.BLOCK_BYTES.setting: 40_000,
        TuningConfig.GROUP_ROWS.setting: 9,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects and expects a failure just before a given table is written."""

    @contextmanager
    def fail_before_write(table):
        original_write = Transaction._write

        def write_or_fail(transaction, target, df, mode):
            if target == table:
                raise InterruptedError("stopped by the test")
            return original_write(transaction, target, df, mode)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Transaction, "_write", write_or_fail)
            yield

    return fail_before_write


@pytest.fixture
def swept_as_terms(spark, monkeypatch):
    """Return a context manager that forces the catalog to be scanned in many blocks.

    On exit, it asserts that no name embeddings were materialized.
    """

    @contextmanager
    def assert_embeddings_not_materialized():
        materialized_columns = []
        original_materialize = vector_join.materialize

        def materialize_spy(df, within=None):
            if within is None:
                materialized_columns.append(df.columns)
            return original_materialize(df, within)

        spark.conf.set(TuningConfig.BLOCK_BYTES.setting, 60_000)
        try:
            with monkeypatch.context() as patch:
                patch.setattr(vector_join, "materialize", materialize_spy)
                yield
        finally:
            spark.conf.unset(TuningConfig.BLOCK_BYTES.setting)
        assert materialized_columns and not any(
            "embedding" in columns for columns in materialized_columns
        )

    return assert_embeddings_not_materialized
