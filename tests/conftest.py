"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from firmatlas.operators.geography import Geography
from firmatlas.session import build_session
from tests.support.dataset import Dataset
from tests.support.odd_tables import generate_edge_case_tables, write_tables
from tests.support.rows import geography


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        # Use a non-UTC zone to expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark configuration values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample() -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables under sf0.01",
            pytrace=False,
        )
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(
        write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request: pytest.FixtureRequest) -> Dataset:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_geography(spark: SparkSession) -> Geography:
    """Build a geography with a duplicate municipality name, names with and without an override, and a foreign entry."""
    return geography(
        spark,
        [
            ("1", "SAO BENTO"),
            ("2", "SAO BENTO"),
            ("3", "PARATI"),
            ("4", "PINGO D'AGUA"),
            ("9707", "EXTERIOR"),
        ],
        [
            ("3500001", "São Bento", "SP", 10.0),
            ("3100002", "São Bento", "MG", 20.0),
            ("3300003", "Paraty", "RJ", 30.0),
            ("3100004", "Pingo-d'Água", "MG", 40.0),
        ],
        [("3", "RJ", "3300003", "RJ", "Paraty")],
    )
