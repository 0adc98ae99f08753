"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from stemhouse.session import build_session, overridden
from stemhouse.sources.tables import Sources
from stemhouse.storage.layouts import Grain
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse
from tests.builders import write_sources
from tests.compare import data_folder
from tests.odd_rows import write_edge_case_sources

# Each Hypothesis example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    deadline=None,
    max_examples=5,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overridden(spark, {key: value}))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write small edge-case source tables with nulls, duplicates, ties and boundary values."""
    return write_edge_case_sources(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "odd"])
def data_dir(request) -> str:
    """Parametrize a test over the generated and edge-case datasets."""
    return (
        request.getfixturevalue("odd_dir")
        if request.param == "odd"
        else data_folder("sf0.001")
    )


@pytest.fixture
def sources(spark, tmp_path_factory) -> Callable[..., Sources]:
    """Build source tables from dict rows. Omitted columns are null and omitted tables are empty."""
    return lambda **tables: Sources(
        spark, write_sources(tmp_path_factory.mktemp("in"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", Grain.DAY)


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_dir:
        yield scratch_dir
