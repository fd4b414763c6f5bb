"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

import footfall
from footfall.sources.warehouse import Warehouse
from tests import builders, messy_shop

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data",
        default="messy",
        help="data sets to check every query on, such as messy,empty,sf0.001,sf0.01,sf0.1",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("data").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.executorEnv.PYTHONPATH", str(Path(footfall.__file__).parents[1]))
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone far from UTC so that code that depends on the session time zone fails.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> Callable[[str], str]:
    """Return a function mapping a scale factor such as "sf0.01" to its sample shop directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("messy"), **messy_shop.generate_tables()
    )


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory, messy_dir, shop_dir
) -> str:
    """Return the directory of each dataset selected with ``--data``."""
    if request.param == "empty":
        return builders.write_tables(tmp_path_factory.mktemp("empty"))
    return messy_dir if request.param == "messy" else shop_dir(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that applies a table's schema, ``web_events`` by default."""
    return lambda rows, table="web_events": spark.createDataFrame(
        builders.arrow_table(table, rows)
    )
