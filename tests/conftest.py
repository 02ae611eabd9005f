import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from starmart.cli import open_table_store
from starmart.runtime.session import build_session
from starmart.sources.stores import TableStore
from tests.sample_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_DATA_SETTINGS, assert_matches_definition, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            # Use a large UTC offset so that any time zone dependency shifts dates by a day.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-table code paths by disabling broadcast joins and partition coalescing."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(
    params=["{}", "csv:{}", "catalog:{.name}", "jdbc:derby:{}/db;create=true"]
)
def store(spark, request, tmp_path_factory) -> TableStore:
    """Return an empty table store for each backend. Embedded Derby runs in-process."""
    return open_table_store(
        spark, request.param.format(tmp_path_factory.mktemp("store"))
    )


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(
    scope="module",
    params=[("small_dir", {}), ("awkward_dir", LARGE_DATA_SETTINGS), ("empty_dir", {})],
    ids=["given tables", "awkward rows without broadcasts", "empty tables"],
)
def comparisons(spark, request) -> dict[Callable, Future]:
    """Compare each `defined_query` in the module's selected tests with its SQL definition.

    Stage latency dominates on tables this small, so several queries run concurrently.
    """
    fixture_name, conf_overrides = request.param
    tables_dir = request.getfixturevalue(fixture_name)
    queries = {
        test.callspec.params["defined_query"]
        for test in request.session.items
        if test.module is request.module and "defined_query" in test.fixturenames
    }
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        return {
            q: pool.submit(assert_matches_definition, q, spark, tables_dir)
            for q in queries
        }
