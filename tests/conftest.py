import os
from contextlib import ExitStack

import pytest

from quotekeep.session import build_session, configured
from quotekeep.warehouse.quotes import quote_table
from quotekeep.workspace import Workspace
from tests.awkward import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone far from the market's, with daylight saving, exposes any dependence on the session time zone.
    session = build_session(
        master="local[*,2]",
        time_zone="America/New_York",
        settings={
            "spark.driver.memory": "4g",
            # Test tasks are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(spark, folder)
    return str(folder)


@pytest.fixture(scope="session")
def typical_folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(params=["typical", "awkward"])
def folder(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def warehouse(spark, workspace):
    """Return a warehouse table that has not been created yet."""
    return quote_table(spark, workspace.table_name("quotes"))


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, key, value))
