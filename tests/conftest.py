import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from quotemill.queries.catalog import QUERIES
from tests import odd_lake


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR with the sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*,2]")
        .appName("quotemill-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # The tests run many tiny jobs, which don't benefit from the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.shuffle.partitions", "4")
        # Use a non-UTC zone with daylight saving to verify that results don't depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd lake")
    odd_lake.write(folder, odd_lake.tables())
    return str(folder)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the queries for the module's selected tests concurrently, since no single query saturates the machine."""

    def run_query(query, data_dir):
        return QUERIES[query](spark, data_dir).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    params = [test.callspec.params["result"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, fixture): pool.submit(
            run_query, query, request.getfixturevalue(fixture)
        )
        for query, fixture in params
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries):
    return running_queries[request.param].result()
