"""Shared fixtures for Spark sessions and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from lotfolio.plans.catalog import QUERIES
from lotfolio.runtime import GROUP_ROWS_KEY, PARTITION_BYTES_KEY, build_session
from lotfolio.sources.tables import ParquetTables
from tests.odd_tables import generate_edge_case_rows
from tests.tables import write_tables
from tests.worked_examples import METALS, PORTFOLIO


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*,2]",  # Retry failed tasks once, to mimic a cluster.
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Create a session with low size thresholds, so tiny tables exercise the large-data code paths.

    The group size threshold is 12 rows and automatic broadcast joins are disabled. The session also
    disables ANSI mode and uses a time zone with daylight saving time; neither should affect results.
    """
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, "12")
    session.conf.set(PARTITION_BYTES_KEY, "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def fine_grained(spark) -> SparkSession:
    """Create a session that stores tables with a few dozen rows per partition."""
    session = spark.newSession()
    session.conf.set(PARTITION_BYTES_KEY, "3000")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def case(request) -> str:
    return request.param


@pytest.fixture
def data_dir(request, case) -> str:
    return request.getfixturevalue(f"{case}_dir")


@pytest.fixture(scope="session")
def query_runs(request):
    """Run the queries of all selected tests concurrently, since no single query saturates the machine."""

    def run_query(name, session, input_dir):
        return QUERIES[name](session, input_dir).toArrow()

    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if marker := item.get_closest_marker("query"):
                case = item.callspec.params["case"]
                session = request.getfixturevalue(
                    "strained" if case == "odd" else "spark"
                )
                futures[item] = pool.submit(
                    run_query,
                    *marker.args,
                    session,
                    request.getfixturevalue(f"{case}_dir"),
                )
    return futures


@pytest.fixture
def result(request, query_runs, case) -> pa.Table:
    """Return the query result for the test's ``query`` marker. Edge-case data runs in the ``strained`` session."""
    return query_runs.pop(request.node).result()


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> ParquetTables:
    return ParquetTables(
        spark, write_tables(tmp_path_factory.mktemp("example"), PORTFOLIO | METALS)
    )
