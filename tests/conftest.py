"""Shared Spark session and test dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from daicho.session import start_session
from daicho.sources.database import SETTINGS_PREFIX, DatabaseTable, embedded_table
from tests.awkward import generate_edge_case_tables, generate_corrupted_tables
from tests.support import DataFolder, write_tables

# The tests run many short jobs, which do not benefit from the JVM's optimising JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory):
    generated_datasets = {
        "awkward": generate_edge_case_tables(seed=7),
        "spoilt": generate_corrupted_tables(seed=7),
        "empty": {},
    }
    return {
        "realistic": DataFolder(data_root / "sf0.01"),
        "larger": DataFolder(data_root / "sf0.1"),
        **{
            name: write_tables(tmp_path_factory.mktemp(name), tables)
            for name, tables in generated_datasets.items()
        },
    }


@pytest.fixture(scope="session")
def awkward(folders):
    return folders["awkward"]


@pytest.fixture(scope="module")
def running_queries(request, spark, folders):
    """Run the queries for the module's selected tests concurrently, since a single query leaves most cores idle."""

    def run_query(query, folder):
        return query(spark, folders[folder].path).toArrow()

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "case" in test.fixturenames
    ]
    cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def data(case, folders):
    """Return the data folder for a test decorated with ``parametrize_queries``."""
    return folders[case.folder]


@pytest.fixture
def result(case, running_queries):
    """Return the query result as an Arrow table for a test decorated with ``parametrize_queries``."""
    return running_queries[case].result()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def database(spark, settings):
    """Yield an embedded database table, with the Spark session configured to use it."""
    with embedded_table(spark) as table:
        settings(
            {SETTINGS_PREFIX + name: value for name, value in table.options.items()}
        )
        yield DatabaseTable.from_settings(spark)
