"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.builders import STATIONS, document, make_pickfile, write_files
from tremorline.queries.index import all_queries
from tremorline.runtime import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone or on Arrow batch boundaries.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Create a copy of the small tables with extra edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def run_ahead(spark, request) -> Iterator[Callable[[str], Callable[[str], pa.Table]]]:
    """Submit the queries for a module's selected tests up front so that they run concurrently.

    On small tables, query time is dominated by single-threaded planning.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = [
        item.callspec.params["name"] for item in tests if "name" in item.fixturenames
    ]

    def submit_queries(data_dir: str) -> Callable[[str], pa.Table]:
        def run_query(name: str) -> pa.Table:
            return all_queries()[name](spark, data_dir).toArrow()

        futures = {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
        return lambda name: futures[name].result()

    pool = ThreadPoolExecutor(max_workers=4)
    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def pickfiles(tmp_path):
    """Create a directory of synthetic pick files, two of them deliberately malformed."""
    files = {
        "a/1": make_pickfile(1, lines=[]),
        "b/1": make_pickfile(1),
        "2": make_pickfile(2),
        "3": make_pickfile(10**8),
    }
    return write_files(
        tmp_path / "raw", files | {"empty": "", "pending": make_pickfile("pending")}
    )


@pytest.fixture
def station_csv(tmp_path):
    lines = (
        ",".join("" if value is None else str(value) for value in row)
        for row in STATIONS
    )
    return (
        write_files(tmp_path / "lists", {"stations.csv": "\n".join(lines)})
        + "/stations.csv"
    )


@pytest.fixture
def archive(tmp_path):
    """Create three synthetic monthly archive files, each with one event and one malformed line."""
    monthly_files = {
        f"{month}/{month}.json": f"{document(month * 10**8 + 1)}\ncopy interrupted\n"
        for month in (19800101, 19800201, 19800301)
    }
    return write_files(tmp_path / "archive", monthly_files)
