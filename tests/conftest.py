"""Shared fixtures for the Spark session and test input tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from meterflow.operators.primitives.ordered import MIN_SLICE_ROWS_SETTING
from meterflow.session import get_session
from tests.support.rough import write_dirty_copy
from tests.support.tables import build, write_data_dir


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare on this folder below TEST_DATA_DIR instead of a roughened sf0.01",
    )
    parser.addoption(
        "--rough-seed",
        type=int,
        default=1,
        help="the seed with which the tables are roughened",
    )


@pytest.fixture(scope="session")
def spark():
    """Create a session that uses an unusual time zone and slices even tiny inputs. Neither should affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        MIN_SLICE_ROWS_SETTING: "20",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, samples, request, tmp_path_factory) -> str:
    """Return the input directory used to compare full jobs with independent reference implementations."""
    tables_subdir = request.config.getoption("--tables", None)
    if tables_subdir:
        return str(samples / tables_subdir)
    seed = request.config.getoption("--rough-seed", 1)
    return write_dirty_copy(
        str(samples / "sf0.01"), tmp_path_factory.mktemp("rough"), seed
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Return a factory that writes the given rows for each table to a new data directory."""
    counter = count()
    return lambda **tables: write_data_dir(
        tmp_path / f"tables-{next(counter)}", **tables
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame with a table's schema from partial rows."""
    return lambda table_name, *rows: spark.createDataFrame(build(table_name, rows))


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def _started():
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started):
    """Return a function that runs `check(name)` for the test's `name` parameter and returns the result.

    Small jobs leave most cores idle, so the first call submits all selected cases of the test to a thread pool.
    """
    pool, futures = _started

    def run_concurrently(check):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, item.callspec.params["name"])
        return futures[request.node.nodeid].result()

    return run_concurrently
