"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbline.session import build_session
from kerbline.sources.store import TableStore
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import write_tables
from tests.support.runs import QueryRun, run_queries

pytest.register_assert_rewrite("tests.support.compare", "tests.support.model")

# Force small tables through the large-input code paths: materialization, salting and shuffles.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with one task retry and a time zone that observes daylight saving."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Make the library treat every table as too large to broadcast."""
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    """Return an empty table store."""
    return TableStore(spark, str(tmp_path / "target"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the generated sample data, which has about 10,000 staged rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def awkward_as_if_large(awkward: str, as_if_large: None, configure) -> str:
    """Return the edge-case directory with large-input settings applied and ANSI mode disabled."""
    configure({"spark.sql.ansi.enabled": "false"})
    return awkward


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "awkward_as_if_large", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over all data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_runs() -> dict:
    """Return the session-wide cache of named query runs, keyed by dataset."""
    return {}


@pytest.fixture
def run(spark, name: str, data_dir: str, finished_runs: dict, request) -> QueryRun:
    """Return the run of query ``name``. The first test on a dataset runs all selected queries."""
    dataset = request.node.callspec.params["data_dir"]
    if dataset not in finished_runs:
        tests = [item for item in request.session.items if "run" in item.fixturenames]
        cases = [test.callspec.params for test in tests]
        query_names = dict.fromkeys(
            case["name"] for case in cases if case["data_dir"] == dataset
        )
        finished_runs[dataset] = run_queries(spark, query_names, data_dir)
    return finished_runs[dataset][name].result()
