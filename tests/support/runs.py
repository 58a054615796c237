"""Run named queries concurrently, since a single query leaves most cores idle."""

from __future__ import annotations

import inspect
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from kerbline.plans.catalog import named_queries
from kerbline.runtime.scratch import new_target_path
from kerbline.sources.store import TableStore


@dataclass(frozen=True)
class QueryRun:
    """The result of a named query and the target store it wrote to."""

    result: pa.Table
    store: TableStore


def query(*names: str) -> pytest.MarkDecorator:
    """Parametrize a test so that it receives the ``run`` fixture for each named query."""
    return pytest.mark.parametrize("name", names)


def run_queries(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future[QueryRun]]:
    """Run queries and return completed futures by name. Errors surface only on result access."""

    def run_query(name: str) -> QueryRun:
        plan = named_queries()[name]
        target = new_target_path(spark)
        options = (
            {"target": target} if "target" in inspect.signature(plan).parameters else {}
        )
        return QueryRun(
            plan(spark, data_dir, **options).toArrow(), TableStore(spark, target)
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in names}
