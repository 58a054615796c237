"""Cache large column expressions to avoid rebuilding them for every plan and micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql.utils import get_active_spark_context

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the Columns returned by ``build``, which take hundreds of JVM calls to construct.

    Columns are bound to one JVM, so the cache key includes the SparkContext. Callers must not
    mutate a cached collection.
    """

    @lru_cache
    def build_cached(spark_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_cached(get_active_spark_context(), *args)

    return wrapper
