"""Spark session configuration tuned for these jobs.

Every job produces the same results on an externally created session: none depends on the time
zone, ANSI mode or any setting defined here.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

WRITE_SETTINGS = {
    # The JVM does not JIT-compile larger methods, and validating a full raw row can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Write a few output partitions concurrently instead of sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

SETTINGS = {
    **WRITE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load reuses more generated classes per batch than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("kerbline").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
