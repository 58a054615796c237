"""Streaming jobs that replay the recorded feed and exports, restarting for each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.loading.warehouse import open_seeded_target
from kerbline.schema import STAGING_COLUMNS
from kerbline.sources.store import open_target
from kerbline.sources.tables import read_table
from kerbline.streaming import monitors
from kerbline.streaming.replay import replay_exports, replay_feed
from kerbline.streaming.sinks import LiveTable


def _replay_and_read(
    table: LiveTable, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    store = open_target(spark, target)
    replay_feed(read_table(spark, data_dir, "request_feed"), store, table.name)
    return table.read(store)


def stream_csv_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each arriving export file into staging exactly once, and return the staged rows."""
    store = open_target(spark, target)
    replay_exports(read_table(spark, data_dir, "export_record"), store)
    return store.read("staging_request").select("file_name", *STAGING_COLUMNS)


def stream_relational_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new requests from the feed into the relational tables and return them."""
    store = open_seeded_target(spark, data_dir, target)
    start_version = store.version
    replay_feed(
        read_table(spark, data_dir, "request_feed"),
        store,
        "relational_load",
        deliveries=3,
    )
    arrivals = store.read("request_arrival", since=start_version)
    return arrivals.join(
        store.read("service_request", since=start_version), "request_id"
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return daily counts of invalid and late-arriving rows in the feed."""
    return _replay_and_read(monitors.DAILY_FAULTS, spark, data_dir, target)


def stream_duplicate_ids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return duplicate keys in the feed, regardless of the time between arrivals."""
    return _replay_and_read(monitors.REPEATED_KEYS, spark, data_dir, target)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count distinct requests per creation day and agency, updating as late rows arrive."""
    return _replay_and_read(monitors.DAILY_VOLUME, spark, data_dir, target)


def stream_latest_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each request's latest status and closed date, which the insert-only tables lack."""
    return _replay_and_read(monitors.LATEST_STATUS, spark, data_dir, target)
