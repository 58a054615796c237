"""Monitoring tables updated incrementally from the raw request feed.

Records can arrive months late, so these queries use no watermark. The results are independent
of record order and micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.parsing import source_key
from kerbline.functions.text import cleaned
from kerbline.operators.shaping import filter_without_pushdown
from kerbline.raw.rules import (
    has_invalid_point,
    is_invalid,
    lacks_required,
    with_parsed,
)
from kerbline.raw.typed import dated_requests
from kerbline.streaming.sinks import LiveTable

_LATE_AFTER = "INTERVAL 24 HOURS"


def daily_faults(feed: DataFrame) -> DataFrame:
    """Count total records, failures of each quality check and late records per arrival date."""
    failure_conditions = {
        "missing_required": lacks_required(),
        "invalid_keys": is_invalid("unique_key"),
        "invalid_dates": is_invalid("created_date") | is_invalid("closed_date"),
        "invalid_coordinates": has_invalid_point(),
        "late_rows": F.col("arrived_at") - F.col("created_at") > F.expr(_LATE_AFTER),
    }
    return (
        with_parsed(feed)
        .groupBy(F.to_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("arrivals"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )


def repeated_keys(feed: DataFrame) -> DataFrame:
    """Return duplicate non-blank keys with their counts and first and last arrival times."""
    return (
        feed.where(source_key() != "")
        .groupBy(source_key().alias("request_id_check"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("occurrences") > 1)
    )


def first_sightings(feed: DataFrame) -> DataFrame:
    """Deduplicate requests per creation date and agency, and emit a count of 1 for each."""
    return (
        dated_requests(feed)
        .dropDuplicates()
        .select(
            "request_date", "agency_code", F.lit(1).cast("long").alias("total_requests")
        )
    )


def latest_status(feed: DataFrame) -> DataFrame:
    """Return the status and closed date from each request's latest valid record, even if null."""
    version = F.struct(
        "arrived_at",
        "arrival_id",
        cleaned("status").alias("status"),
        F.col("closed_at").alias("closed_date"),
    )
    output_columns = ("status", "closed_date", "arrived_at", "arrival_id")
    return (
        filter_without_pushdown(
            with_parsed(feed), F.isnotnull("request_id") & ~is_invalid("closed_date")
        )
        .groupBy("request_id")
        .agg(F.max(version).alias("latest"))
        .select("request_id", *(f"latest.{column}" for column in output_columns))
    )


DAILY_FAULTS = LiveTable("daily_faults", ["arrival_date"], daily_faults)
REPEATED_KEYS = LiveTable("repeated_keys", ["request_id_check"], repeated_keys)
DAILY_VOLUME = LiveTable(
    "daily_volume", ["request_date", "agency_code"], first_sightings, F.sum
)
LATEST_STATUS = LiveTable("latest_status", ["request_id"], latest_status)
LIVE_TABLES = (DAILY_FAULTS, REPEATED_KEYS, DAILY_VOLUME, LATEST_STATUS)
