"""Time-to-close metrics and data quality checks on closed dates.

A duration is the wall-clock time from creation to closure, truncated to whole minutes. It is null
when the closed date is missing or precedes the created date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import (
    elapsed_time,
    is_closed,
    minutes_to_close,
    rounded_ratio,
)
from kerbline.functions.text import fold, label
from kerbline.operators.joins import lookup_join
from kerbline.operators.quantiles import exact_percentiles
from kerbline.reports.star import agency_key, with_agency
from kerbline.runtime.scratch import ScratchSpace

_PERCENTILES = {"p50_minutes": 50, "p90_minutes": 90, "p99_minutes": 99}


def date_audit(requests: DataFrame) -> DataFrame:
    """Return the created date range and count closed dates that are missing or precede creation."""
    created = F.col("created_date")
    closed = F.col("closed_date")
    # Use sums instead of counts so a metric is null when there are no values to evaluate.
    return requests.agg(
        F.min(created).alias("earliest_created_date"),
        F.max(created).alias("latest_created_date"),
        F.sum(closed.isNull().cast("long")).alias("missing_closed_date"),
        F.sum((closed < created).cast("long")).alias("closed_before_created"),
    )


def closure_anomalies(requests: DataFrame) -> DataFrame:
    """Summarize missing closed dates and negative or zero durations by agency and status."""
    created = F.col("created_date")
    closed = F.col("closed_date")
    anomaly = (
        F.when(closed.isNull(), "missing_close")
        .when(closed < created, "closed_before_created")
        .otherwise("zero_duration")
    )
    seconds_early = F.when(closed < created, elapsed_time(closed, created, "second"))
    return (
        requests.where(closed.isNull() | (closed <= created))
        .groupBy(
            fold(F.trim("agency_code")).alias("agency_code"),
            label("status", blank="UNKNOWN").alias("status"),
            anomaly.alias("anomaly"),
        )
        .agg(
            F.count("*").alias("total_requests"),
            F.min(created).alias("first_created_date"),
            F.max(created).alias("last_created_date"),
            F.max(seconds_early).alias("max_seconds_early"),
        )
    )


def agency_close_time(
    requests: DataFrame, agencies: DataFrame, min_closed: int = 1000
) -> DataFrame:
    """Return the mean and maximum time to close per agency, slowest first.

    Agencies with fewer than ``min_closed`` closed requests are excluded.
    """
    minutes = minutes_to_close()
    closed_count = F.count("*")
    metrics = (
        requests.where(is_closed())
        .groupBy(agency_key())
        .agg(
            closed_count.alias("closed_requests"),
            rounded_ratio(F.sum(minutes), closed_count * 60, 1).alias(
                "avg_hours_to_close"
            ),
            rounded_ratio(F.max(minutes), 24 * 60, 1).alias("max_days_to_close"),
        )
        .where(F.col("closed_requests") >= min_closed)
    )
    return with_agency(metrics, agencies).orderBy(
        F.desc("avg_hours_to_close"), "agency_code"
    )


def percentiles_by_problem(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 time to close for each problem."""
    closed = requests.where(is_closed()).select(
        "category_id", minutes_to_close().alias("minutes")
    )
    used_categories = categories.join(
        closed.select("category_id").distinct(), "category_id"
    ).withColumn("problem_key", fold("problem"))
    display_names = used_categories.groupBy("problem_key").agg(
        F.min("problem").alias("problem")
    )
    problems = ScratchSpace(requests.sparkSession).save_if_large(
        used_categories.drop("problem")
        .join(display_names, "problem_key")
        .select("category_id", "problem")
    )
    # Square-root bucketing keeps both bucket count and width on the order of sqrt(range).
    bucket = F.floor(F.sqrt("minutes"))
    durations = lookup_join(closed, problems, "category_id", "inner")
    metrics = exact_percentiles(
        durations, ["problem"], "minutes", [bucket], _PERCENTILES
    )
    return metrics.withColumnRenamed("group_rows", "closed_requests")


def estimated_percentiles_by_agency(
    requests: DataFrame, agencies: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 time to close per agency and year.

    Uses a single scan. Each estimate has a relative rank error of at most ``rank_error``.
    """
    probabilities = [percent / 100 for percent in _PERCENTILES.values()]
    estimates = F.percentile_approx("minutes", probabilities, round(1 / rank_error))
    metrics = (
        requests.where(is_closed())
        .withColumn("minutes", minutes_to_close())
        .groupBy(agency_key(), F.year("created_date").alias("request_year"))
        .agg(
            F.count("*").alias("closed_requests"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )
    return with_agency(metrics, agencies).drop("agency_name")
