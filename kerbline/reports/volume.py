"""Request volume over time. Window functions run only on daily or monthly aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import (
    is_closed,
    month_index,
    month_start,
    rounded_ratio,
)
from kerbline.reports.star import agency_key, with_agency


def requests_by_year(requests: DataFrame) -> DataFrame:
    """Count requests per creation year."""
    return (
        requests.groupBy(F.year("created_date").alias("request_year"))
        .agg(F.count("*").alias("total_requests"))
        .orderBy("request_year")
    )


def month_over_month(requests: DataFrame, year: int = 2020) -> DataFrame:
    """Compute the month-over-month change in request volume within ``year``.

    The change is null for January and when the previous calendar month had no requests.
    """
    start, end = (
        F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
    )
    created = F.col("created_date")
    prev_count = F.col("prev_month_requests")
    prev_month_window = Window.orderBy("request_month").rangeBetween(-1, -1)
    change = F.col("total_requests") - prev_count
    return (
        requests.where((created >= start) & (created < end))
        .groupBy(F.month(created).alias("request_month"))
        .agg(F.count("*").alias("total_requests"))
        .withColumn(
            "prev_month_requests", F.sum("total_requests").over(prev_month_window)
        )
        .withColumn("month_over_month_change", change)
        .withColumn("pct_change", rounded_ratio(100 * change, prev_count, 1))
        .orderBy("request_month")
    )


def monthly_volume_by_agency(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Compute monthly and YTD volume per agency, with month-over-month and year-over-year change."""
    month = F.col("request_month")
    volume = F.col("total_requests")
    month_window = Window.partitionBy("agency_key").orderBy(month_index(month))
    ytd_window = Window.partitionBy("agency_key", F.year(month)).orderBy(month)

    def pct_change_from(baseline_col: str) -> Column:
        return 100 * (volume - F.col(baseline_col)) / F.col(baseline_col)

    metrics = (
        requests.groupBy(
            agency_key(), month_start("created_date").alias("request_month")
        )
        .agg(F.count("*").alias("total_requests"))
        .withColumn(
            "prev_month_requests", F.sum(volume).over(month_window.rangeBetween(-1, -1))
        )
        .withColumn(
            "prev_year_requests",
            F.sum(volume).over(month_window.rangeBetween(-12, -12)),
        )
        .withColumns(
            {
                "pct_change_month": pct_change_from("prev_month_requests"),
                "pct_change_year": pct_change_from("prev_year_requests"),
                "year_to_date_requests": F.sum(volume).over(ytd_window),
            }
        )
    )
    return with_agency(metrics, agencies).drop("agency_name")


def daily_backlog(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Compute opened, closed and end-of-day backlog counts per agency and day with activity.

    Requests without a valid closed date are excluded, since they are not necessarily still open.
    """
    opened = F.col("opened_requests")
    closed = F.col("closed_requests")
    events = F.posexplode(F.array(F.to_date("created_date"), F.to_date("closed_date")))
    cumulative_window = Window.partitionBy("agency_key").orderBy("activity_date")
    metrics = (
        requests.where(is_closed())
        .select(agency_key(), events.alias("is_closing", "activity_date"))
        .groupBy("agency_key", "activity_date")
        .agg(
            F.sum(1 - F.col("is_closing")).alias("opened_requests"),
            F.sum("is_closing").alias("closed_requests"),
        )
        .withColumn("backlog", F.sum(opened - closed).over(cumulative_window))
    )
    return with_agency(metrics, agencies).drop("agency_name")
