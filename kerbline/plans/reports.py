"""Reports and exports over the stored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.reports import (
    closing,
    density,
    exports,
    places,
    problems,
    star,
    volume,
    workload,
)
from kerbline.sources.store import open_target
from kerbline.sources.tables import read_relational, read_tables


def _read_requests_and_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> list[DataFrame]:
    """Return the request table, followed by the named dimension tables."""
    return read_tables(spark, data_dir, "service_request", *dimensions)


def joined_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten requests by id, joined to their agency, category and location."""
    return star.first_requests(read_relational(spark, data_dir))


def joined_sample_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten requests by id that match both an agency and a category."""
    return star.first_requests(
        read_relational(spark, data_dir), keep_orphans=False
    ).drop("city")


def requests_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per agency."""
    return workload.requests_by_agency(
        *_read_requests_and_dimensions(spark, data_dir, "agency")
    )


def above_average_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agencies with an above-average request count."""
    return workload.above_average_agencies(
        *_read_requests_and_dimensions(spark, data_dir, "agency")
    )


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission channel's request count and percentage of the total."""
    return workload.channel_share(*_read_requests_and_dimensions(spark, data_dir))


def channel_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of submission channels for each agency."""
    return workload.channel_by_agency(
        *_read_requests_and_dimensions(spark, data_dir, "agency")
    )


def approx_locations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct location counts per agency, by month and overall."""
    return workload.locations_served(
        *_read_requests_and_dimensions(spark, data_dir, "agency")
    )


def top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reported problems."""
    return problems.top_problems(
        *_read_requests_and_dimensions(spark, data_dir, "problem_category")
    )


def complaint_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reported problems with their citywide rank."""
    return problems.ranked_problems(
        *_read_requests_and_dimensions(spark, data_dir, "problem_category")
    )


def top_complaints_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three problems per borough; ties rank at their group's last position."""
    tables = _read_requests_and_dimensions(
        spark, data_dir, "incident_location", "problem_category"
    )
    return problems.top_problems_by_borough(*tables)


def dense_rank_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the problems in the top three dense ranks per borough, including all ties."""
    tables = _read_requests_and_dimensions(
        spark, data_dir, "incident_location", "problem_category"
    )
    return problems.top_ranks_by_borough(*tables)


def requests_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per creation year."""
    return volume.requests_by_year(*_read_requests_and_dimensions(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in request volume for 2020."""
    return volume.month_over_month(*_read_requests_and_dimensions(spark, data_dir))


def monthly_volume_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's monthly volume month over month and year over year."""
    return volume.monthly_volume_by_agency(
        *_read_requests_and_dimensions(spark, data_dir, "agency")
    )


def daily_backlog_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opened, closed and backlog counts per agency."""
    return volume.daily_backlog(
        *_read_requests_and_dimensions(spark, data_dir, "agency")
    )


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the creation date range and closed dates that are missing or precede creation."""
    return closing.date_audit(*_read_requests_and_dimensions(spark, data_dir))


def closure_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with a missing, negative or zero time to close by agency and status."""
    return closing.closure_anomalies(*_read_requests_and_dimensions(spark, data_dir))


def agency_close_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and max time to close for agencies with at least 1,000 closed requests."""
    return closing.agency_close_time(
        *_read_requests_and_dimensions(spark, data_dir, "agency")
    )


def close_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90 and p99 time to close per problem."""
    return closing.percentiles_by_problem(
        *_read_requests_and_dimensions(spark, data_dir, "problem_category")
    )


def approx_close_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 time to close per agency and year."""
    return closing.estimated_percentiles_by_agency(
        *_read_requests_and_dimensions(spark, data_dir, "agency")
    )


def requests_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per borough."""
    return places.requests_by_borough(
        *_read_requests_and_dimensions(spark, data_dir, "incident_location")
    )


def busiest_locations_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top ten locations by request count, among those with an address."""
    return places.busiest_locations(
        *_read_requests_and_dimensions(spark, data_dir, "incident_location")
    )


def repeat_request_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeat requests with the same category and address into episodes."""
    return places.repeat_episodes(
        *_read_requests_and_dimensions(spark, data_dir, "incident_location")
    )


def dashboard_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return volume and time to close by year, agency and borough, with subtotals."""
    metrics = exports.dashboard_metrics(
        *_read_requests_and_dimensions(spark, data_dir, "incident_location")
    )
    return open_target(spark, target).publish("dashboard_summary", metrics)


def request_density_map(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the request volume and top problem per map cell, at three zoom levels."""
    tables = _read_requests_and_dimensions(
        spark, data_dir, "incident_location", "problem_category"
    )
    return open_target(spark, target).publish(
        "request_map", density.density_map(*tables)
    )


def denormalized_request_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a denormalized table of all requests with their dimension attributes."""
    tables = read_relational(spark, data_dir)
    return exports.export_flat_requests(tables, open_target(spark, target))
