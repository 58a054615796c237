"""Entry points for model training and the master address directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.models import address_directory, borough, close_time, trend
from kerbline.sources.store import open_target
from kerbline.sources.tables import read_table, read_tables


def agency_volume_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each agency's monthly staging volume and forecast the next month."""
    return trend.fit_volume_trends(read_table(spark, data_dir, "staging_request"))


def close_time_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each request's time to close from features available at creation time."""
    tables = read_tables(spark, data_dir, "service_request", "incident_location")
    return close_time.train_and_predict(*tables, open_target(spark, target))


def borough_from_coordinates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each location's borough from its coordinates."""
    locations = read_table(spark, data_dir, "incident_location")
    return borough.train_and_predict(locations, open_target(spark, target))


def master_address_directory(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build one record per physical address, with a canonical spelling and trusted coordinates."""
    tables = read_tables(spark, data_dir, "incident_location", "service_request")
    return address_directory.build_directory(*tables, open_target(spark, target))
