"""Integrity audits of the stored tables and reconciliation against staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import source_key
from kerbline.loading.warehouse import Progress
from kerbline.quality import audits, coverage, locations
from kerbline.schema import CATEGORY, LOCATION
from kerbline.sources.store import open_target
from kerbline.sources.tables import read_relational, read_table, read_tables


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four relational tables."""
    return audits.table_counts(read_relational(spark, data_dir))


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the four primary keys and the staging key are populated and unique."""
    staging = read_table(spark, data_dir, "staging_request")
    return audits.audit_primary_keys(
        {**read_relational(spark, data_dir), "staging_request": staging}
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations for each of the request table's three foreign keys."""
    return audits.audit_foreign_keys(read_relational(spark, data_dir))


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned requests with no matching agency, category or location row."""
    return audits.count_orphaned_requests(read_relational(spark, data_dir))


def stored_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null and length constraint violations in the stored tables."""
    return audits.audit_column_constraints(read_relational(spark, data_dir))


def duplicate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated (problem, detail) pairs."""
    return audits.top_duplicate_members(
        read_table(spark, data_dir, CATEGORY.table), CATEGORY
    )


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated locations."""
    return audits.top_duplicate_members(
        read_table(spark, data_dir, LOCATION.table), LOCATION
    )


def rows_below_checkpoint(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report unloaded requests behind the checkpoint and write their rows to ``staging_missed``."""
    tables = read_tables(spark, data_dir, "staging_request", "service_request")
    skipped = coverage.find_skipped_rows(
        *tables, Progress.from_folder(spark, data_dir).last_source_key
    )
    published = open_target(spark, target).publish("staging_missed", skipped)
    request_id = source_key().cast("long").alias("request_id")
    return published.groupBy(request_id).agg(F.count("*").alias("staged_rows"))


def stored_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored requests whose staged version has changed since they were loaded."""
    tables = read_tables(spark, data_dir, "staging_request", "service_request")
    return coverage.drifted_requests(*tables)


def load_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of staged requests that have been loaded, by month."""
    tables = read_tables(spark, data_dir, "staging_request", "service_request")
    return coverage.coverage_by_month(*tables)


def location_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each combination of populated location fields with its request count."""
    tables = read_tables(spark, data_dir, "incident_location", "service_request")
    return locations.completeness(*tables)


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that are far from others in the same zip code."""
    return locations.coordinate_outliers(
        read_table(spark, data_dir, "incident_location")
    )


def location_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations that are transitively linked by shared addresses or coordinates."""
    return locations.address_clusters(read_table(spark, data_dir, "incident_location"))
