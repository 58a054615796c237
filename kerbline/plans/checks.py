"""Pre-load validation and profiling of the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.loading.staging import split_staging
from kerbline.quality import profiling, validation
from kerbline.schema import MODELLED_COLUMNS
from kerbline.sources.store import open_target
from kerbline.sources.tables import read_table, read_tables


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_request")


def staging_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all key, required-value, length, date and coordinate checks in one row."""
    return validation.validation_report(_read_staging(spark, data_dir))


def duplicate_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in staging."""
    return validation.duplicate_keys(_read_staging(spark, data_dir))


def request_id_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged keys by length, reporting non-numeric keys and the range of numeric ones."""
    return validation.key_profile(_read_staging(spark, data_dir))


def request_id_roundtrip_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged keys that fail a round-trip cast from string to number and back."""
    return validation.roundtrip_failures(_read_staging(spark, data_dir))


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and empty values in the five required fields."""
    return validation.missing_values(_read_staging(spark, data_dir))


def text_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each length-limited field's maximum length with its target column's limit."""
    return validation.text_lengths(_read_staging(spark, data_dir))


def date_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report created and closed dates that are missing, malformed or invalid calendar dates."""
    return validation.date_validity(_read_staging(spark, data_dir))


def coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by latitude and longitude validation status."""
    return validation.coordinate_states(_read_staging(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that would violate each relational schema constraint."""
    tables = read_tables(spark, data_dir, "staging_request", "agency")
    return validation.constraint_violations(*tables)


def staging_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split staging into valid and quarantined rows, and return the latter with failure reasons."""
    store = open_target(spark, target)
    split_staging(_read_staging(spark, data_dir), store)
    return store.read("staging_quarantine").select(*MODELLED_COLUMNS, "reasons")


def staging_faults_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that fail each check, by creation month."""
    return validation.failures_by_month(_read_staging(spark, data_dir))


def agency_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows for each name variant of agency code DHS."""
    return profiling.agency_name_variants(_read_staging(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, empty and distinct counts and maximum length for all 44 staging columns."""
    return profiling.column_profile(_read_staging(spark, data_dir))


def functional_dependency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies between staging columns to validate the normalized schema."""
    return profiling.functional_dependencies(_read_staging(spark, data_dir))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each relational table's row count after loading from staging."""
    return profiling.estimated_table_sizes(_read_staging(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for addresses that appear in at least 0.2% of rows with an address."""
    return profiling.frequent_values(_read_staging(spark, data_dir), "incident_address")
