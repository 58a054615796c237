"""Ingestion of CSV exports into a complete staging table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import source_key
from kerbline.loading import staging
from kerbline.loading.csv_import import import_exports
from kerbline.loading.end_to_end import build_warehouse
from kerbline.loading.snapshot import refresh_snapshot
from kerbline.runtime.scratch import ScratchSpace, materialize_result
from kerbline.sources.csv_export import parse_records, find_field_count_mismatches
from kerbline.sources.export_archive import unpack_exports
from kerbline.sources.store import TableStore, open_target
from kerbline.sources.tables import read_table, read_tables


@contextmanager
def _extract_export_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Extract the archived exports as CSV files to a temporary directory and yield its path."""
    with ScratchSpace(spark) as scratch:
        export_dir = scratch.new_path()
        unpack_exports(read_table(spark, data_dir, "export_record"), export_dir)
        yield export_dir


def _import_into_store(
    spark: SparkSession, data_dir: str, target: str | None
) -> TableStore:
    store = open_target(spark, target)
    with _extract_export_files(spark, data_dir) as export_dir:
        import_exports(export_dir, store)
    return store


def csv_staging_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import the exports into an all-string staging table and add the trimmed key."""
    return (
        _import_into_store(spark, data_dir, target)
        .read("staging_request")
        .drop("file_name")
    )


def csv_import_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import the exports, then check each file's header and reconcile its record and row counts."""
    return _import_into_store(spark, data_dir, target).read("import_report")


def csv_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export records with too few or too many fields."""
    return find_field_count_mismatches(read_table(spark, data_dir, "export_record"))


def export_keys_missing_from_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report exported keys missing from staging and write their records to ``staging_repair``."""
    tables = read_tables(spark, data_dir, "export_record", "staging_request")
    with ScratchSpace(spark) as scratch:
        missing_df = scratch.save(staging.find_unstaged_records(*tables))
        repair_df = parse_records(missing_df.select("record_text"))
        open_target(spark, target).publish("staging_repair", repair_df)
        return materialize_result(
            missing_df.groupBy(source_key().alias("source_key")).agg(
                F.count("*").alias("source_records"),
                F.min("record_id").alias("first_record_id"),
            )
        )


def staging_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill missing staging rows from ``staging_repair`` and return the appended rows."""
    staging_df, repair_df = read_tables(
        spark, data_dir, "staging_request", "staging_repair"
    )
    store = open_target(spark, target)
    if not store.has("staging_request"):
        store.publish("staging_request", staging_df)
    return staging.backfill(store, repair_df)


def staging_snapshot_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the staging snapshot from a newer export and log new and changed records."""
    tables = read_tables(spark, data_dir, "export_record", "staging_request")
    return refresh_snapshot(*tables, open_target(spark, target))


def representative_subset(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Take a 20% sample stratified by month and agency, writing raw rows to ``staging_subset``."""
    sample_df = staging.representative_subset(
        read_table(spark, data_dir, "staging_request")
    )
    return staging.assign_strata(
        open_target(spark, target).publish("staging_subset", sample_df)
    )


def csv_to_report_end_to_end(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import, validate, normalize and audit exports, then report workload by agency and borough."""
    with _extract_export_files(spark, data_dir) as export_dir:
        return build_warehouse(spark, export_dir, target)
