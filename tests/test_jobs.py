"""Tests for the output tables and idempotency of jobs that write to a target."""

from collections import Counter
from pathlib import Path

import pytest

from kerbline.errors import ReconciliationError
from kerbline.loading import maintenance
from kerbline.plans import audits, checks, ingest, loads, reports
from kerbline.quality.audits import require_integrity
from kerbline.reports.exports import export_flat_requests
from kerbline.schema import STAGING_COLUMNS
from kerbline.sources.store import TableStore
from kerbline.sources.tables import read_relational, read_table, read_tables
from tests.support.rows import to_tuples


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def staged(spark, awkward):
    return Counter(to_tuples(read_table(spark, awkward, "staging_request")))


def count_raw_rows(spark, target, table_name):
    return Counter(
        to_tuples(TableStore(spark, target).read(table_name), *STAGING_COLUMNS)
    )


def test_backfill_is_idempotent(spark, awkward, staged, target):
    appended = Counter(to_tuples(ingest.staging_backfill(spark, awkward, target)))
    assert appended
    assert ingest.staging_backfill(spark, awkward, target).isEmpty()
    assert count_raw_rows(spark, target, "staging_request") == staged + appended


def test_valid_and_quarantined_rows_reconcile_with_staging(
    spark, awkward, staged, target
):
    checks.staging_quarantine(spark, awkward, target)
    valid_rows = count_raw_rows(spark, target, "checked_staging")
    assert (
        valid_rows
        and valid_rows + count_raw_rows(spark, target, "staging_quarantine") == staged
    )


def test_missing_records_are_written_to_repair_table(spark, awkward, target):
    missing_df = ingest.export_keys_missing_from_staging(spark, awkward, target)
    repair_rows = count_raw_rows(spark, target, "staging_repair")
    key_counts = Counter(row[0].strip(" ") for row in repair_rows.elements())
    assert key_counts and key_counts == dict(
        to_tuples(missing_df, "source_key", "source_records")
    )


def test_missed_staging_rows_are_written_unchanged(spark, awkward, staged, target):
    missed_counts = to_tuples(audits.rows_below_checkpoint(spark, awkward, target))
    written_rows = count_raw_rows(spark, target, "staging_missed")
    assert written_rows <= staged
    assert written_rows.total() == sum(count for _, count in missed_counts) > 0


@pytest.mark.parametrize(
    ("table", "merge"),
    [
        ("problem_category", maintenance.merge_categories),
        ("incident_location", maintenance.merge_locations),
        ("agency", maintenance.upsert_agencies),
    ],
)
def test_dimension_merge_is_idempotent(spark, awkward, store, table, merge):
    staging_df, existing_df = read_tables(spark, awkward, "staging_request", table)
    first_run_df = merge(staging_df, existing_df, store).select(existing_df.columns)
    second_run_rows = to_tuples(merge(staging_df, existing_df, store))
    assert Counter(row[:-1] for row in second_run_rows) == Counter(
        to_tuples(first_run_df)
    )
    assert {row[-1] for row in second_run_rows} <= {False, "unchanged"}


def test_conflicting_agency_names_are_reported_and_not_upserted(spark, awkward, target):
    merged_df = loads.agency_dimension_upsert(spark, awkward, target)
    conflicts_df = TableStore(spark, target).read("agency_name_conflict")
    assert ("TWO", 2, None) in to_tuples(
        conflicts_df, "agency_code", "name_count", "stored_name"
    )
    assert ("TWO",) not in to_tuples(merged_df, "agency_code")


def test_dimension_dedup_removes_all_duplicates(spark, awkward, target):
    assert not loads.dimension_dedup_repoint(spark, awkward, target).isEmpty()
    assert audits.duplicate_categories(spark, target).isEmpty()
    assert audits.duplicate_locations(spark, target).isEmpty()
    assert loads.dimension_dedup_repoint(spark, target, target).isEmpty()


def test_flat_export_is_partitioned_by_year_and_overwritten(spark, awkward, target):
    first_run_df = reports.denormalized_request_export(spark, awkward, target)
    second_run_df = reports.denormalized_request_export(spark, awkward, target)
    assert second_run_df.count() == first_run_df.count()
    partition_dirs = {Path(file).parent.name for file in second_run_df.inputFiles()}
    assert partition_dirs == {f"request_year={year}" for year in (2019, 2020, 2021)}


def test_export_with_duplicate_requests_is_not_published(spark, awkward, store):
    tables = read_relational(spark, awkward)
    tables["agency"] = tables["agency"].union(tables["agency"])
    with pytest.raises(ReconciliationError):
        export_flat_requests(tables, store)
    assert not store.has("flat_request")


def test_integrity_error_identifies_violated_keys(spark, awkward):
    with pytest.raises(ReconciliationError, match="service_request.agency_code"):
        require_integrity(read_relational(spark, awkward))
