"""Jobs that load staging into the relational tables, plus entry points for individual steps."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.loading import agencies, batches, guards, maintenance
from kerbline.loading.loader import load_late_rows, load_staging, load_until_error
from kerbline.loading.warehouse import (
    Progress,
    open_seeded_target,
    read_relational_tables,
)
from kerbline.raw import typed
from kerbline.reports.star import denormalize_requests
from kerbline.runtime.literal import literal_table
from kerbline.schema import CATEGORY, LOCATION, REQUEST_DETAILS, SCHEMAS
from kerbline.sources.store import TableStore, open_target
from kerbline.sources.tables import read_staging, read_tables

_MATCHED_TABLES = (
    "staging_request",
    "service_request",
    "problem_category",
    "incident_location",
)


def relational_initial_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalize all staging rows into four new tables and return the denormalized view."""
    store = open_target(spark, target)
    load_staging(read_staging(spark, data_dir), store)
    return denormalize_requests(read_relational_tables(store)).select(
        *("request_id", "agency_code", "agency_name"),
        *("category_id", *CATEGORY.fields),
        *("location_id", *LOCATION.fields),
        *REQUEST_DETAILS,
    )


def relational_incremental_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_keys: int | None = None,
) -> DataFrame:
    """Load all staging rows after the checkpoint key and return the inserted requests."""
    store = open_seeded_target(spark, data_dir, target)
    start_version = store.version
    load_staging(read_staging(spark, data_dir), store, batch_keys)
    return store.read("service_request", since=start_version)


def catch_up_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill missing requests with keys below the checkpoint and return them."""
    store = open_seeded_target(spark, data_dir, target)
    start_version = store.version
    load_late_rows(read_staging(spark, data_dir), store)
    return store.read("service_request", since=start_version)


def batch_load_until_error(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Commit 50,000-key batches until one fails validation, and return the load progress."""
    store = open_seeded_target(spark, data_dir, target)
    result = load_until_error(read_staging(spark, data_dir), store, max_batches)
    return literal_table(
        spark,
        [
            (
                *astuple(result.progress),
                result.batches_committed,
                result.failed_batch_rows,
            )
        ],
        f"{SCHEMAS['load_progress'].toDDL()}, batches_committed long, failed_batch_rows long",
    )


class _SimulatedInterruption(Exception):
    """Raised to abort the first run of the crash recovery simulation."""


def _interrupt_midway(batch_no: int, batch_count: int) -> None:
    if batch_no > batch_count // 2:
        raise _SimulatedInterruption


def load_restart_after_stop(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate a crash between a batch's write and its commit, then restart the load.

    Returns the final progress with the request table's row count and distinct id count.
    """
    staging = read_staging(spark, data_dir)
    batch_keys = staging.count() // 4 + 1
    interrupted_store = open_seeded_target(spark, data_dir, target)
    with suppress(_SimulatedInterruption):
        load_staging(
            staging, interrupted_store, batch_keys, before_commit=_interrupt_midway
        )

    restarted_store = TableStore(spark, str(interrupted_store.folder))
    progress = load_staging(staging, restarted_store)
    return restarted_store.read("service_request").agg(
        *(
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in zip(SCHEMAS["load_progress"], astuple(progress))
        ),
        F.count("*").alias("request_rows"),
        F.count_distinct("request_id").alias("distinct_request_ids"),
    )


def typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every staging row to a typed request, flagging failed conversions."""
    return typed.typed_requests(read_staging(spark, data_dir))


def next_key_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows for the next 50,000 keys after the checkpoint."""
    checkpoint_key = Progress.from_folder(spark, data_dir).last_source_key
    return batches.get_next_batch(read_staging(spark, data_dir), checkpoint_key)


def load_progress_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected checkpoint and counters after each remaining batch."""
    tables = read_tables(spark, data_dir, "staging_request", "service_request")
    return batches.compute_batch_checkpoints(
        *tables, Progress.from_folder(spark, data_dir)
    )


def agency_dimension_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert canonical names and unambiguous new codes, and return the agency dimension."""
    tables = read_tables(spark, data_dir, "staging_request", "agency")
    return maintenance.upsert_agencies(*tables, open_target(spark, target))


def agency_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agency codes with more than one name across staging and the stored table."""
    tables = read_tables(spark, data_dir, "staging_request", "agency")
    return agencies.find_name_conflicts(agencies.build_staged_merge_plan(*tables))


def category_dimension_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new (problem, detail) pairs from staging and return the category dimension."""
    tables = read_tables(spark, data_dir, "staging_request", "problem_category")
    return maintenance.merge_categories(*tables, open_target(spark, target))


def location_dimension_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new locations from staging and return the location dimension."""
    tables = read_tables(spark, data_dir, "staging_request", "incident_location")
    return maintenance.merge_locations(*tables, open_target(spark, target))


def new_request_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored category and location ids for each staged request not yet loaded."""
    return guards.match_stored_dimensions(
        *read_tables(spark, data_dir, *_MATCHED_TABLES)
    ).drop("matches")


def request_mapping_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether joining new requests to the stored dimensions would drop or duplicate rows."""
    matched = guards.match_stored_dimensions(
        *read_tables(spark, data_dir, *_MATCHED_TABLES)
    )
    return guards.summarize_join_cardinality(matched)


def dimension_dedup_repoint(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate categories and locations, and return requests with remapped foreign keys."""
    table_names = ("service_request", "problem_category", "incident_location")
    tables = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    return maintenance.deduplicate_dimensions(tables, open_target(spark, target))
