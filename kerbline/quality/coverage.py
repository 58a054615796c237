"""Reconciliation of stored requests against their source staging snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import any_of, month_start
from kerbline.functions.parsing import source_key, valid_id, valid_time
from kerbline.functions.text import cleaned, is_blank, label
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name, filter_without_pushdown
from kerbline.raw.rules import with_parsed


def find_unloaded_rows(staging: DataFrame, requests: DataFrame) -> DataFrame:
    """Return staging rows with a valid key not in ``requests``, adding it as ``request_id``."""
    with_ids = staging.withColumn("request_id", valid_id(source_key()))
    loaded_ids = requests.select("request_id")
    return lookup_join(
        with_ids.where(F.isnotnull("request_id")), loaded_ids, "request_id", "left_anti"
    )


def find_skipped_rows(
    staging: DataFrame, requests: DataFrame, checkpoint_key: str
) -> DataFrame:
    """Return the raw rows of unloaded requests with keys at or below ``checkpoint_key``."""
    up_to_checkpoint = staging.where(source_key() <= checkpoint_key)
    return find_unloaded_rows(up_to_checkpoint, requests).select(staging.columns)


def coverage_by_month(staging: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the percentage of staged requests that have been loaded, per creation month.

    Each key is counted once, in the month of its earliest valid creation date.
    """
    has_valid_id = F.isnotnull("request_id")
    staged_months = with_parsed(staging).select(
        "request_id",
        F.when(has_valid_id, month_start("created_at")).alias("request_month"),
    )
    loaded_ids = requests.select("request_id", F.lit(True).alias("is_stored"))
    staged_count = F.count("*")
    loaded_count = F.count("is_stored")
    return (
        union_by_name([staged_months, loaded_ids])
        .groupBy("request_id")
        .agg(
            F.min("request_month").alias("request_month"),
            F.max("is_stored").alias("is_stored"),
        )
        .where(F.isnotnull("request_month"))
        .groupBy("request_month")
        .agg(
            staged_count.alias("staged_requests"),
            loaded_count.alias("loaded_requests"),
            (100 * loaded_count / staged_count).alias("pct_loaded"),
        )
    )


def drifted_requests(staging: DataFrame, requests: DataFrame) -> DataFrame:
    """Return stored requests whose agency, status, channel or closed date differs in staging.

    Only keys with exactly one staging row are compared. The loader is insert-only, so it never
    applies these changes. An unparseable closed date in staging does not count as a change.
    """
    tracked_fields = F.struct("agency", "status", "channel_type", "closed_date")
    unique_staged = (
        staging.groupBy(valid_id(source_key()).alias("request_id"))
        .agg(F.count("*").alias("copies"), F.first(tracked_fields).alias("staged"))
        .where(F.col("copies") == 1)
    )

    def has_changed(stored_column: str, staged_column: str) -> Column:
        return ~label(stored_column).eqNullSafe(label(f"staged.{staged_column}"))

    staged_closed_date = F.col("staged_closed_date")
    is_valid_or_blank = staged_closed_date.isNotNull() | is_blank("staged.closed_date")
    change_flags = {
        "agency_changed": has_changed("agency_code", "agency"),
        "status_changed": has_changed("status", "status"),
        "channel_changed": has_changed("submission_channel", "channel_type"),
        "closed_changed": is_valid_or_blank
        & ~staged_closed_date.eqNullSafe(F.col("closed_date")),
    }
    # Force a sort-merge join: both sides grow with the data, even if narrow rows look small to the planner.
    compared = (
        requests.join(unique_staged.hint("shuffle_merge"), "request_id")
        .withColumn("staged_closed_date", valid_time(F.trim("staged.closed_date")))
        .select(
            "request_id",
            *(flag.alias(name) for name, flag in change_flags.items()),
            cleaned("status").alias("stored_status"),
            cleaned("staged.status").alias("staged_status"),
            F.col("closed_date").alias("stored_closed_date"),
            staged_closed_date,
        )
    )
    return filter_without_pushdown(compared, any_of(map(F.col, change_flags)))
