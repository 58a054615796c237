"""Load validated batches, quarantining rejected rows and conflicting agency names."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import match_key
from kerbline.loading.agencies import (
    AGENCY_FIELDS,
    NAME_CONFLICT,
    get_accepted_agencies,
    collect_agency_names,
    build_agency_merge_plan,
    with_name_check,
)
from kerbline.loading.batches import get_rows_after_key
from kerbline.loading.normalize import conform_to_schema, is_valid_row, write_agencies
from kerbline.loading.passes import Batches, BeforeCommit, load_batches
from kerbline.loading.warehouse import Progress
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name
from kerbline.raw.rules import failed_checks, with_parsed
from kerbline.raw.typed import checked_fields, standard_agency_name
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import REQUEST_DETAILS, STAGING_COLUMNS
from kerbline.sources.store import BATCH_NO, Part, TableStore

QUARANTINE_TABLES = ("quarantine", "held_agency_name")

# Maximum stored agencies to inline in an IN list. Above this, name-conflict rows are re-read.
_LISTED_AGENCIES = 1000
# The source key with its statistics and batch number, which are constant across the key's rows.
_KEY_COLUMNS = ("source_key", "copies", "is_stored", BATCH_NO)


def load_with_quarantine(
    store: TableStore,
    pending: DataFrame,
    batches: Batches,
    scratch: ScratchSpace,
    before_commit: BeforeCommit | None = None,
    holds_loaded_rows: bool = False,
) -> Progress:
    """Validate and load the ``batches`` of raw ``pending`` rows, quarantining rejected rows.

    Agency names are resolved across all batches first, so batch size cannot affect the result.
    Rejected rows already in quarantine, matched on content and number of duplicates, are not
    added or counted again. With ``holds_loaded_rows``, one row per stored key is assumed to be
    the one already loaded and is also excluded.
    """
    may_conflict = _lacks_stored_name(store.read("agency"))
    batches = batches.screen(scratch, keep_rejected=True, is_doubtful=may_conflict)
    if not batches.summary.isEmpty():
        # Include previously held names, since a restarted load no longer sees their source rows.
        held_names = store.read("held_agency_name").withColumns(
            {BATCH_NO: F.lit(0), "row_count": F.lit(1)}
        )
        agency_rows = union_by_name(
            [
                batches.summary.where(is_valid_row()).select(held_names.columns),
                held_names,
            ]
        )
        names = scratch.save(collect_agency_names(agency_rows, store.read("agency")))
        merge_plan = scratch.save(build_agency_merge_plan(names))
        validated = with_name_check(batches.rows, merge_plan)
        summary = with_name_check(batches.summary, merge_plan)

        def write_rejected_rows() -> Part:
            failed = validated.where(~is_valid_row())
            rejected = failed.where("has_raw").select("raw.*", *_KEY_COLUMNS)
            if may_conflict is None:
                rejected = union_by_name(
                    [
                        rejected,
                        _read_name_conflict_rows(pending, failed, merge_plan, scratch),
                    ]
                )
            rejected = _find_new_rejects(store, rejected, failed, scratch)
            if holds_loaded_rows:
                rejected = _exclude_loaded_rows(scratch.save(rejected), store)
            return store.write("quarantine", _with_rejection_reasons(rejected))

        side_writes = {
            "agency": partial(write_agencies, store, merge_plan),
            "held_agency_name": partial(
                _write_conflicting_names, store, names, merge_plan
            ),
            "quarantine": write_rejected_rows,
        }
        valid_batches = replace(batches, rows=validated, summary=summary).where(
            is_valid_row()
        )
        load_batches(store, valid_batches, scratch, side_writes, before_commit)
    _standardize_agency_names(store)
    return Progress.from_store(store)


def _lacks_stored_name(stored: DataFrame) -> Column | None:
    """Return a predicate for raw rows whose agency code and name match no stored agency.

    Only these rows can have a name conflict. Return None if there are too many stored agencies
    for an IN list, or none at all, in which case the predicate would match every row.
    """
    empty = stored.limit(0).withColumn(BATCH_NO, F.lit(0))
    accepted = get_accepted_agencies(
        build_agency_merge_plan(collect_agency_names(empty, stored))
    )
    match_keys = accepted.select(match_key(AGENCY_FIELDS)).take(_LISTED_AGENCIES + 1)
    if not 0 < len(match_keys) <= _LISTED_AGENCIES:
        return None
    fields = checked_fields()
    return ~match_key(fields[name] for name in AGENCY_FIELDS).isin(
        [key for (key,) in match_keys]
    )


def _standardize_agency_names(store: TableStore) -> None:
    """Standardize stored agency names, skipping the write if they are already standard."""
    agencies = store.read("agency")
    standard_name = standard_agency_name(F.col("agency_code"), F.col("agency_name"))
    if not agencies.where(standard_name != F.col("agency_name")).isEmpty():
        corrected = agencies.withColumn("agency_name", standard_name).withColumn(
            BATCH_NO, F.lit(0)
        )
        store.commit(
            replace={
                "agency": store.write("agency", conform_to_schema(corrected, "agency"))
            }
        )


def _write_conflicting_names(
    store: TableStore, names: DataFrame, roster: DataFrame
) -> Part:
    """Write the conflicting names of held agency codes for manual review."""
    held_keys = roster.where(F.col("outcome") == "held").select("agency_key")
    held_names = lookup_join(names, held_keys, "agency_key", "left_semi")
    first_commit_rows = held_names.withColumn(BATCH_NO, F.lit(0))
    return store.write(
        "held_agency_name", conform_to_schema(first_commit_rows, "held_agency_name")
    )


def _read_name_conflict_rows(
    pending: DataFrame, failed: DataFrame, roster: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Re-read from staging the ``failed`` rows whose raw fields validation did not retain.

    Rows are filtered by the agency merge plan (``roster``) before the join on source key, so no
    loaded row is shuffled in full.
    """
    keys = scratch.save(failed.where(~F.col("has_raw")).select(*_KEY_COLUMNS))
    fields = checked_fields()
    agency_rows = pending.select(
        "source_key",
        F.struct(*STAGING_COLUMNS).alias("raw"),
        *(fields[name].alias(name) for name in AGENCY_FIELDS),
        F.lit("").alias("reasons"),
    )
    candidates = with_name_check(agency_rows, roster).where(~is_valid_row())
    conflicts = lookup_join(candidates, keys, "source_key", "inner", key_rows="copies")
    return conflicts.select("raw.*", *_KEY_COLUMNS)


def _find_new_rejects(
    store: TableStore, rejected: DataFrame, failed: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the raw ``rejected`` rows not yet quarantined; ``failed`` is their validated form."""
    already_quarantined = failed.where("is_quarantined").select(*_KEY_COLUMNS)
    if store.parts("quarantine") and not already_quarantined.isEmpty():
        keys = scratch.save(already_quarantined.distinct())
        existing = lookup_join(
            get_rows_after_key(store.read("quarantine"), None),
            keys,
            "source_key",
            "inner",
        )
        rejected = rejected.exceptAll(existing.select(rejected.columns))
    return rejected.hint("rebalance")


def _exclude_loaded_rows(rejected: DataFrame, store: TableStore) -> DataFrame:
    """Drop one row per stored key, preferring a valid row that matches the stored request."""
    stored_key_rows = rejected.where("is_stored")
    if stored_key_rows.isEmpty():
        return rejected
    fields = checked_fields()
    candidates = with_parsed(stored_key_rows).select(
        "request_id",
        F.struct(*rejected.columns).alias("row"),
        (failed_checks(F.lit(False)) == "").alias("passes"),
        F.struct(*(fields[name].alias(name) for name in REQUEST_DETAILS)).alias(
            "staged"
        ),
    )
    stored = store.read("service_request").select(
        "request_id", F.struct(*REQUEST_DETAILS).alias("stored")
    )
    match_rank = F.struct("passes", F.col("staged").eqNullSafe(F.col("stored")), "row")
    by_request = lookup_join(candidates, stored, "request_id").groupBy("request_id")
    return rejected.exceptAll(
        by_request.agg(F.max(match_rank).alias("best")).select("best.row.*")
    )


def _with_rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Add ``reasons`` and select the quarantine columns.

    A rejected row that passes every check must have had an agency name conflict.
    """
    reasons = (
        F.when(is_valid_row(), NAME_CONFLICT)
        .otherwise(F.col("reasons"))
        .alias("reasons")
    )
    validated = with_parsed(rejected).withColumn(
        "reasons", failed_checks(F.col("copies") > 1)
    )
    return validated.select(*STAGING_COLUMNS, reasons, BATCH_NO)
