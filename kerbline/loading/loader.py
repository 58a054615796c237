"""Resumable loaders from staging into a target's relational tables.

Each loader holds the target's writer lease while it runs and resumes solely from the target's
committed state. See :mod:`kerbline.loading.passes` for how batches are written.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.loading.agencies import collect_agency_names, build_agency_merge_plan
from kerbline.loading.batches import (
    BATCH_KEYS,
    count_keys,
    select_leading_keys,
    compute_key_stats,
    require_positive,
    get_rows_after_key,
    get_stored_keys,
    with_key_position,
)
from kerbline.loading.guards import find_first_violations, find_duplicate_members
from kerbline.loading.normalize import write_agencies
from kerbline.loading.passes import (
    PASS_KEYS,
    Batches,
    BeforeCommit,
    batches_per_pass,
    load_batches,
)
from kerbline.loading.quarantine import QUARANTINE_TABLES, load_with_quarantine
from kerbline.loading.warehouse import Progress, create_tables
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import Dimension
from kerbline.sources.store import BATCH_NO, TableStore

log = logging.getLogger(__name__)

# Every pass scans the staging keys, so even the strict loader's first pass covers several batches.
_FIRST_PASS_BATCHES = 4
# Later passes are capped at this multiple of the number of batches committed so far.
_PASS_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class StrictLoadResult:
    """Final progress of a strict load, with failure details if a batch was rejected."""

    progress: Progress
    batches_committed: int
    failed_batch_rows: int = 0
    failed_guards: tuple[str, ...] = ()


def load_staging(
    staging: DataFrame,
    store: TableStore,
    batch_keys: int | None = None,
    *,
    pass_keys: int = PASS_KEYS,
    before_commit: BeforeCommit | None = None,
) -> Progress:
    """Load all staged rows after the checkpoint and quarantine those that fail validation.

    For an empty target, the tables are created and every row is processed. Existing requests are
    skipped, never overwritten. The result does not depend on ``batch_keys`` (``None`` means one
    batch) or on restarts. Only valid keys advance the checkpoint, so a malformed key such as
    ``X9`` cannot move it past numeric keys that have yet to arrive.

    ``before_commit(batch_no, batches)`` is called after a batch is written but before it is
    committed; raising from the callback stops the load at that batch.
    """
    require_positive("batch_keys", batch_keys)
    with store.writing(), ScratchSpace(store.spark) as scratch:
        create_tables(store, *QUARANTINE_TABLES)
        checkpoint_key = Progress.from_store(store).last_source_key or None
        pending = get_rows_after_key(staging, checkpoint_key)
        keys = _compute_pending_key_stats(pending, store, checkpoint_key)
        if batch_keys is None:
            batches = Batches.single(pending, keys, scratch)
        else:
            keys = with_key_position(keys, scratch)
            key_count = count_keys(keys)
            batches = Batches.numbered(
                pending, keys, key_count, batch_keys, pass_keys, scratch
            )
        return load_with_quarantine(store, pending, batches, scratch, before_commit)


def load_late_rows(staging: DataFrame, store: TableStore) -> Progress:
    """Backfill missing requests at or before the checkpoint without advancing it.

    This covers late-arriving rows and quarantined rows that now pass validation, for example after
    an agency name conflict is resolved. Existing quarantine entries are kept as an audit trail.
    """
    with store.writing(), ScratchSpace(store.spark) as scratch:
        create_tables(store, *QUARANTINE_TABLES)
        checkpoint_key = Progress.from_store(store).last_source_key
        candidates = get_rows_after_key(staging, "").where(
            F.col("source_key") <= checkpoint_key
        )
        batches = Batches.single(
            candidates, _compute_pending_key_stats(candidates, store, ""), scratch
        )
        return load_with_quarantine(
            store, candidates, batches.where(~F.col("is_stored")), scratch
        )


def load_remaining(staging: DataFrame, store: TableStore) -> Progress:
    """Load or quarantine every row not yet accounted for in the target, regardless of its key.

    ``staging`` must still contain the rows from earlier loads. A new row with an already loaded
    key is quarantined as a duplicate, and the existing request is left unchanged.
    """
    with store.writing(), ScratchSpace(store.spark) as scratch:
        create_tables(store, *QUARANTINE_TABLES)
        rows = get_rows_after_key(staging, None)
        is_processed = (F.col("copies") == 1) & (
            F.col("is_stored") | F.col("is_quarantined")
        )
        batches = Batches.single(
            rows, _compute_pending_key_stats(rows, store, None), scratch
        ).where(~is_processed)
        return load_with_quarantine(
            store, rows, batches, scratch, holds_loaded_rows=True
        )


def load_until_error(
    staging: DataFrame,
    store: TableStore,
    max_batches: int | None = None,
    batch_keys: int = BATCH_KEYS,
    *,
    pass_keys: int = PASS_KEYS,
) -> StrictLoadResult:
    """Commit up to ``max_batches`` batches, stopping at the first that violates a guard.

    A whole batch is rejected if a row fails validation, an agency code has conflicting names, or
    a new request matches multiple stored categories or locations. Nothing from that batch is
    written, and earlier batches stay committed. Passes start small and grow, so the work wasted
    beyond a rejected batch is proportional to the amount loaded.
    """
    require_positive("max_batches", max_batches)
    require_positive("batch_keys", batch_keys)
    with store.writing(), ScratchSpace(store.spark) as shared_scratch:
        create_tables(store, *QUARANTINE_TABLES)
        duplicates = find_duplicate_members(store, shared_scratch)
        committed = 0
        while True:
            remaining = math.inf if max_batches is None else max_batches - committed
            target_batches = _PASS_GROWTH_FACTOR * committed or _FIRST_PASS_BATCHES
            batch_count = min(
                target_batches, batches_per_pass(batch_keys, pass_keys), remaining
            )
            with ScratchSpace(store.spark) as scratch:
                result, has_more = _run_strict_pass(
                    staging, store, batch_count, batch_keys, duplicates, scratch
                )
            committed += result.batches_committed
            if result.failed_guards or not has_more or committed == max_batches:
                return replace(result, batches_committed=committed)


def _run_strict_pass(
    staging: DataFrame,
    store: TableStore,
    batch_count: int,
    batch_keys: int,
    duplicates: Mapping[Dimension, DataFrame],
    scratch: ScratchSpace,
) -> tuple[StrictLoadResult, bool]:
    """Load up to ``batch_count`` batches until a violation, and report whether more keys follow."""
    checkpoint_key = Progress.from_store(store).last_source_key
    pending = get_rows_after_key(staging, checkpoint_key)
    leading = select_leading_keys(
        pending,
        batch_count * batch_keys,
        scratch,
        **_read_key_sets(store, checkpoint_key),
    )
    # A duplicate key always stops the load, so later batches do not need validation.
    leading = leading.through_first_repeat(batch_keys)
    in_range = pending.where(leading.in_range)
    batches = Batches.numbered(
        in_range,
        leading.keys,
        leading.count,
        batch_keys,
        batch_count * batch_keys,
        scratch,
    ).screen(scratch)

    failed_rows, guards = 0, ()
    if violations := find_first_violations(batches, store, duplicates):
        failed_batch = min(violations.values())
        guards = tuple(
            sorted(guard for guard in violations if violations[guard] == failed_batch)
        )
        failed_summary = batches.summary.where(F.col(BATCH_NO) == failed_batch)
        [failed_rows] = failed_summary.agg(F.sum("row_count")).first()
        batches = batches.before(failed_batch)
        log.warning("A batch of %d rows breaks: %s", failed_rows, ", ".join(guards))

    merge_plan = build_agency_merge_plan(
        collect_agency_names(batches.summary, store.read("agency"))
    )
    side_writes = {"agency": partial(write_agencies, store, merge_plan)}
    progress = load_batches(store, batches, scratch, side_writes)
    return (
        StrictLoadResult(progress, batches.count, failed_rows, guards),
        leading.has_more,
    )


def _compute_pending_key_stats(
    pending: DataFrame, store: TableStore, after_key: str | None
) -> DataFrame:
    """Return each pending key's row count and whether it is already stored or quarantined."""
    return compute_key_stats(pending, **_read_key_sets(store, after_key))


def _read_key_sets(store: TableStore, after_key: str | None) -> dict[str, DataFrame]:
    return {
        "is_stored": get_stored_keys(store.read("service_request"), after_key or ""),
        "is_quarantined": get_rows_after_key(store.read("quarantine"), after_key),
    }
