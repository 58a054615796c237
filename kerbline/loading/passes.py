"""Batch validation, writes and commits shared by the loaders.

A batch is the unit of commit, not of Spark work. Pending rows are validated once, and many
consecutive batches are then normalized in one *pass*, with every written row tagged with its batch
number. A commit publishes the rows up to a batch in all tables, together with the load progress.
Small batches therefore cost no extra scans of staging or of the stored tables.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbline.functions.measures import any_of, total, integer_divide
from kerbline.functions.parsing import valid_id
from kerbline.loading.agencies import AGENCY_FIELDS
from kerbline.loading.batches import (
    get_rows_after_key,
    with_batch_no,
    assign_batches_by_key,
)
from kerbline.loading.normalize import is_valid_row, validate_rows, write_requests
from kerbline.loading.warehouse import Progress
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name
from kerbline.runtime.parallel import run_concurrently
from kerbline.runtime.scratch import ScratchSpace
from kerbline.runtime.sizing import is_small, repartition_for_parallelism
from kerbline.schema import STAGING_COLUMNS
from kerbline.sources.store import BATCH_NO, Part, TableStore

log = logging.getLogger(__name__)

# Maximum keys per pass, which bounds the work lost in a crash.
PASS_KEYS = 1_000_000_000
# Maximum batches per pass, which bounds the per-batch totals collected to the driver.
_PASS_BATCHES = 10_000
# Maximum commits per pass. Commits are sequential, so above this limit batches share a commit.
_PASS_COMMITS = 100
# Maximum batches whose first keys are sent to every task. Above this, rows are joined to the keys.
_SEARCHED_BATCHES = 100_000

# The key statistics that apply to nearly all keys.
_DEFAULT_KEY_STATS = {"copies": 1, "is_stored": False, "is_quarantined": False}
_REWRITTEN_TABLES = ("agency", "held_agency_name")

BeforeCommit = Callable[[int, int], None]


@dataclass(frozen=True)
class Batches:
    """Rows with their key statistics and batch number. The first ``count`` batches are loaded.

    After validation, a small ``summary`` provides the agencies, failed checks and totals without
    another scan of the rows.
    """

    rows: DataFrame
    count: int
    per_pass: int
    summary: DataFrame | None = None

    @classmethod
    def single(
        cls, pending: DataFrame, keys: DataFrame, scratch: ScratchSpace
    ) -> Batches:
        """Put all rows in one batch.

        Only keys with non-default statistics are joined, and they can often be broadcast.
        """
        key_stats = scratch.save_if_large(keys.where(_has_nondefault_key_stats()))
        rows = lookup_join(
            repartition_for_parallelism(pending),
            key_stats,
            "source_key",
            key_rows="copies",
        )
        rows = rows.fillna(_DEFAULT_KEY_STATS).withColumn(
            BATCH_NO, F.lit(1).cast("long")
        )
        return cls(rows, count=1, per_pass=1)

    @classmethod
    def numbered(
        cls,
        pending: DataFrame,
        keys: DataFrame,
        key_count: int,
        batch_keys: int,
        pass_keys: int,
        scratch: ScratchSpace,
    ) -> Batches:
        """Split the rows of the first pending ``keys`` into batches of ``batch_keys`` keys.

        ``keys`` must include ``key_position``. As in ``single``, only keys with non-default
        statistics are joined where practical, to avoid shuffling the raw rows.
        """
        batch_count = math.ceil(key_count / batch_keys)
        keys = keys.drop("key_count")
        if is_small(keys) or batch_count > _SEARCHED_BATCHES:
            keys = with_batch_no(keys, batch_keys)
            rows = lookup_join(
                repartition_for_parallelism(pending),
                keys,
                "source_key",
                "inner",
                key_rows="copies",
            )
        else:
            position = F.col("key_position")
            is_boundary = ((position - 1) % batch_keys == 0) | (position == key_count)
            lookup_keys = scratch.save(
                keys.where(is_boundary | _has_nondefault_key_stats())
            )
            last_key = lookup_keys.agg(F.max("source_key")).scalar()
            rows = cls.single(pending, lookup_keys.drop("key_position"), scratch).rows
            rows = rows.where(F.col("source_key") <= last_key)
            rows = assign_batches_by_key(rows, lookup_keys, batch_keys, batch_count)
        return cls(rows, batch_count, per_pass=batches_per_pass(batch_keys, pass_keys))

    def where(self, condition: Column) -> Batches:
        """Filter the rows. After validation, ``condition`` may only use the summary's columns."""
        summary = None if self.summary is None else self.summary.where(condition)
        return replace(self, rows=self.rows.where(condition), summary=summary)

    def before(self, batch_no: int) -> Batches:
        """Return the batches that precede ``batch_no``."""
        return replace(self.where(F.col(BATCH_NO) < batch_no), count=batch_no - 1)

    def screen(
        self,
        scratch: ScratchSpace,
        keep_rejected: bool = False,
        is_doubtful: Column | None = None,
    ) -> Batches:
        """Parse and validate the raw rows once, save them partitioned by pass, and summarize them.

        With ``keep_rejected``, a row that fails a check or matches ``is_doubtful`` retains its
        staged fields as ``raw`` and is flagged ``has_raw``. A single pass is partitioned by that
        flag instead, so these rows can be read without scanning the rest.
        """
        extra_cols = [
            "source_key",
            *_DEFAULT_KEY_STATS,
            BATCH_NO,
            self.pass_of_batch().alias("pass_no"),
        ]
        partition_cols = ["pass_no"] if self.count > self.per_pass else []
        if keep_rejected:
            has_raw = (
                ~is_valid_row()
                if is_doubtful is None
                else ~is_valid_row() | is_doubtful
            )
            raw = F.when(has_raw, F.struct(*STAGING_COLUMNS))
            extra_cols += [raw.alias("raw"), has_raw.alias("has_raw")]
            partition_cols = partition_cols or ["has_raw"]
        rows = scratch.save(
            validate_rows(self.rows, F.col("copies") > 1, *extra_cols), partition_cols
        )
        return replace(
            self, rows=rows, summary=scratch.save(_summarize_validation(rows))
        )

    def pass_of_batch(self) -> Column:
        """Return the zero-based pass number of a row's batch."""
        return integer_divide(F.col(BATCH_NO) - 1, self.per_pass)


def batches_per_pass(batch_keys: int, pass_keys: int) -> int:
    """Return the maximum number of batches in one pass."""
    return min(max(pass_keys // batch_keys, 1), _PASS_BATCHES)


def load_batches(
    store: TableStore,
    batches: Batches,
    scratch: ScratchSpace,
    side_writes: Mapping[str, Callable[[], Part]],
    before_commit: BeforeCommit | None = None,
) -> Progress:
    """Write each pass of validated batches, verify its request count and commit them in order.

    The batches contain only valid rows. Each of ``side_writes`` writes one table for all batches,
    concurrently with the first pass. Rows they quarantine also count as processed.
    """
    progress = Progress.from_store(store)
    parts: dict[str, Part] = {}

    def run_side_writes_and_get_totals(summary: DataFrame, pass_no: int) -> list[Row]:
        if pass_no == 0:
            parts.update(run_concurrently(store.spark, side_writes))
        if "quarantine" in parts:
            rejected = get_rows_after_key(store.read_batches(parts["quarantine"]), None)
            pass_rejects = rejected.where(batches.pass_of_batch() == pass_no)
            reject_counts = pass_rejects.select(
                "source_key", BATCH_NO, F.lit(1).alias("row_count")
            )
            summary = union_by_name([summary, reject_counts])
        return _compute_batch_totals(summary)

    for pass_no in range(math.ceil(batches.count / batches.per_pass)):
        current_pass = batches.where(F.col("pass_no") == pass_no)
        written_parts, totals = run_concurrently(
            store.spark,
            {
                "requests": partial(
                    write_requests, store, current_pass.rows.where(is_new()), scratch
                ),
                "totals": partial(
                    run_side_writes_and_get_totals, current_pass.summary, pass_no
                ),
            },
        ).values()
        parts |= written_parts
        store.require_rows(
            sum(batch.inserted for batch in totals), parts["service_request"]
        )

        batches_per_commit = math.ceil(len(totals) / _PASS_COMMITS)
        for position, (batch_no, last_key, processed, inserted) in enumerate(totals, 1):
            if before_commit:
                before_commit(batch_no, batches.count)
            progress = progress.after(last_key, processed, inserted)
            if position % batches_per_commit == 0 or position == len(totals):
                _commit(
                    store,
                    parts,
                    batch_no if batch_no < batches.count else None,
                    progress,
                )
                log.info(
                    "Committed up to batch %d of %d: %s",
                    batch_no,
                    batches.count,
                    progress,
                )
    return progress


def is_new() -> Column:
    """Return a predicate for valid rows whose key is not yet stored as a request."""
    return is_valid_row() & ~F.col("is_stored")


def _has_nondefault_key_stats() -> Column:
    return any_of(F.col(name) != value for name, value in _DEFAULT_KEY_STATS.items())


def _summarize_validation(rows: DataFrame) -> DataFrame:
    """Compute ``row_count`` by batch, failed checks, key flags and, for valid rows, agency.

    ``source_key`` is the maximum key of each group, or null for a group of invalid keys.
    """
    numeric_key = valid_id(F.col("source_key"))
    agency_cols = (
        F.when(is_valid_row(), F.col(name)).alias(name) for name in AGENCY_FIELDS
    )
    # Valid keys of equal length sort in numeric order, and a numeric max avoids sorting the rows.
    key_length = F.length(numeric_key.cast("string")).alias("digits")
    return (
        rows.groupBy(
            "pass_no",
            BATCH_NO,
            "reasons",
            "is_stored",
            "is_quarantined",
            *agency_cols,
            key_length,
        )
        .agg(
            F.count("*").alias("row_count"),
            F.max(numeric_key).cast("string").alias("source_key"),
        )
        .drop("digits")
    )


def _compute_batch_totals(summary: DataFrame) -> list[Row]:
    """Return the last key and the processed and inserted counts of each batch, in batch order.

    Only valid keys count. A valid row with a quarantined key was already counted as processed.
    """
    is_valid_key = F.isnotnull(valid_id(F.col("source_key")))
    is_processed = is_valid_key & ~F.col("is_quarantined").eqNullSafe(True)
    totals = summary.groupBy(BATCH_NO).agg(
        F.max(F.when(is_valid_key, F.col("source_key"))).alias("last_key"),
        total(F.when(is_processed, F.col("row_count"))).alias("processed"),
        total(F.when(is_new(), F.col("row_count"))).alias("inserted"),
    )
    return sorted(totals.collect(), key=lambda batch: batch[BATCH_NO])


def _commit(
    store: TableStore,
    parts: Mapping[str, Part],
    last_batch: int | None,
    progress: Progress,
) -> None:
    """Commit the parts up to ``last_batch`` (in full if None), together with the progress."""
    appended = {
        table: replace(part, last_batch=last_batch) for table, part in parts.items()
    }
    replaced = {
        table: appended.pop(table) for table in _REWRITTEN_TABLES if table in appended
    }
    store.commit(append=appended, replace=replaced, state=progress.as_state())
