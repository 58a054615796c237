"""Split staging data into batches of consecutive keys.

Keys are sorted lexicographically, so ``10`` comes before ``9``. A batch contains a set of distinct
keys and all of their rows, so rows with a duplicate key are never split across batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import integer_divide
from kerbline.functions.parsing import source_key, valid_id
from kerbline.loading.warehouse import Progress
from kerbline.operators.joins import lookup_join
from kerbline.operators.numbering import with_global_row_number, with_running_totals
from kerbline.operators.shaping import union_by_name
from kerbline.runtime.scratch import ScratchSpace, materialize_result
from kerbline.schema import MODELLED_COLUMNS, STAGED_KEY
from kerbline.sources.store import BATCH_NO

BATCH_KEYS = 50_000

# Number of hash buckets sampled to estimate a batch boundary, and the minimum total bucket count.
_SAMPLED_BUCKETS = 256
_MIN_BUCKETS = 16 * _SAMPLED_BUCKETS


def require_positive(name: str, value: int | None) -> None:
    """Raise ``ValueError`` if a size or count is less than 1. ``None`` means no limit."""
    if value is not None and value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


def get_rows_after_key(staging: DataFrame, checkpoint_key: str | None) -> DataFrame:
    """Add ``source_key`` and return the rows after ``checkpoint_key``, or all rows if ``None``."""
    has_staged_key = STAGED_KEY in staging.columns
    key = F.col(STAGED_KEY) if has_staged_key else F.coalesce(source_key(), F.lit(""))
    keyed = staging.withColumn("source_key", key)
    return (
        keyed
        if checkpoint_key is None
        else keyed.where(F.col("source_key") > checkpoint_key)
    )


def get_stored_keys(requests: DataFrame, checkpoint_key: str) -> DataFrame:
    """Return the stored request ids that sort after ``checkpoint_key``, as string keys."""
    keys = requests.select(F.col("request_id").cast("string").alias("source_key"))
    return keys.where(F.col("source_key") > checkpoint_key)


def compute_key_stats(pending: DataFrame, **key_sets: DataFrame) -> DataFrame:
    """Return each pending key's row count (``copies``) and a membership flag per key set.

    Uses a single aggregation over the keys instead of one join per key set.
    """
    dfs = [pending.select("source_key", F.lit(1).alias("copies"))]
    dfs += [
        keys.select("source_key", F.lit(True).alias(flag))
        for flag, keys in key_sets.items()
    ]
    return (
        union_by_name(dfs)
        .groupBy("source_key")
        .agg(
            F.count("copies").alias("copies"),
            *((F.count(flag) > 0).alias(flag) for flag in key_sets),
        )
        .where(F.col("copies") > 0)
    )


def with_key_position(keys: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add each distinct key's lexicographic ``key_position``, from 1 to ``key_count``."""
    return with_global_row_number(
        keys, "source_key", "key_position", scratch, count_as="key_count"
    )


def count_keys(numbered_keys: DataFrame) -> int:
    """Read the total key count from a single row of :func:`with_key_position` output."""
    first_row = numbered_keys.select("key_count").first()
    return first_row.key_count if first_row else 0


def with_batch_no(numbered: DataFrame, batch_keys: int) -> DataFrame:
    """Assign a 1-based ``batch_no`` to each group of ``batch_keys`` consecutive key positions."""
    return numbered.withColumn(
        BATCH_NO, integer_divide(F.col("key_position") - 1, batch_keys) + 1
    )


def assign_batches_by_key(
    rows: DataFrame, numbered_keys: DataFrame, batch_keys: int, batch_count: int
) -> DataFrame:
    """Add ``batch_no`` to ``rows`` from each key's position, without shuffling the rows.

    Each batch is a key range, so it is found by binary search over the batch start keys.
    """
    offset = F.col("key_position") - 1
    boundaries = (
        numbered_keys.where((offset > 0) & (offset % batch_keys == 0))
        .agg(F.sort_array(F.collect_list("source_key")))
        .scalar()
    )
    rows = rows.withColumn(BATCH_NO, F.lit(1))
    for power in reversed(range((batch_count - 1).bit_length())):
        candidate = F.col(BATCH_NO) + 2**power
        can_advance = F.get(boundaries, candidate - 2) <= F.col("source_key")
        rows = rows.withColumn(
            BATCH_NO, F.when(can_advance, candidate).otherwise(F.col(BATCH_NO))
        )
    return rows.withColumn(BATCH_NO, F.col(BATCH_NO).cast("long"))


@dataclass(frozen=True)
class LeadingKeys:
    """The first ``count`` pending ``keys``, with a range filter that may match a few extra keys."""

    keys: DataFrame
    count: int
    in_range: Column
    has_more: bool

    def through_first_repeat(self, batch_keys: int) -> LeadingKeys:
        """Truncate the keys after the first batch that contains a duplicate key, if any."""
        [position] = (
            self.keys.where(F.col("copies") > 1).agg(F.min("key_position")).first()
        )
        end = math.ceil(position / batch_keys) * batch_keys if position else self.count
        if end >= self.count:
            return self
        keys = self.keys.where(F.col("key_position") <= end)
        return replace(self, keys=keys, count=end, has_more=True)


def select_leading_keys(
    pending: DataFrame, limit: int, scratch: ScratchSpace, **key_sets: DataFrame
) -> LeadingKeys:
    """Return up to ``limit`` smallest keys with their positions and :func:`compute_key_stats`.

    One scan of the keys estimates an upper bound slightly beyond them. Only keys up to that bound
    are shuffled, sorted and saved, so the cost does not grow with the remaining backlog.
    """
    target_count = limit
    while True:
        upper_bound = _key_beyond(pending, target_count)
        in_range = (
            F.lit(True) if upper_bound is None else F.col("source_key") <= upper_bound
        )
        pruned_sets = {flag: keys.where(in_range) for flag, keys in key_sets.items()}
        keys = with_key_position(
            compute_key_stats(pending.where(in_range), **pruned_sets), scratch
        )
        key_count = count_keys(keys)
        if upper_bound is None or key_count > limit:
            leading_keys = keys.where(F.col("key_position") <= limit)
            return LeadingKeys(
                leading_keys, min(key_count, limit), in_range, key_count > limit
            )
        target_count *= 2


def _key_beyond(pending: DataFrame, count: int) -> str | None:
    """Return a key very likely preceded by over ``count`` distinct keys, or None if too few exist.

    Keys are hashed into ``c`` buckets. A bucket has none of the first ``n`` keys with probability
    ``exp(-n / c)``, so the minimum keys of a few buckets estimate rank regardless of duplicates.
    """
    num_buckets = max(count, _MIN_BUCKETS)
    bucket_min_keys = (
        pending.withColumn(
            "class", F.pmod(F.xxhash64("source_key"), F.lit(num_buckets))
        )
        .where(F.col("class") < _SAMPLED_BUCKETS)
        .groupBy("class")
        .agg(F.min("source_key"))
    )
    keys = sorted(key for _, key in bucket_min_keys.collect())
    expected_buckets = _SAMPLED_BUCKETS * -math.expm1(-count / num_buckets)
    bound_index = math.ceil(expected_buckets + 2 * math.sqrt(expected_buckets)) + 4
    return keys[bound_index] if bound_index < len(keys) else None


def get_next_batch(
    staging: DataFrame, checkpoint_key: str, batch_keys: int = BATCH_KEYS
) -> DataFrame:
    """Return the raw rows of the next batch after ``checkpoint_key``, with ``key_position``."""
    require_positive("batch_keys", batch_keys)
    pending = get_rows_after_key(staging, checkpoint_key).select(
        "source_key", *MODELLED_COLUMNS
    )
    leading = select_leading_keys(
        pending, batch_keys, ScratchSpace(staging.sparkSession)
    )
    batch = lookup_join(
        pending.where(leading.in_range), leading.keys, "source_key", "inner", "copies"
    )
    return batch.select("source_key", "key_position", *MODELLED_COLUMNS)


def compute_batch_checkpoints(
    staging: DataFrame,
    requests: DataFrame,
    progress: Progress,
    batch_keys: int = BATCH_KEYS,
) -> DataFrame:
    """Compute the expected checkpoint and counters after each remaining batch of valid keys.

    A request that is already stored counts as processed, but not as inserted.
    """
    require_positive("batch_keys", batch_keys)
    checkpoint_key = progress.last_source_key
    pending = get_rows_after_key(staging, checkpoint_key).where(
        valid_id(F.col("source_key")).isNotNull()
    )
    keys = compute_key_stats(
        pending, is_stored=get_stored_keys(requests, checkpoint_key)
    )
    with ScratchSpace(staging.sparkSession) as scratch:
        batches = materialize_result(
            with_batch_no(with_key_position(keys, scratch), batch_keys)
            .groupBy(BATCH_NO)
            .agg(
                F.min("source_key").alias("first_source_key"),
                F.max("source_key").alias("last_source_key"),
                F.sum("copies").alias("batch_rows"),
                F.count_if(~F.col("is_stored")).alias("batch_new_requests"),
            )
        )
    increments = {
        "source_rows_processed": "batch_rows",
        "requests_inserted": "batch_new_requests",
    }
    return with_running_totals(batches, BATCH_NO, increments).withColumns(
        {counter: F.col(counter) + getattr(progress, counter) for counter in increments}
    )
