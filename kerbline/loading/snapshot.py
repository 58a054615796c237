"""Build the next staging snapshot by upserting a newer export into the current one.

Rows are compared exactly, as space-trimmed strings, with null treated as empty. A key's distinct
rows under this comparison are its *versions*. Change detection shuffles only keys and version
hashes; individual fields are then compared only for the replaced rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.parsing import source_key
from kerbline.operators.joins import lookup_join, prefilter_by_keys
from kerbline.runtime.parallel import run_concurrently
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import STAGING_COLUMNS
from kerbline.sources.csv_export import (
    field_count,
    first_field,
    parse_records,
    field_count_error,
)
from kerbline.sources.store import Part, TableStore

NEXT_SNAPSHOT = "next_staging_request"
CHANGE_LOG = "staging_change_log"
REPLACED_ROWS = "replaced_staging_request"
HELD_RECORDS = "held_export_record"


def refresh_snapshot(
    records: DataFrame, staging: DataFrame, store: TableStore
) -> DataFrame:
    """Merge ``staging`` and the export ``records`` into a new snapshot; return the change log.

    The log has one row per exported key, valid or not. Its ``outcome`` is ``conflict`` if the
    export has multiple versions of the key, else ``new`` if it is not staged, ``unchanged`` if all
    its staged rows equal the exported one, and otherwise ``changed``, with ``changed_columns``.

    In the next snapshot, each new or changed key has one row: the one with the lowest
    ``record_id``, as exported. All other staged rows are retained. Records with a wrong field
    count, a missing key or conflicting versions are held with a reason, and replaced rows are kept
    as history. The four tables are committed together once the snapshot's row count is verified.
    ``staging_request`` is never written, because the loader's checkpoint key refers to it.
    """
    staging = staging.select(*STAGING_COLUMNS)
    with store.writing(), ScratchSpace(store.spark) as scratch:
        validated = scratch.save(_validate_records(records))
        valid_records = validated.where(F.isnull("reason")).select(
            "record_id", "source_key", "record_text"
        )
        exported = scratch.save(parse_records(valid_records))
        keys = scratch.save(_classify_changes(exported, staging, scratch))
        changed = scratch.save_if_large(
            keys.where(F.col("outcome") == "changed").select(
                "source_key", "staged_rows"
            )
        )
        upsert_keys = keys.where(F.col("outcome").isin("new", "changed"))
        incoming = exported.join(upsert_keys, "record_id", "left_semi").select(
            *STAGING_COLUMNS
        )
        parts = run_concurrently(
            store.spark,
            {
                "staged": partial(_write_staged, staging, changed, store),
                "incoming": partial(store.write, NEXT_SNAPSHOT, incoming),
                "held": partial(
                    store.write, HELD_RECORDS, _get_held_records(validated, keys)
                ),
            },
        )
        retained, replaced = parts["staged"]
        snapshot_parts = [retained, parts["incoming"]]
        [row_count_delta] = upsert_keys.agg(F.sum(1 - F.col("staged_rows"))).first()
        store.require_rows(staging.count() + (row_count_delta or 0), *snapshot_parts)

        column_diffs = _find_changed_columns(
            store.read_parts(replaced), store.read_parts(parts["incoming"])
        )
        change_log = keys.drop("record_id", "staged_rows").join(
            column_diffs, "source_key", "left"
        )
        store.commit(
            replace={
                NEXT_SNAPSHOT: snapshot_parts,
                REPLACED_ROWS: replaced,
                HELD_RECORDS: parts["held"],
                CHANGE_LOG: store.write(CHANGE_LOG, change_log),
            }
        )
    return store.read(CHANGE_LOG)


def _validate_records(records: DataFrame) -> DataFrame:
    """Drop header records and add ``source_key`` and a rejection ``reason`` (null if valid)."""
    key = F.trim(first_field(F.col("record_text")))
    format_error = field_count_error(field_count("record_text"), len(STAGING_COLUMNS))
    reason = F.coalesce(format_error, F.when(key == "", "missing_key"))
    return records.where(F.col("record_no") != 0).withColumns(
        {"source_key": key, "reason": reason}
    )


def _comparison_values() -> Column:
    """Return a raw row's fields as an array of trimmed strings, with nulls as empty strings."""
    return F.array(*(F.coalesce(F.trim(name), F.lit("")) for name in STAGING_COLUMNS))


def _classify_changes(
    exported: DataFrame, staging: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each exported key's outcome, version counts, first record id and staged row count."""
    row_hash = F.unhex(F.sha2(F.to_json(_comparison_values()), 256)).alias("version")
    exported_keys = scratch.save_if_large(exported.select("source_key"))
    staged = prefilter_by_keys(
        staging.withColumn("source_key", source_key()), exported_keys, ["source_key"]
    )
    rows = exported.select("source_key", row_hash, "record_id").unionByName(
        staged.select("source_key", row_hash), allowMissingColumns=True
    )
    outcome = (
        F.when(F.col("exported_versions") > 1, "conflict")
        .when(F.col("staged_versions") == 0, "new")
        .when(F.col("versions") == 1, "unchanged")
        .otherwise("changed")
    )
    return (
        rows.groupBy("source_key", "version")
        .agg(
            F.min("record_id").alias("record_id"),
            F.count_if(F.isnull("record_id")).alias("staged_rows"),
        )
        .groupBy("source_key")
        .agg(
            F.count("*").alias("versions"),
            F.count("record_id").alias("exported_versions"),
            F.count_if(F.col("staged_rows") > 0).alias("staged_versions"),
            F.min("record_id").alias("record_id"),
            F.sum("staged_rows").alias("staged_rows"),
        )
        .where(F.col("exported_versions") > 0)
        .select(
            *(
                "source_key",
                outcome.alias("outcome"),
                "exported_versions",
                "staged_versions",
            ),
            *("record_id", "staged_rows"),
        )
    )


def _write_staged(
    staging: DataFrame, changed: DataFrame, store: TableStore
) -> tuple[Part, Part]:
    """Write the retained and the replaced staged rows as separate parts, in one pass."""
    keyed = staging.withColumn("source_key", source_key())
    # A hot key, such as the blank key, may not be in ``changed``, so skew is detected by sampling.
    joined = lookup_join(keyed, changed, "source_key").drop("source_key")
    is_replaced = F.isnotnull("staged_rows")
    return store.write_split(
        NEXT_SNAPSHOT, joined, is_replaced, STAGING_COLUMNS, STAGING_COLUMNS
    )


def _get_held_records(validated: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the records that are malformed, have no key or have conflicting versions."""
    conflict_keys = keys.where(F.col("outcome") == "conflict").select("source_key")
    conflicts = lookup_join(
        validated.where(F.isnull("reason")), conflict_keys, "source_key", "left_semi"
    )
    return (
        validated.where(F.isnotnull("reason"))
        .unionByName(conflicts.withColumn("reason", F.lit("conflicting_versions")))
        .drop("source_key")
    )


def _find_changed_columns(replaced: DataFrame, incoming: DataFrame) -> DataFrame:
    """List, per replaced key, the columns where any of its rows differs from the incoming row."""
    key = source_key().alias("source_key")
    pairs = lookup_join(
        replaced.select(key, _comparison_values().alias("old")),
        incoming.select(key, _comparison_values().alias("new")),
        "source_key",
        "inner",
    )
    # A bitmask with one bit per column allows partial aggregation per key before the shuffle.
    column_bits = F.lit([1 << i for i in range(len(STAGING_COLUMNS))])
    changed_bits = F.filter(
        column_bits, lambda _, i: F.col("old")[i] != F.col("new")[i]
    )
    mask = F.aggregate(changed_bits, F.lit(0).cast("long"), lambda acc, bit: acc + bit)
    changed_names = F.filter(
        F.lit(list(STAGING_COLUMNS)), lambda _, i: F.getbit("mask", i) == 1
    )
    return (
        pairs.groupBy("source_key")
        .agg(F.bit_or(mask).alias("mask"))
        .select("source_key", F.array_join(changed_names, ",").alias("changed_columns"))
    )
