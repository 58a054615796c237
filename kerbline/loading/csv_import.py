"""Ingest CSV exports into an all-string staging table and reconcile counts with the source."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.errors import ReconciliationError
from kerbline.functions.measures import total
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name
from kerbline.runtime.parallel import run_concurrently
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import STAGED_KEY, STAGING_COLUMNS, text_fields
from kerbline.session import with_defaults
from kerbline.sources.csv_blocks import SplitFiles, split_files
from kerbline.sources.csv_export import field_count, parse_records, field_count_error
from kerbline.sources.export_folder import ExportFolder, with_file_name
from kerbline.sources.store import Part, TableStore

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "file_name string, header_ok boolean, source_rows long, staging_rows long, difference long"


def create_import_tables(
    store: TableStore, columns: Sequence[str] = STAGING_COLUMNS
) -> None:
    """Create any import tables that do not yet exist in the target."""
    schemas = {
        "staging_request": StructType(text_fields([*columns, STAGED_KEY, "file_name"])),
        "rejected_record": StructType(
            text_fields(["file_name", "reason", "raw_record"])
        ),
        "import_report": StructType.fromDDL(_REPORT_SCHEMA),
        "imported_export": StructType(text_fields(["export_path"])),
    }
    if missing := {
        table: schema for table, schema in schemas.items() if not store.has(table)
    }:
        store.commit(create=missing)


def import_exports(
    folder: str, store: TableStore, columns: Sequence[str] = STAGING_COLUMNS
) -> None:
    """Stage the exports under ``folder`` whose relative paths have not been imported yet.

    Fields map to ``columns`` by position, with the request key first. Records with the wrong field
    count go to ``rejected_record``, and ``import_report`` gets one row per export. Nothing is
    committed if a file is improperly quoted or any source record is unaccounted for. Exports
    extracted from an archive are reconciled against the archive's record counts.
    """
    with store.writing():
        create_import_tables(store, columns)
        if parts := write_new_exports(folder, store, columns):
            store.commit(append=parts)


def write_new_exports(
    folder: str,
    store: TableStore,
    columns: Sequence[str] = STAGING_COLUMNS,
    among: DataFrame | None = None,
) -> dict[str, Part]:
    """Write new exports as uncommitted parts, optionally limited to ``url`` values in ``among``."""
    spark = store.spark
    exports = ExportFolder(spark, folder)
    imported = (
        store.read("imported_export").distinct().withColumn("is_imported", F.lit(True))
    )
    listing, is_new = lookup_join(exports.files, imported, "export_path"), F.isnull(
        "is_imported"
    )
    if among is not None:
        listing = listing.join(
            among.withColumn("is_wanted", F.lit(True)), "url", "left"
        )
        is_new &= F.isnotnull("is_wanted")
    # Both scans must use identical file splits, even if the executor count changes between them.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with ScratchSpace(spark) as scratch, with_defaults(spark, split_conf):
        listing = scratch.save(listing.withColumn("is_new", is_new))
        new_files = listing.where("is_new")
        [min_modified] = new_files.agg(F.min("modified")).first()
        if min_modified is None:
            return {}

        def split_new_files() -> SplitFiles:
            # Older files are never opened; an anti join drops the few excluded newer files.
            recent_files = listing.where(F.col("modified") >= min_modified)
            excluded_urls = scratch.save_if_large(
                recent_files.where("NOT is_new").select("url")
            )
            lines = lookup_join(
                exports.lines(min_modified), excluded_urls, "url", "left_anti"
            )
            return split_files(lines, columns, scratch)

        split, labels = run_concurrently(
            spark,
            {
                "split": split_new_files,
                "labels": lambda: scratch.save(exports.labels()),
            },
        ).values()
        parts = _write_records(store, with_file_name(split.records, labels), columns)
        audit_parts = store.write_all(
            {
                "import_report": _build_import_report(
                    store, with_file_name(split.files, labels), parts
                ),
                "imported_export": new_files.join(
                    split.files, "url", "left_semi"
                ).select("export_path"),
            }
        )
    _reconcile_record_counts(store.read_parts(audit_parts["import_report"]))
    return parts | audit_parts


def _write_records(
    store: TableStore, records: DataFrame, columns: Sequence[str]
) -> dict[str, Part]:
    """Write ``staging_request``, sorted by key within each file, and ``rejected_record``."""
    parsed = parse_records(
        records.select("file_name", "record_text", "raw_record"), columns
    )
    reason = field_count_error(field_count("raw_record"), len(columns))
    staged, rejected = store.write_split(
        "staging_request",
        parsed.withColumns({STAGED_KEY: F.trim(f"`{columns[0]}`"), "reason": reason}),
        F.isnotnull("raw_record"),
        accepted_columns=[*columns, STAGED_KEY, "file_name"],
        rejected_columns=["file_name", "reason", "raw_record"],
        sort_by=[STAGED_KEY],
    )
    return {"staging_request": staged, "rejected_record": rejected}


def _build_import_report(
    store: TableStore, files: DataFrame, parts: dict[str, Part]
) -> DataFrame:
    """Compare source record counts with written row counts for each export."""
    source_counts = files.withColumn(
        "source_rows", F.coalesce("archived_records", "records")
    )
    count_columns = {
        "staging_request": "staging_rows",
        "rejected_record": "rejected_rows",
    }
    written_counts = [
        store.read_parts(parts[table])
        .groupBy("file_name")
        .agg(F.count("*").alias(name))
        for table, name in count_columns.items()
    ]
    return (
        union_by_name([source_counts, *written_counts])
        .groupBy("file_name")
        .agg(
            F.every("header_ok").alias("header_ok"),
            *(
                total(name).alias(name)
                for name in ("source_rows", *count_columns.values())
            ),
        )
        .withColumn("difference", F.col("source_rows") - F.col("staging_rows"))
    )


def _reconcile_record_counts(report: DataFrame) -> None:
    """Raise if an export's record counts do not reconcile, and warn about unexpected headers."""
    is_mismatch = F.col("difference") != F.col("rejected_rows")
    bad_header_file = F.when(~F.col("header_ok"), F.col("file_name"))
    mismatch, bad_headers, example = report.agg(
        F.min(F.when(is_mismatch, F.struct("*"))),
        F.count(bad_header_file),
        F.min(bad_header_file),
    ).first()
    if mismatch:
        raise ReconciliationError(
            f"{mismatch.file_name} holds {mismatch.source_rows} records, "
            f"but {mismatch.staging_rows} were staged and {mismatch.rejected_rows} rejected"
        )
    if bad_headers:
        log.warning(
            "%d headers differ from the staging columns, first in %s",
            bad_headers,
            example,
        )
