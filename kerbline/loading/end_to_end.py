"""End-to-end pipeline from CSV exports to audited relational tables and an initial report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.errors import ReconciliationError
from kerbline.functions.measures import total
from kerbline.loading.csv_import import import_exports
from kerbline.loading.loader import load_remaining
from kerbline.loading.warehouse import read_relational_tables
from kerbline.quality.audits import require_integrity, table_counts
from kerbline.reports.exports import workload_summary
from kerbline.runtime.parallel import run_concurrently
from kerbline.sources.store import TableStore, open_target


def build_warehouse(
    spark: SparkSession, csv_folder: str, target: str | None = None
) -> DataFrame:
    """Import, validate, normalize and audit exports, then save and return ``workload_report``.

    Each step resumes from the current state of ``target``, so the pipeline can be rerun after a
    failure or when new exports arrive.
    """
    store = open_target(spark, target)
    import_exports(csv_folder, store)
    load_remaining(store.read("staging_request"), store)
    tables = read_relational_tables(store)
    run_concurrently(
        spark,
        {
            "keys": lambda: require_integrity(tables),
            "counts": lambda: _reconcile_record_counts(store),
        },
    )
    report = workload_summary(tables["service_request"], tables["incident_location"])
    return store.publish("workload_report", report)


def _reconcile_record_counts(store: TableStore) -> None:
    """Raise unless the loaded, quarantined and rejected row counts sum to the source count."""
    [source_count] = store.read("import_report").agg(total("source_rows")).first()
    output_tables = ("service_request", "quarantine", "rejected_record")
    counts = dict(
        table_counts({table: store.read(table) for table in output_tables}).collect()
    )
    if sum(counts.values()) != source_count:
        raise ReconciliationError(
            f"The files hold {source_count} records, but the tables {counts}"
        )
