"""A target's relational tables and the loader's checkpoint."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.schema import RELATIONAL_TABLES, SCHEMAS
from kerbline.sources.store import TableStore, open_target
from kerbline.sources.tables import has_table, read_table, table_parts

LOAD_ID = 1


@dataclass(frozen=True)
class Progress:
    """The loader's checkpoint: the last source key read and cumulative row counts."""

    load_id: int = LOAD_ID
    last_source_key: str = ""
    source_rows_processed: int = 0
    requests_inserted: int = 0

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Progress:
        """Read the checkpoint saved in a data directory, defaulting to the initial state."""
        if not has_table(spark, data_dir, "load_progress"):
            return cls()
        rows = read_table(spark, data_dir, "load_progress")
        checkpoint = rows.where(F.col("load_id") == LOAD_ID).first()
        return cls(**checkpoint.asDict()) if checkpoint else cls()

    @classmethod
    def from_store(cls, store: TableStore) -> Progress:
        """Read the checkpoint committed to a target, defaulting to the initial state."""
        return cls(**store.state("load_progress", {}))

    def as_state(self) -> dict[str, Any]:
        """Serialize the checkpoint as the state committed along with the tables."""
        return {"load_progress": asdict(self)}

    def after(self, last_key: str | None, processed: int, inserted: int) -> Progress:
        """Return the checkpoint advanced by one batch. The last source key never decreases."""
        return Progress(
            self.load_id,
            max(last_key or "", self.last_source_key),
            self.source_rows_processed + processed,
            self.requests_inserted + inserted,
        )


def create_tables(store: TableStore, *side_tables: str) -> None:
    """Create the four relational tables, the side tables and the progress row, if missing."""
    tables = (*RELATIONAL_TABLES, *side_tables)
    missing = {table: SCHEMAS[table] for table in tables if not store.has(table)}
    if missing or store.state("load_progress") is None:
        store.commit(create=missing, state=Progress.from_store(store).as_state())


def open_seeded_target(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> TableStore:
    """Open a target, seeding it from ``data_dir`` if it has no relational tables yet.

    The existing files are referenced in place and never modified, so the cost is independent of
    data size. The directory's checkpoint, if any, is copied too.
    """
    store = open_target(spark, target)
    with store.writing():
        if not any(map(store.has, RELATIONAL_TABLES)):
            parts = {
                table: table_parts(spark, data_dir, table)
                for table in RELATIONAL_TABLES
            }
            store.commit(
                create={table: SCHEMAS[table] for table in RELATIONAL_TABLES},
                append=parts,
                state=Progress.from_folder(spark, data_dir).as_state(),
            )
    return store


def read_relational_tables(store: TableStore) -> dict[str, DataFrame]:
    """Return the four committed relational tables, keyed by name."""
    return {
        table: store.read(table).select(SCHEMAS[table].names)
        for table in RELATIONAL_TABLES
    }
