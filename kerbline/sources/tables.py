"""Read the data model's tables from a data directory.

A data directory contains one ``NAME.parquet`` per table, or is a store written by this library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.runtime.files import HadoopPath
from kerbline.runtime.literal import literal_table
from kerbline.schema import RELATIONAL_TABLES, SCHEMAS, TEXT
from kerbline.sources.store import Part, TableStore

_COLLATION = "UNICODE_CI_AI_RTRIM"


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read tables with their declared schemas. Tables in a store are read from the same commit."""
    store = TableStore(spark, data_dir)
    if store.version:
        return [_read_committed(store, table) for table in tables]
    return [store.read_parts(_plain_part(store, table)) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a single table with its declared schema."""
    return read_tables(spark, data_dir, table)[0]


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table, including the trimmed key column if an import has written it."""
    store = TableStore(spark, data_dir)
    if store.version:
        return store.read("staging_request").drop("file_name")
    return read_table(spark, data_dir, "staging_request")


def read_relational(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the agency, category, location and request tables, keyed by table name."""
    return dict(
        zip(RELATIONAL_TABLES, read_tables(spark, data_dir, *RELATIONAL_TABLES))
    )


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the directory's tables as temporary views and return their names.

    String columns in the four relational tables get a collation so that SQL comparisons, grouping
    and joins ignore case, accents and trailing spaces, matching the rest of the library.
    """
    store = TableStore(spark, data_dir)
    declared_tables = [table for table in SCHEMAS if has_table(spark, data_dir, table)]
    tables = {table: store.read(table) for table in store.tables()}
    tables.update(zip(declared_tables, read_tables(spark, data_dir, *declared_tables)))
    for table, df in tables.items():
        if table in RELATIONAL_TABLES:
            string_columns = [
                field.name for field in df.schema if field.dataType == TEXT
            ]
            df = df.withColumns(
                {name: F.collate(name, _COLLATION) for name in string_columns}
            )
        df.createOrReplaceTempView(table)
    return list(tables)


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the data directory."""
    store = TableStore(spark, data_dir)
    if store.version:
        return store.has(table) or store.state(table) is not None
    return HadoopPath(spark, _plain_part(store, table).path).exists()


def table_parts(spark: SparkSession, data_dir: str, table: str) -> list[Part]:
    """Return the table's parts so another store can commit them without copying the files."""
    store = TableStore(spark, data_dir)
    return store.parts(table) if store.version else [_plain_part(store, table)]


def _plain_part(store: TableStore, table: str) -> Part:
    return Part(f"{store.folder}/{table}.parquet", SCHEMAS[table])


def _read_committed(store: TableStore, table: str) -> DataFrame:
    schema = SCHEMAS[table]
    # Single-row tables, such as the load progress, are stored inline in the commit file.
    if row := store.state(table):
        return literal_table(
            store.spark, [[row[name] for name in schema.names]], schema
        )
    return store.read(table).select(schema.names)
