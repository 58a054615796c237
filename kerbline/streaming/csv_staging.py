"""Stream CSV exports from a landing directory into the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.loading.csv_import import create_import_tables, write_new_exports
from kerbline.sources.export_folder import list_files
from kerbline.sources.store import TableStore
from kerbline.streaming.sinks import Changes, start_sink


def start_csv_staging(
    inbox: str, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append each file under ``inbox`` to ``staging_request`` exactly once, across restarts.

    The source stream lists new files. Each micro-batch reuses the batch import's all-string schema,
    validation and imported-file log, so batch and streaming imports can be mixed.
    """
    with store.writing(wait=True):
        create_import_tables(store)

    def stage_batch(files_df: DataFrame, batch_id: int) -> Changes:
        return Changes(append=write_new_exports(inbox, store, among=files_df))

    file_stream = list_files(store.spark.readStream, inbox).select("url")
    return start_sink(file_stream, store, "csv_staging", stage_batch, interval)
