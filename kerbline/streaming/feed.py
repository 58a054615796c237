"""Streaming source for the raw request feed, and the registry of jobs that consume it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.schema import SCHEMAS
from kerbline.streaming.monitors import LIVE_TABLES
from kerbline.streaming.relational import start_relational_load

# Each job takes a stream, a store and an optional trigger interval, and returns the running query.
FEED_JOBS = {
    "relational_load": start_relational_load,
    **{table.name: table.start for table in LIVE_TABLES},
}


def read_feed(
    spark: SparkSession, inbox: str, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under ``inbox`` as a stream, oldest file first.

    ``max_files`` limits the number of files per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS["request_feed"]).option(
        "recursiveFileLookup", True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(inbox)
