"""Replay recorded input through a streaming job to simulate scheduled runs.

The input is split into deliveries and written to an inbox directory inside the store. After each
delivery, the job resumes from its checkpoint and processes all available data. Existing deliveries
are not rewritten, so a replay is idempotent and resumable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.runtime.files import OwnedPath, HadoopPath
from kerbline.runtime.sizing import input_bytes
from kerbline.schema import TIMESTAMP_NTZ
from kerbline.session import with_defaults
from kerbline.sources.export_archive import unpack_exports
from kerbline.sources.store import TableStore
from kerbline.streaming.csv_staging import start_csv_staging
from kerbline.streaming.feed import FEED_JOBS, read_feed

_STATE_PARTITION_BYTES = 256 * 2**20


def replay_exports(
    archive_df: DataFrame, store: TableStore, deliveries: int = 2
) -> None:
    """Stream all archived exports into staging, hashing each file to exactly one delivery."""
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(deliveries))
    writers = (
        partial(unpack_exports, archive_df.where(bucket == n))
        for n in range(deliveries)
    )
    _replay(
        store.folder / "inbox/csv_staging",
        writers,
        partial(start_csv_staging, store=store),
    )


def replay_feed(
    feed_df: DataFrame, store: TableStore, job_name: str, deliveries: int = 2
) -> None:
    """Replay a recorded feed through one of the ``FEED_JOBS`` in equal arrival-time windows."""
    spark = store.spark
    arrived_at = F.col("arrived_at")
    time_range = feed_df.agg(F.min(arrived_at), F.max(arrived_at)).first()
    min_ts, max_ts = (ts or datetime.min for ts in time_range)
    step = (max_ts - min_ts) // deliveries + timedelta.resolution
    boundaries = [
        F.lit(str(min_ts + step * n)).cast(TIMESTAMP_NTZ) for n in range(deliveries + 1)
    ]
    writers = (
        feed_df.where(
            (arrived_at >= window_start) & (arrived_at < window_end)
        ).write.parquet
        for window_start, window_end in pairwise(boundaries)
    )

    # Spark never coalesces state partitions, so size their count for the data up front.
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(parallelism, input_bytes(feed_df) // _STATE_PARTITION_BYTES)

    def start_query(inbox: str) -> StreamingQuery:
        with with_defaults(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return FEED_JOBS[job_name](read_feed(spark, inbox), store)

    _replay(store.folder / f"inbox/{job_name}", writers, start_query)


def _replay(
    inbox: HadoopPath,
    writers: Iterable[Callable[[str], None]],
    start_query: Callable[[str], StreamingQuery],
) -> None:
    for index, write_delivery in enumerate(writers):
        delivery_dir = inbox / f"delivery-{index}"
        if not delivery_dir.exists():
            temp_dir = OwnedPath(inbox, ".draft")
            write_delivery(str(temp_dir))
            temp_dir.move_to(delivery_dir)
        start_query(str(inbox)).awaitTermination()
