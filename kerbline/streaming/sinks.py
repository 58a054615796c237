"""Exactly-once streaming sinks that write to a table store.

Each micro-batch is committed together with its batch ID, and Spark's checkpoint is kept inside the
store. A batch that Spark replays after a crash is detected by its ID and is not written again.
Streams that share a store with each other or with a loader serialize their writes per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.session import with_defaults
from kerbline.sources.housekeeping import compact_small_parts
from kerbline.sources.store import Part, TableStore

# Number of micro-batches between compactions of the small parts that a stream appends.
BATCHES_PER_MERGE = 100

# State never expires, so use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Changes:
    """The parts written by a micro-batch, keyed by table name."""

    append: Mapping[str, Part] = field(default_factory=dict)
    replace: Mapping[str, Part] = field(default_factory=dict)


def start_sink(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, int], Changes],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the output of ``write_batch(rows, batch_id)`` once per batch.

    Without a trigger ``interval`` such as ``"5 minutes"``, the query processes all available data
    and then stops.
    """
    state_key = f"stream:{name}"

    def commit_batch(rows: DataFrame, batch_id: int) -> None:
        with store.writing(wait=True):
            if batch_id <= store.state(state_key, -1):
                # Consume the replayed batch anyway: Spark only saves its state as rows are read.
                rows.write.format("noop").mode("append").save()
                return
            changes = write_batch(rows, batch_id)
            store.commit(
                append=changes.append,
                replace=changes.replace,
                state={state_key: batch_id},
            )
            if (batch_id + 1) % BATCHES_PER_MERGE == 0:
                for table in changes.append:
                    compact_small_parts(store, table)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with with_defaults(stream.sparkSession, _STATE_SETTINGS):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.folder}/_streams/{name}")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start()
        )


def _latest_value(column: str) -> Column:
    return F.max_by(column, "revision")


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one row per key, maintained from a stream's ``updates``.

    Each micro-batch appends rows only for the keys it changes. Reads aggregate each key's values
    across batches with ``combine``, which defaults to the latest value. Once the table has
    ``max_parts`` parts, the next batch compacts them into one.
    """

    name: str
    keys: Sequence[str]
    updates: Callable[[DataFrame], DataFrame]
    combine: Callable[[str], Column] = _latest_value
    max_parts: int = 32

    def start(
        self, stream: DataFrame, store: TableStore, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that upserts changes from ``stream`` into the table."""
        updates_df = self.updates(stream)
        with store.writing(wait=True):
            if not store.has(self.name):
                store.commit(create={self.name: self._revised(updates_df, 0).schema})

        def upsert(rows: DataFrame, batch_id: int) -> Changes:
            new_part = store.write(
                self.name, self._combined(self._revised(rows, batch_id))
            )
            if len(store.parts(self.name)) < self.max_parts:
                return Changes(append={self.name: new_part})
            versions_df = store.read(self.name).unionByName(store.read_parts(new_part))
            return Changes(
                replace={self.name: store.write(self.name, self._combined(versions_df))}
            )

        return start_sink(updates_df, store, self.name, upsert, interval)

    def read(self, store: TableStore) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._combined(store.read(self.name)).drop("revision")

    @staticmethod
    def _revised(rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.withColumn("revision", F.lit(batch_id).cast("long"))

    def _combined(self, df: DataFrame) -> DataFrame:
        value_columns = [
            column for column in df.columns if column not in (*self.keys, "revision")
        ]
        merged_df = df.groupBy(*self.keys).agg(
            *(self.combine(column).alias(column) for column in value_columns),
            F.max("revision").alias("revision"),
        )
        return merged_df.select(df.columns)
