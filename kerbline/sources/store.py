"""A target directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so jobs follow a write-audit-publish pattern. Spark writes each result
to a new directory, the job validates it, and a small versioned JSON commit file then lists the
directories that make up each table. Readers use the latest commit, so they never see incomplete
writes, and nothing is ever overwritten or deleted::

    target/_commits/0000000007.json
    target/service_request/<unique name>/part-....parquet
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbline.errors import KerblineError, ReconciliationError, TargetBusyError
from kerbline.runtime.files import OwnedPath, HadoopPath
from kerbline.runtime.literal import literal_table
from kerbline.runtime.parallel import run_concurrently
from kerbline.runtime.scratch import new_target_path
from kerbline.schema import NUMBER, SCHEMAS
from kerbline.session import WRITE_SETTINGS, with_defaults
from kerbline.sources.lease import LEASE_SECONDS, writer_lease

BATCH_NO = "batch_no"


@dataclass(frozen=True)
class Part:
    """A directory of data files, invisible to readers until it is committed.

    A part may hold several load batches, identified by a ``batch_no`` column. In that case, only
    batches up to and including ``last_batch`` are committed.
    """

    path: str
    schema: StructType
    last_batch: int | None = None


class TableStore:
    """The tables in a target directory, as of the latest commit this instance has seen."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopPath(spark, HadoopPath(spark, folder).qualified())
        self.version = 0
        self._commit: dict[str, Any] = {"tables": {}, "state": {}}
        self._holds_lease: Callable[[], bool] | None = None
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit, using exponential search instead of listing all commits."""
        previous_version, step = self.version, 1
        while step:
            if self._commit_file(self.version + step).exists():
                self.version += step
                step *= 2
            else:
                step //= 2
        if self.version != previous_version:
            self._commit = json.loads(self._commit_file(self.version).read_text())

    @contextmanager
    def writing(
        self, wait: bool = False, lease_seconds: float = LEASE_SECONDS
    ) -> Iterator[None]:
        """Hold the target's writer lease. If it is taken, ``wait`` or raise ``TargetBusyError``."""
        lease = writer_lease(self.folder / "_writers", lease_seconds, wait)
        with lease as self._holds_lease, with_defaults(self.spark, WRITE_SETTINGS):
            try:
                self.refresh()
                yield
            finally:
                self._holds_lease = None

    def tables(self) -> list[str]:
        """Return the names of the committed tables."""
        return list(self._commit["tables"])

    def has(self, table: str) -> bool:
        """Return whether the table has been committed."""
        return table in self._commit["tables"]

    def state(self, key: str, default: Any = None) -> Any:
        """Return a small state value, such as a checkpoint, committed along with the tables."""
        return self._commit["state"].get(key, default)

    def parts(self, table: str, since: int = 0) -> list[Part]:
        """Return the table's parts that were first committed after version ``since``."""
        if not self.has(table):
            raise KerblineError(f"{self.folder} has no table {table}")
        table_entry = self._commit["tables"][table]
        schema = StructType.fromJson(table_entry["schema"])
        return [
            Part(self._absolute(path), schema, part_entry["last_batch"])
            for path, part_entry in table_entry["parts"].items()
            if part_entry["version"] > since
        ]

    def read(self, table: str, since: int = 0) -> DataFrame:
        """Read the table's committed rows, optionally only parts added after version ``since``."""
        scan_groups = defaultdict(list)
        for part in self.parts(table, since):
            # External parts may have their own partition layout, so scan them separately.
            external_path = (
                None if part.path.startswith(f"{self.folder}/") else part.path
            )
            scan_groups[external_path, part.last_batch].append(part)
        scans = [self.read_parts(*parts) for parts in scan_groups.values()]
        if not scans:
            schema = StructType.fromJson(self._commit["tables"][table]["schema"])
            return literal_table(self.spark, [], schema)
        return reduce(DataFrame.unionByName, scans)

    def read_parts(self, first: Part, *rest: Part) -> DataFrame:
        """Read parts that share a schema and ``last_batch``, whether committed or not."""
        paths = [part.path for part in (first, *rest)]
        if first.last_batch is None:
            return self.spark.read.schema(first.schema).parquet(*paths)
        df = self.read_batches(first, *rest)
        return df.where(F.col(BATCH_NO) <= first.last_batch).drop(BATCH_NO)

    def read_batches(self, first: Part, *rest: Part) -> DataFrame:
        """Read every load batch in the given parts, including the ``batch_no`` column."""
        batch_schema = StructType([*first.schema, StructField(BATCH_NO, NUMBER)])
        return self.spark.read.schema(batch_schema).parquet(
            *(part.path for part in (first, *rest))
        )

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Part:
        """Write ``df`` as a new part of the table, without committing it."""
        path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by))
        return Part(
            path, StructType([field for field in df.schema if field.name != BATCH_NO])
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Part]:
        """Run :meth:`write` for several tables concurrently."""
        writes = {table: partial(self.write, table, df) for table, df in tables.items()}
        return run_concurrently(self.spark, writes)

    def write_split(
        self,
        table: str,
        df: DataFrame,
        is_rejected: Column,
        accepted_columns: Sequence[str],
        rejected_columns: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> tuple[Part, Part]:
        """Write accepted and rejected rows as two new parts in a single pass over ``df``."""
        outcome = F.when(is_rejected, "rejected").otherwise("accepted")
        sorted_df = df.withColumn("outcome", outcome).sortWithinPartitions(
            "outcome", *sort_by
        )
        parent_part = self.write(table, sorted_df, ["outcome"])

        def make_part(partition_value: str, columns: Sequence[str]) -> Part:
            path = f"{parent_part.path}/outcome={partition_value}"
            HadoopPath(self.spark, path).make_folder()
            return Part(
                path, StructType([parent_part.schema[column] for column in columns])
            )

        return make_part("accepted", accepted_columns), make_part(
            "rejected", rejected_columns
        )

    def require_rows(self, expected: int, *parts: Part) -> None:
        """Raise :class:`ReconciliationError` unless the parts' row count equals ``expected``."""
        actual = self.read_parts(*parts).count()
        if actual != expected:
            raise ReconciliationError(
                f"Expected {expected} rows, found {actual}: {parts[0].path}"
            )

    def commit(
        self,
        *,
        create: Mapping[str, StructType] | None = None,
        append: Mapping[str, Part | Sequence[Part]] | None = None,
        replace: Mapping[str, Part | Sequence[Part]] | None = None,
        state: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit new empty tables, appended parts, replaced tables and state."""
        version = self.version + 1
        commit = copy.deepcopy(self._commit)
        tables = commit["tables"]

        def ensure_table(table: str, schema: StructType) -> dict[str, Any]:
            return tables.setdefault(table, {"schema": schema.jsonValue(), "parts": {}})

        for table in replace or {}:
            tables.pop(table, None)
        for table, schema in (create or {}).items():
            ensure_table(table, schema)
        for table, new_parts in {**(append or {}), **(replace or {})}.items():
            for part in [new_parts] if isinstance(new_parts, Part) else new_parts:
                # Store paths inside the target as relative, so the target can be relocated.
                path = part.path.removeprefix(f"{self.folder}/")
                part_entry = ensure_table(table, part.schema)["parts"].setdefault(
                    path, {"version": version}
                )
                part_entry["last_batch"] = part.last_batch
        commit["state"].update(state or {})

        temp_file = OwnedPath(self.folder / "_commits", "draft")
        temp_file.write_text(json.dumps(commit))
        if self._holds_lease and not self._holds_lease():
            temp_file.discard()
            raise TargetBusyError(f"The lease on {self.folder} has lapsed")
        try:
            temp_file.move_to(self._commit_file(version))
        except FileExistsError as error:
            temp_file.discard()
            raise TargetBusyError(
                f"Another writer has committed to {self.folder}"
            ) from error
        self.version, self._commit = version, commit

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table with ``df`` and return the committed table."""
        with self.writing():
            self.commit(replace={table: self.write(table, df)})
        return self.read(table)

    def _commit_file(self, version: int) -> HadoopPath:
        return self.folder / f"_commits/{version:010d}.json"

    def _absolute(self, path: str) -> str:
        return path if ":/" in path else f"{self.folder}/{path}"


def open_target(spark: SparkSession, folder: str | None = None) -> TableStore:
    """Open the target in ``folder``, or an empty one in Spark's warehouse if none is given.

    A directory of plain Parquet tables is rejected, because the first commit would hide them.
    """
    store = TableStore(spark, folder or new_target_path(spark))
    plain_table_paths = (store.folder / f"{table}.parquet" for table in SCHEMAS)
    if (
        folder
        and not store.version
        and any(path.exists() for path in plain_table_paths)
    ):
        raise KerblineError(
            f"{folder} holds plain tables; a target needs a folder of its own"
        )
    return store
