"""Scratch tables in the cluster's shared checkpoint directory.

Intermediate results are materialized as Parquet. This truncates lineage, survives executor loss,
enables column pruning in later steps and gives Spark accurate size statistics.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbline.runtime.files import OwnedPath, HadoopPath
from kerbline.runtime.sizing import is_small
from kerbline.session import with_defaults

LOCAL_FOLDER_VARIABLE = "KERBLINE_LOCAL_DIR"

# Once a table is written, its shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releasing", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder for working tables: ``spark.checkpoint.dir``, else one in the home folder."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    root = (
        configured_dir
        or spark.sparkContext.getCheckpointDir()
        or f"{_get_base_dir(spark)}/working"
    )
    return root.rstrip("/")


def new_target_path(spark: SparkSession) -> str:
    """Return a unique path for persistent tables, separate from the scratch tables."""
    return str(
        OwnedPath(HadoopPath(spark, f"{_get_base_dir(spark)}/targets"), "target")
    )


def _get_base_dir(spark: SparkSession) -> str:
    """Return the base directory in Spark's warehouse. It can be overridden only in local mode."""
    is_local = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if is_local and os.environ.get(LOCAL_FOLDER_VARIABLE):
        return os.environ[LOCAL_FOLDER_VARIABLE].rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/kerbline"


class ScratchSpace:
    """A temporary directory for scratch tables.

    As a context manager, it deletes the directory on exit. Otherwise the directory is kept for the
    lazy DataFrames that read it, until an enclosing :func:`released_afterwards` block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = OwnedPath(
            HadoopPath(spark, f"{get_scratch_root(spark)}/kerbline"), "scratch"
        )
        if stack := _cleanup_stack.get():
            stack.push(self)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        with freeing_shuffle_files(df.sparkSession):
            df.write.parquet(path, partitionBy=list(partition_by))
        return self._spark.read.schema(df.schema).parquet(path)

    def save_if_large(self, df: DataFrame) -> DataFrame:
        """Like :meth:`save`, unless ``df`` is cheaper to recompute. It must be deterministic.

        The planner overestimates a small result derived from a large table. Once materialized, it
        can be broadcast based on its actual size, which avoids shuffling the other side of a join.
        """
        return df if is_small(df) else self.save(df)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in its own scratch space so upstream scratch tables can be deleted."""
    return ScratchSpace(df.sparkSession).save(df)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete every scratch space created inside the block."""
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            yield
        finally:
            _cleanup_stack.reset(token)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each action in the block as soon as it finishes."""
    with with_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        yield
