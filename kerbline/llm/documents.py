"""Apply Arrow batch functions to documents and join the results back by row key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays take tens of times a chunk's size. Texts above this size are never split.
CHUNK_BYTES = 2**17
ROW_OVERHEAD_BYTES = 32


def row_key() -> Column:
    """Build a document hash key that handles null or non-unique IDs. Duplicate rows share a key."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def temp_column_name(df: DataFrame, suffix: str) -> str:
    """Return a temporary column name longer than any in ``df``, so it cannot collide."""
    return "_" * max(map(len, df.columns)) + suffix


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project documents to ``row_key``, ``doc_id`` and ``text``."""
    return docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), "text")


def map_text_chunks(
    df: DataFrame, chunk_fn: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map each chunk of ``df`` with ``chunk_fn``, which returns columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if output_batches := [
                pa.record_batch(list(chunk_fn(batch[chunk])), schema=arrow_schema)
                for chunk in _chunk_slices(batch["text"])
            ]:
                yield pa.concat_batches(output_batches)

    return df.mapInArrow(map_batches, schema)


def make_text_udf(
    chunk_fn: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``chunk_fn`` to chunks of text and any extra columns."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        columns = (texts, *extra_columns)
        return pa.concat_arrays(
            [
                chunk_fn(*(column[chunk] for column in columns))
                for chunk in _chunk_slices(texts)
            ]
        )

    return apply


def count_by_bucket(
    df: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count occurrences of each bucket index returned by ``bucket_fn`` across all texts.

    Counts are pre-aggregated per partition, so even a hot bucket shuffles only one row per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for chunk in _chunk_slices(batch["text"]):
                np.add.at(counts, bucket_fn(batch["text"][chunk]), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": nonempty_buckets, "uses": counts[nonempty_buckets]}
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_partition, "slot long, uses long"
    )
    bucket_counts = (
        partial_counts_df.groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    totals[bucket_counts["slot"].to_numpy()] = bucket_counts["uses"].to_numpy()
    return totals


def _chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of ``texts`` of about :data:`CHUNK_BYTES` each."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)])]


def with_result_columns(
    docs: DataFrame,
    results_df: DataFrame,
    columns_fn: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns ``columns_fn`` builds from each document's result struct (null if unmatched).

    ``results_df`` has at most one row per ``row_key`` and grows with the corpus. A shuffle hash
    join avoids both broadcasting it and sorting the texts.
    """
    joined_df, struct_name = _join_on_row_key(docs, results_df, "left")
    return joined_df.withColumns(dict(columns_fn(F.col(struct_name)))).drop(struct_name)


def filter_by_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents with a row key in ``keys_df``."""
    return _join_on_row_key(docs, keys_df.select("row_key"), how)[0]


def _join_on_row_key(
    docs: DataFrame, results_df: DataFrame, how: str
) -> tuple[DataFrame, str]:
    struct_name = temp_column_name(docs, "found")
    struct_df = results_df.select(F.struct("*").alias(struct_name)).hint("shuffle_hash")
    return (
        docs.join(struct_df, row_key() == F.col(struct_name).row_key, how),
        struct_name,
    )
