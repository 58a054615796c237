"""Row numbers, running totals and ids without a single-partition sort of all rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.runtime.literal import literal_table
from kerbline.runtime.scratch import ScratchSpace
from kerbline.runtime.sizing import shuffle_partitions


def with_global_row_number(
    df: DataFrame,
    key: str,
    output_column: str,
    scratch: ScratchSpace,
    count_as: str | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based row number ordered by the unique column ``key``.

    Rows are range-partitioned, sorted and numbered within each partition. The result is
    materialized because Spark would pick different boundaries on recomputation. Per-partition
    counts then convert local row numbers to global ones. ``count_as`` names an optional column
    for the total row count.
    """
    partitioned = scratch.save(
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - first_serial))
        next_row_number += row_count
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets_df = literal_table(df.sparkSession, offsets, "_range int, _offset long")
    numbered = partitioned.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(output_column)
    )
    return (
        numbered.withColumn(count_as, F.lit(next_row_number - 1))
        if count_as
        else numbered
    )


def with_running_totals(
    df: DataFrame, order_column: str, sum_columns: Mapping[str, str]
) -> DataFrame:
    """Add running totals ordered by the consecutive row numbers in ``order_column``.

    ``sum_columns`` maps output names to input columns. Rows are summed in blocks of 4,096, so only
    the block totals are shuffled to a single partition.
    """
    with_blocks = df.withColumn("_run", F.shiftright(order_column, 12))
    preceding_blocks = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = with_blocks.groupBy("_run").agg(
        *(
            F.sum(F.sum(column)).over(preceding_blocks).alias(name)
            for name, column in sum_columns.items()
        )
    )
    block_window = Window.partitionBy("_run").orderBy(order_column)
    totals = (
        (F.zeroifnull(name) + F.sum(column).over(block_window)).alias(name)
        for name, column in sum_columns.items()
    )
    return with_blocks.join(block_offsets, "_run").select(*df.columns, *totals)


def distinct_key_id(spark: SparkSession, key: str, *group_columns: str) -> Column:
    """Generate a positive id for each distinct ``key``, unique within ``group_columns``.

    Keys are hashed into ``n`` buckets; bucket ``i`` assigns ``i + 1``, ``i + 1 + n`` and so on.
    The ids are nearly gapless, need no counting pass and are deterministic across retries.
    """
    num_buckets = shuffle_partitions(spark) * 4
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    row_number = F.row_number().over(
        Window.partitionBy(bucket, *group_columns).orderBy(key)
    )
    return (row_number.cast("long") - 1) * num_buckets + bucket + 1
