"""Input size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TINY_BYTES = 2**20
_FAN_OUT = 8


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and local relations that ``df`` reads.

    An input of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Whether everything behind ``rows`` fits ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_broadcast_by_spark(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, after column pruning, fits the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan if expensive work on it would otherwise leave most cores idle.

    A medium-sized Parquet file often has a single row group, which only one task can read. Large
    inputs are already parallel, and for tiny inputs the shuffle would cost more than it saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not _TINY_BYTES
        < input_bytes(df)
        < cores * _get_sql_conf(df).filesMaxPartitionBytes()
    ):
        return df
    num_nonempty = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(min(cores, num_nonempty * _FAN_OUT))
        if 0 < 2 * num_nonempty < cores
        else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
