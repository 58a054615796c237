"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import any_of, integer_divide
from kerbline.runtime.literal import literal_table
from kerbline.runtime.sizing import is_broadcast_by_spark, is_small, shuffle_partitions

_SAMPLE_FRACTION = 0.01
_SPLITS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    key_rows: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most a few rows per key.

    Equivalent to ``df.join(lookup_df, on, how)`` for ``inner``, ``left``, ``left_semi`` and
    ``left_anti``; join keys must have the same types on both sides. A lookup table that passes
    the size check is broadcast. Otherwise skewed keys in ``df`` are salted to spread them across
    tasks. Skew is detected by sampling, unless ``key_rows`` names a column of ``lookup_df`` that
    already holds the row count of every repeated key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if is_small(df) or is_broadcast_by_spark(lookup_df):
        return df.join(prefilter_by_keys(lookup_df, df, keys), keys, how)
    if key_rows:
        salt_counts = _find_skewed_keys(lookup_df, keys, F.col(key_rows))
    else:
        # Sampling only affects partitioning; the join itself reads every row.
        salt_counts = _find_skewed_keys(
            df.where(F.rand(0) < _SAMPLE_FRACTION), keys, F.lit(1)
        )
    if not salt_counts:
        return df.join(lookup_df, keys, how)

    skewed_keys = literal_table(
        df.sparkSession, salt_counts.items(), "_hash long, _pieces int"
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        tagged = side.join(
            F.broadcast(skewed_keys), F.xxhash64(*keys) == F.col("_hash"), "left"
        )
        return tagged.fillna({"_pieces": 1}).drop("_hash")

    # Salting by input partition also spreads identical rows and is deterministic on task retry.
    salt = F.spark_partition_id() % F.col("_pieces")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    salted = with_salt_count(df).withColumn("_salt", salt).drop("_pieces")
    replicated = (
        with_salt_count(lookup_df).withColumn("_salt", all_salts).drop("_pieces")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large ``lookup_df`` to the keys of a small ``df``; otherwise return it unchanged.

    This lets a small batch join a stored table with one scan of that table instead of a shuffle.
    """
    if is_small(df) and not is_small(lookup_df):
        return lookup_df.join(F.broadcast(df.select(*keys)), list(keys), "left_semi")
    return lookup_df


def build_key_range_filter(df: DataFrame, key: str, num_ranges: int = 16) -> Column:
    """Build a predicate of a few ranges covering every value of the integer ``key`` in ``df``.

    The predicate can be pushed down to another table's scan to skip files outside those ranges.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = integer_divide(F.col(key), (max_key - min_key) // num_ranges + 1)
    bounds = df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return any_of(
        F.col(key).between(lower, upper) for _, lower, upper in sorted(bounds)
    )


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight: Column
) -> dict[int, int]:
    """Map the hash of each key too large for one shuffle split to the number of salts it needs.

    The result always has fewer entries than there are splits, regardless of input size.
    """
    num_splits = shuffle_partitions(df.sparkSession) * _SPLITS_PER_PARTITION
    key_sizes = (
        df.select(F.xxhash64(*keys).alias("key_hash"), weight.alias("weight"))
        .rollup("key_hash")
        .agg(F.sum("weight").alias("size"))
    )
    top_key_sizes = dict(key_sizes.orderBy(F.desc("size")).take(num_splits + 1))
    total_size = top_key_sizes.pop(None, 0)
    return {
        key_hash: math.ceil(size * num_splits / total_size)
        for key_hash, size in top_key_sizes.items()
        if size * num_splits > total_size
    }
