"""Helpers for reshaping, unioning and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Build one summary row per spec in a single scan, even when ``df`` is empty.

    Each spec maps output column names to aggregate expressions or constants.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but prevent predicate pushdown.

    Spark pushes filters below projections, which evaluates expensive derived columns twice.
    A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )
