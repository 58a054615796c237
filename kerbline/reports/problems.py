"""Rankings of the most reported problems, citywide and by borough.

Requests are pre-aggregated by category ID, so text matching and ranking run only on the totals.
Each problem's display name is its lexicographically smallest variant among the counted requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.text import fold
from kerbline.operators.joins import lookup_join
from kerbline.reports.star import canonical_borough


def _count_by_problem(
    requests: DataFrame, categories: DataFrame, *group_keys: str
) -> DataFrame:
    return (
        requests.groupBy(*group_keys, "category_id")
        .count()
        .join(categories, "category_id")
        .groupBy(*group_keys, fold("problem").alias("problem_key"))
        .agg(F.min("problem").alias("problem"), F.sum("count").alias("total_requests"))
    )


def _count_by_borough_and_problem(
    requests: DataFrame, locations: DataFrame, categories: DataFrame
) -> DataFrame:
    boroughs = locations.select(
        "location_id", canonical_borough().alias("borough")
    ).dropna()
    requests_with_borough = lookup_join(
        requests.select("location_id", "category_id"), boroughs, "location_id", "inner"
    )
    return _count_by_problem(requests_with_borough, categories, "borough").drop(
        "problem_key"
    )


def top_problems(
    requests: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most reported problems, breaking ties alphabetically."""
    totals = _count_by_problem(requests, categories)
    return (
        totals.orderBy(F.desc("total_requests"), "problem_key")
        .limit(limit)
        .drop("problem_key")
    )


def ranked_problems(
    requests: DataFrame, categories: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` problems with their dense rank.

    A rank depends only on the preceding rows, so the limit can be applied before ranking.
    """
    rank = F.dense_rank().over(Window.orderBy(F.desc("total_requests")))
    ranked = top_problems(requests, categories, limit).withColumn(
        "complaint_rank", rank
    )
    return ranked.orderBy("complaint_rank", fold("problem"))


def top_problems_by_borough(
    requests: DataFrame, locations: DataFrame, categories: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the problems that rank in each borough's ``top_n`` regardless of tie-breaking.

    Tied problems all get the maximum rank of their group: counts 9, 8, 7, 7 rank 1, 2, 4, 4.
    """
    rank_window = Window.partitionBy("borough").orderBy(F.desc("total_requests"))
    return (
        _count_by_borough_and_problem(requests, locations, categories)
        .withColumn("best_place", F.rank().over(rank_window))
        .where(F.col("best_place") <= top_n)
        .withColumn("rank_in_borough", F.count("*").over(rank_window))
        .where(F.col("rank_in_borough") <= top_n)
        .drop("best_place")
        .orderBy("borough", "rank_in_borough", "problem")
    )


def top_ranks_by_borough(
    requests: DataFrame, locations: DataFrame, categories: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return each borough's problems with a dense rank up to ``max_rank``, including all ties."""
    rank = F.dense_rank().over(
        Window.partitionBy("borough").orderBy(F.desc("total_requests"))
    )
    ranked = _count_by_borough_and_problem(requests, locations, categories).withColumn(
        "complaint_rank", rank
    )
    return ranked.where(F.col("complaint_rank") <= max_rank)
