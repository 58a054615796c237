"""Compare the generic operators with brute-force results, including on heavily skewed input."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.operators.components import connected_components
from kerbline.operators.joins import lookup_join, build_key_range_filter
from kerbline.operators.numbering import (
    distinct_key_id,
    with_global_row_number,
    with_running_totals,
)
from kerbline.operators.quantiles import exact_percentiles
from kerbline.runtime.literal import literal_table
from kerbline.runtime.scratch import ScratchSpace
from tests.support.rows import to_tuples


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows, of which half share one hot key and a quarter have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 5000 END")
    return spark.range(120_000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(4000).selectExpr("id AS key", "hex(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, as_if_large, how):
    actual = Counter(to_tuples(lookup_join(skewed, names, "key", how)))
    assert actual == Counter(to_tuples(skewed.join(names, "key", how)))


def test_lookup_distributes_identical_rows_across_partitions(
    skewed, names, as_if_large
):
    def get_max_partition_size(joined_df):
        return max(
            Counter(to_tuples(joined_df.select(F.spark_partition_id()))).values()
        )

    assert get_max_partition_size(skewed.join(names, "key", "left")) >= 60_000
    assert get_max_partition_size(lookup_join(skewed, names, "key")) < 35_000


def test_small_batch_lookup_does_not_broadcast_large_table(spark):
    batch_df = literal_table(spark, [(5,), (5,), (-1,), (None,)], "id long")
    unmatched_df = lookup_join(batch_df, spark.range(5_000_000), "id", "left_anti")
    assert Counter(to_tuples(unmatched_df)) == {(-1,): 1, (None,): 1}


def test_lookup_rejects_full_outer_join(skewed, names):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, names, "key", "full")


def test_row_numbers_follow_lexicographic_order_across_partitions(spark, as_if_large):
    keys_df = spark.range(3000).selectExpr("string(id * 7) AS key")
    with ScratchSpace(spark) as scratch:
        actual = to_tuples(
            with_global_row_number(keys_df, "key", "place", scratch), "place", "key"
        )
    assert sorted(actual) == list(enumerate(sorted(str(n * 7) for n in range(3000)), 1))


def test_distinct_key_ids_are_unique_nearly_contiguous_and_deterministic(spark):
    def assign_ids(keys_df):
        return dict(
            to_tuples(keys_df.withColumn("number", distinct_key_id(spark, "id")))
        )

    ids_by_key = assign_ids(spark.range(20_000))
    assert len(set(ids_by_key.values())) == 20_000
    assert 1 <= min(ids_by_key.values()) and max(ids_by_key.values()) < 24_000
    assert assign_ids(spark.range(20_000).repartition(3)) == ids_by_key


def test_percentiles_match_nearest_rank_per_group(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(5000)],
        "tied": [5] * 900 + [rng.randint(0, 9) for _ in range(100)],
        "pair": [9, 1],
        "single": [-4],
    }
    rows = [(name, value) for name, group in groups.items() for value in group]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    df = literal_table(spark, rows, "name string, value long")
    buckets = [F.floor(F.col("value") / width) for width in (100_000, 1000)]

    result_df = exact_percentiles(df, ["name"], "value", buckets, percentiles)

    assert sorted(to_tuples(result_df)) == sorted(
        (name, len(group))
        + tuple(
            sorted(group)[math.ceil(len(group) * p / 100) - 1]
            for p in percentiles.values()
        )
        for name, group in groups.items()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain_edges = [(n, n + 1) for n in range(2000)]
    star_edges = [(-1, -n) for n in range(2, 3000)]
    random_edges = [
        (rng.randint(5000, 5600), rng.randint(5000, 5600)) for _ in range(300)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5] + [(9000, 9000)]
    disjoint_sets = {}
    for source, target in edges:
        smaller, larger = sorted(
            (disjoint_sets.setdefault(node, {node}) for node in (source, target)),
            key=len,
        )
        larger |= smaller
        disjoint_sets.update(dict.fromkeys(smaller, larger))

    actual = defaultdict(list)
    with ScratchSpace(spark) as scratch:
        edges_df = literal_table(spark, edges, "source long, target long")
        for node, component in to_tuples(connected_components(edges_df, scratch)):
            actual[component].append(node)

    expected = {id(nodes): nodes for nodes in disjoint_sets.values() if len(nodes) > 1}
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_running_totals_carry_over_across_key_ranges(spark):
    totals_df = with_running_totals(spark.range(1, 10_000), "id", {"total": "id"})
    assert sorted(to_tuples(totals_df)) == [
        (n, n * (n + 1) // 2) for n in range(1, 10_000)
    ]


@pytest.mark.parametrize("wanted", [[], [None], [None, 5, 6, 900, 901, 902]])
def test_key_range_filter_matches_requested_keys_and_skips_gaps(spark, wanted):
    range_filter = build_key_range_filter(
        literal_table(spark, zip(wanted), "id long"), "id"
    )
    assert sorted(to_tuples(spark.range(1000).where(range_filter))) == [
        *zip(wanted[1:])
    ]
