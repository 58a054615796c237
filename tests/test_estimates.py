"""Tests comparing sketches and samples against exact results computed in plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.loading.staging import representative_subset
from kerbline.quality import profiling
from kerbline.schema import CATEGORY, LOCATION, STAGING_COLUMNS
from kerbline.sources.tables import read_table
from tests.support import model, rows
from tests.support.rows import read_rows, to_tuples
from tests.support.runs import query


def read_requests_with_agency(data_dir):
    """Yield (code from the agency table, request) for each request with a matching agency."""
    agencies = read_rows(data_dir, "agency")
    codes = {model.fold(row["agency_code"]): row["agency_code"] for row in agencies}
    for row in read_rows(data_dir, "service_request"):
        if code := codes.get(model.fold(row["agency_code"])):
            yield code, row


@query("approx_dimension_sizes")
def test_table_sizes(run, data_dir):
    staged = list(map(model.convert, read_rows(data_dir, "staging_request")))
    valid_location_rows = [
        row for row in staged if not row["bad"] & {"latitude", "longitude"}
    ]
    distinct_keys = {
        "requests": {row["key"] for row in staged} - {""},
        "agencies": {model.fold(row["agency"]) for row in staged} - {None},
        "categories": {
            model.natural_key(row, CATEGORY) for row in staged if row["problem"]
        },
        "locations": {model.natural_key(row, LOCATION) for row in valid_location_rows},
    }
    exact_counts = {entity: len(keys) for entity, keys in distinct_keys.items()}
    estimates = dict(to_tuples(run.result))
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    constants = {name: F.lit(value) for name, value in rows.raw(0).items()}
    staged_df = spark.range(120_000).withColumns(
        {**constants, "unique_key": F.expr("string(id)")}
    )
    baseline = dict(to_tuples(profiling.estimated_table_sizes(staged_df.coalesce(1))))
    with_duplicates = dict(
        to_tuples(profiling.estimated_table_sizes(staged_df.union(staged_df)))
    )
    assert baseline == with_duplicates
    assert baseline["requests"] == pytest.approx(120_000, rel=0.03)


@query("approx_frequent_addresses")
def test_frequent_addresses(run, data_dir):
    staged = read_rows(data_dir, "staging_request")
    exact_counts = Counter(
        model.fold(model.clean(row["incident_address"])) for row in staged
    )
    del exact_counts[None]
    error_bound = exact_counts.total() / 1000

    estimates = dict(to_tuples(run.result))

    assert {
        address for address, count in exact_counts.items() if count >= 2 * error_bound
    } <= {*estimates}
    for address, estimate in estimates.items():
        assert exact_counts[address] >= error_bound
        assert abs(estimate - exact_counts[address]) <= error_bound


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = F.when(row_id % 500 == 0, "frequent").when(row_id % 1250 == 1, "rare")
    df = spark.range(500_000).select(
        value.otherwise(row_id.cast("string")).alias("value")
    )
    actual = dict(to_tuples(profiling.frequent_values(df, "value")))
    assert actual == {"FREQUENT": pytest.approx(1000, abs=500)}


@query("approx_locations_per_month")
def test_locations_per_month(run, data_dir):
    location_ids = defaultdict(list)
    for code, row in read_requests_with_agency(data_dir):
        for month in (None, row["created_date"].date().replace(day=1)):
            location_ids[code, month].append(row["location_id"])

    actual = to_tuples(run.result)

    assert Counter(row[:2] for row in actual) == Counter(location_ids.keys())
    for code, month, request_count, estimate in actual:
        assert request_count == len(location_ids[code, month])
        assert estimate == pytest.approx(
            len({*location_ids[code, month]} - {None}), rel=0.05, abs=3
        )


@query("approx_close_time_quantiles")
def test_close_time_quantiles(run, data_dir):
    durations = defaultdict(list)
    for code, row in read_requests_with_agency(data_dir):
        if (minutes := model.minutes(row)) is not None:
            durations[code, row["created_date"].year].append(minutes)

    actual = to_tuples(run.result)

    assert sorted(row[:2] for row in actual) == sorted(durations)
    for code, year, count, *estimates in actual:
        sorted_durations = sorted(durations[code, year])
        assert count == len(sorted_durations)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in sorted_durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * count)
                ]
            )


@query("representative_subset")
def test_samples_20_percent_of_each_stratum_uniformly(run, data_dir):
    staged = list(map(model.convert, read_rows(data_dir, "staging_request")))
    id_counts = Counter(row["request_id"] for row in staged)
    del id_counts[None]
    strata = defaultdict(list)
    for row in staged:
        if id_counts[row["request_id"]] == 1 and row["created_date"] and row["agency"]:
            month = row["created_date"].date().replace(day=1)
            strata[month, model.fold(row["agency"])].append(row["request_id"])

    sample = to_tuples(run.result)

    expected_sizes = {
        stratum: math.ceil(len(ids) / 5) for stratum, ids in strata.items()
    }
    assert (
        Counter(row[1:] for row in set(sample))
        == Counter(row[1:] for row in sample)
        == expected_sizes
    )
    rank_offsets = [
        (sorted(strata[month, code]).index(request_id) + 0.5) / len(strata[month, code])
        - 0.5
        for request_id, month, code in sample
    ]
    assert abs(sum(rank_offsets)) <= 1.5 * math.sqrt(len(sample))
    raw_by_id = {row["request_id"]: tuple(row["raw"].values()) for row in staged}
    subset_df = run.store.read("staging_subset")
    assert Counter(to_tuples(subset_df, *STAGING_COLUMNS)) == Counter(
        raw_by_id[row[0]] for row in sample
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward):
    staged_df = read_table(spark, awkward, "staging_request")

    def sample_keys(df, seed):
        return sorted(to_tuples(representative_subset(df, seed=seed), "unique_key"))

    assert (
        sample_keys(staged_df.orderBy(F.rand(1)).repartition(5), 0)
        == sample_keys(staged_df, 0)
        != sample_keys(staged_df, 1)
    )
