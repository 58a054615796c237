"""Tests for physical plans: column pruning, predicate pushdown, shuffles and broadcasts."""

import re

import pytest

from kerbline.plans import ingest, loads
from kerbline.plans.catalog import named_queries


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(name):
        named_queries()[name](spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("duplicate_request_ids", "unique_key"),
        ("date_validity_check", "created_date closed_date"),
        ("load_coverage_by_month", "unique_key created_date request_id"),
        ("table_counts", ""),
        ("requests_by_borough", "location_id borough"),
        ("top_complaints_by_borough", "location_id category_id borough problem"),
        ("agency_close_time", "agency_code agency_name created_date closed_date"),
    ],
)
def test_scan_prunes_unused_columns(plan_of, as_if_large, name, columns):
    assert get_scanned_columns(plan_of(name)) == set(columns.split())


def test_key_range_filter_is_pushed_down_to_imported_staging(
    spark, sample, tmp_path, capsys
):
    ingest.csv_staging_import(spark, sample, str(tmp_path))
    loads.next_key_batch(spark, str(tmp_path)).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThan\(request_id_check", capsys.readouterr().out
    )


def test_year_filter_is_pushed_down(plan_of):
    [filters] = re.findall(r"PushedFilters: .*", plan_of("month_over_month"))
    assert (
        "GreaterThanOrEqual(created_date" in filters
        and "LessThan(created_date" in filters
    )


@pytest.mark.parametrize(
    "name", ["typed_requests", "csv_import_rejects", "request_id_roundtrip_guard"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert count_operators(plan_of(name), "Exchange") == 0


@pytest.mark.parametrize(
    "name",
    [
        "staging_column_profile",
        "functional_dependency_audit",
        "text_length_profile",
        "approx_dimension_sizes",
    ],
)
def test_profiles_scan_staging_once(plan_of, name):
    assert count_operators(plan_of(name), "Scan parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "busiest_locations_by_borough",
        "top_complaints_by_borough",
        "dense_rank_by_borough",
    ],
)
def test_borough_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit.*\n.*\nArguments: .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["requests_by_borough", "foreign_key_audit", "top_complaints"]
)
def test_tables_above_size_threshold_are_not_broadcast(plan_of, as_if_large, name):
    assert count_operators(plan_of(name), "BroadcastExchange") == 0
