"""Tests for ties, gaps and boundary conditions in reports, using small hand-checkable tables."""

from datetime import datetime

import pytest

from kerbline.reports import closing, places, problems, volume, workload
from tests.support import rows
from tests.support.rows import make_request, to_tuples


def make_requests_df(spark, requests):
    return rows.table(spark, "service_request", requests)


@pytest.fixture
def one_location(spark):
    return rows.table(spark, "incident_location", [rows.make_location(1)])


@pytest.mark.parametrize(
    ("counts", "worst_places", "dense_ranks"),
    [
        ([9, 8, 7, 7, 1], [1, 2], [1, 2, 3, 3]),
        ([9, 7, 7, 1], [1, 3, 3], [1, 2, 2, 3]),
        ([2, 2, 2, 2], [], [1, 1, 1, 1]),
    ],
)
def test_problem_rankings_handle_ties(
    spark, one_location, counts, worst_places, dense_ranks
):
    ids = [key for key, count in enumerate(counts) for _ in range(count)]
    tables = (
        make_requests_df(
            spark,
            (
                make_request(request_id, category_id=key)
                for request_id, key in enumerate(ids)
            ),
        ),
        one_location,
        rows.table(
            spark,
            "problem_category",
            (rows.make_category(key, f"P{key}") for key in set(ids)),
        ),
    )
    assert [
        row[-1] for row in to_tuples(problems.top_problems_by_borough(*tables))
    ] == worst_places
    assert (
        sorted(row[-1] for row in to_tuples(problems.top_ranks_by_borough(*tables)))
        == dense_ranks
    )


def test_month_over_month_compares_only_consecutive_months(spark):
    days = [
        "2019-12-31",
        "2020-01-01",
        "2020-01-31",
        "2020-01-31",
        "2020-02-29",
        "2020-04-01",
    ]
    requests_df = make_requests_df(
        spark, (make_request(key, day) for key, day in enumerate(days))
    )
    assert to_tuples(volume.month_over_month(requests_df)) == [
        (1, 3, None, None, None),
        (2, 1, 3, -2, -66.7),
        (4, 1, None, None, None),
    ]


def test_mean_workload_includes_unknown_codes_and_excludes_agencies_without_requests(
    spark,
):
    codes = ["A", "B", "b ", "C", "C", "C", "GONE", "GONE"]
    requests_df = make_requests_df(
        spark, (make_request(key, agency_code=c) for key, c in enumerate(codes))
    )
    agencies_df = rows.table(
        spark, "agency", (rows.make_agency(code, code) for code in "ABCDEF")
    )
    assert to_tuples(workload.above_average_agencies(requests_df, agencies_df)) == [
        ("C", "C", 3)
    ]


def test_durations_use_wall_clock_time_truncated_to_minutes(spark):
    close_times = ["02:30:59", "02:30:00", "02:29:59", "04:00:59", None]
    requests_df = make_requests_df(
        spark,
        (
            make_request(
                key, "2020-03-08 02:30", close_time and f"2020-03-08 {close_time}"
            )
            for key, close_time in enumerate(close_times)
        ),
    )
    agencies_df = rows.table(spark, "agency", [rows.make_agency()])
    stats_df = closing.agency_close_time(requests_df, agencies_df, min_closed=3)
    assert to_tuples(stats_df) == [("PARKS", "Parks Office", 3, 0.5, 0.1)]
    assert closing.agency_close_time(requests_df, agencies_df, min_closed=4).isEmpty()


def test_closed_before_created_count_is_null_without_closed_requests(spark):
    [audit_row] = to_tuples(
        closing.date_audit(make_requests_df(spark, [make_request(1)]))
    )
    assert audit_row[2:] == (1, None)


def test_gap_of_exactly_one_day_continues_episode(spark, one_location):
    times = {9: "01 23:00:00", 4: "01 23:00:00", 1: "02 23:00:00", 2: "03 23:00:01"}
    requests_df = make_requests_df(
        spark, (make_request(key, f"2020-01-{time}") for key, time in times.items())
    )
    assert to_tuples(places.repeat_episodes(requests_df, one_location)) == [
        (4, 1, 1, 3, datetime(2020, 1, 1, 23), datetime(2020, 1, 2, 23))
    ]
