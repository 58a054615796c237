"""Density map tests covering cell boundaries, ties, and missing categories or coordinates."""

from decimal import Decimal

import pytest

from kerbline.reports.density import density_map
from tests.support.rows import (
    make_category,
    make_location,
    make_request,
    table,
    to_tuples,
)


@pytest.fixture
def tables(spark):
    id_pairs = [
        (1, 1),
        (2, 2),
        (1, 3),
        (2, 3),
        *[(1, 99)] * 3,
        (3, 99),
        (4, 1),
        (None, 1),
        (77, 1),
    ]
    requests = [
        make_request(i, location_id=loc_id, category_id=cat_id)
        for i, (loc_id, cat_id) in enumerate(id_pairs)
    ]
    locations = [
        *(
            make_location(1, "0.3", "-0.000000001"),
            make_location(2, "0.399999999", "-0.1"),
        ),
        *(make_location(3, "-90", "180"), make_location(4, "1", None)),
    ]
    categories = [
        make_category(1, " café "),
        make_category(2, "CAFE"),
        make_category(3, "Noise"),
    ]
    return (
        table(spark, "service_request", requests),
        table(spark, "incident_location", locations),
        table(spark, "problem_category", categories),
    )


def test_cells_floor_coordinates_and_count_distinct_locations(tables):
    coarse, fine = Decimal("0.1"), Decimal("0.001")
    assert sorted(to_tuples(density_map(*tables, [coarse, fine]))) == [
        (fine, -90_000, 180_000, 1, 1, None, 0),
        (fine, 300, -1, 5, 1, "CAFE", 1),
        (fine, 399, -100, 2, 1, "CAFE", 1),
        (coarse, -900, 1800, 1, 1, None, 0),
        (coarse, 3, -1, 7, 2, "CAFE", 2),
    ]


@pytest.mark.parametrize("sizes", [[], ["0"], ["0.0005"], ["10"]])
def test_rejects_invalid_cell_sizes(tables, sizes):
    with pytest.raises(ValueError, match="Cell sizes"):
        density_map(*tables, [*map(Decimal, sizes)])
