"""Column functions on hand-picked values. The malformed ones are made up for the tests."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from kerbline.functions import measures, parsing, text
from kerbline.runtime.literal import literal_table
from tests.support import model
from tests.support.rows import to_tuples


def assert_maps(spark, column_fn, expected):
    df = literal_table(spark, [(value,) for value in expected], "value string")
    assert (
        dict(to_tuples(df.withColumn("result", column_fn(F.col("value"))))) == expected
    )


def test_fold_normalizes_only_case_accents_and_trailing_spaces(spark):
    expected = {
        **dict.fromkeys(["Café ", "CAFE", "café"], "CAFE"),
        **{
            " a\t": " A\t",
            "Straße": "STRASSE",
            "Việt": "VIET",
            "太吵 🙉": "太吵 🙉",
            None: None,
        },
    }
    assert_maps(spark, text.fold, expected)


def test_fold_matches_unicode_decomposition(spark):
    blocks = [(0xC0, 0x180), (0x386, 0x3CF), (0x400, 0x460), (0x1E00, 0x1F00)]
    letters = [
        chr(code) for block in blocks for code in range(*block) if chr(code).isalpha()
    ]
    assert_maps(spark, text.fold, {letter: model.fold(letter) for letter in letters})


def test_match_key_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "n"),
        ("axb", "c"),
        ("a", "bxc"),
    ]
    df = literal_table(spark, [*pairs, ("Á ", None)], "one string, two string")
    keys = to_tuples(df.select(text.match_key(["one", "two"]).alias("key")))
    assert len(set(keys)) == len(pairs)
    assert keys[0] == keys[-1]


def test_valid_id_accepts_only_canonical_non_negative_longs(spark):
    invalid = ["007", "+7", "-7", "7\n", "７", "", str(2**63), None]
    expected = {"0": 0, "70": 70, str(2**63 - 1): 2**63 - 1, **dict.fromkeys(invalid)}
    assert_maps(spark, parsing.valid_id, expected)


def test_timestamps_are_parsed_without_time_zone(spark):
    common_cases = {
        "01/02/2020 12:00:00 AM": datetime(2020, 1, 2),
        "01/02/2020 12:00:00 pm": datetime(2020, 1, 2, 12),
        "03/08/2020 02:30:00 AM": datetime(2020, 3, 8, 2, 30),
        "02/29/2000 11:59:59 PM": datetime(2000, 2, 29, 23, 59, 59),
        "02/29/1900 01:00:00 AM": None,
    }
    unpadded = "3/8/2020 2:30:5 am"
    assert_maps(spark, parsing.valid_time, {**common_cases, unpadded: None})
    assert_maps(
        spark,
        parsing.lenient_time,
        {**common_cases, unpadded: datetime(2020, 3, 8, 2, 30, 5)},
    )


def test_coordinates_are_validated_at_full_precision_and_rounded_half_away_from_zero(
    spark,
):
    expected = {
        "90": Decimal(90),
        "-089.99999999999999999999": Decimal(-90),
        "90.00000000000000000001": None,
        "-0.0000000005": Decimal("-0.000000001"),
        "0.00000000049999999999": Decimal(0),
        "4e1": None,
    }
    assert_maps(
        spark, lambda value: parsing.parse_valid_coordinate(value, 90), expected
    )


def test_lenient_coordinate_accepts_any_number_within_decimal_range(spark):
    expected = {
        **{"-.5": Decimal("-0.5"), "3.8E+1": Decimal(38), "5e-10": Decimal("1e-9")},
        **dict.fromkeys(["1e-999999999", "0e400"], Decimal(0)),
        **dict.fromkeys(
            ["1e999999999", "999.9999999995", "1d", "Infinity", "38\n", "."]
        ),
    }
    assert_maps(spark, parsing.lenient_coordinate, expected)


def test_ratios_round_exactly_half_away_from_zero(spark):
    cases = [(20100, 20000), (-20100, 20000), (-1, 1000), (2, 3), (2**62, 2**61 + 1)]
    df = literal_table(spark, cases, "above long, below long")
    ratio = measures.rounded_ratio(F.col("above"), F.col("below"), 2).alias("ratio")
    actual = [repr(value) for (value,) in to_tuples(df.select(ratio))]
    assert actual == ["1.01", "-1.01", "0.0", "0.67", "2.0"]
