"""Test column expressions on edge cases that a naive implementation would get wrong."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart import functions
from tests.support import parse_time


def evaluate(spark, column: Column, schema: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def assert_maps(spark, column: Column, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column, schema, cases))) == cases


def test_english_extracts_en_key_from_valid_json_only(spark):
    # The inputs are synthetic, and most are intentionally invalid.
    cases = {
        '{"en": "Alder", "ru": "x"}': "Alder",
        '{"ru": "x", "en": " alder "}': " alder ",
        '{"en": "A \\"B\\" \\u00e8"}': 'A "B" è',
        '{"en": ""}': "",
        '{"en": null}': None,
        '{"EN": "Alder"}': None,
        '{"inner": {"en": "Alder"}}': None,
        '{"en": "Alder", "ru": "': None,
        '{"en": "Alder"} and more': None,
        '{"en": "Alder"}}': None,
        '{"en":"A"},"ru":"B"': None,
        '{"en":"A"},"complete":true} junk': None,
        '{"en":"A"},0] junk': None,
        "{'en': 'Alder'}": None,
        '[{"en": "Alder"}]': None,
        "Alder": None,
        "": None,
        None: None,
    }
    assert_maps(spark, functions.english("text"), "text string", cases)


def test_coordinates_parse_signed_and_integer_values(spark):
    cases = {
        "(37.5,55.25)": [37.5, 55.25],
        "( -70 , -0.5 )": [-70.0, -0.5],
        "(1,2,3)": [1.0, 2.0],
        "(5)": [5.0, None],
        "": [None, None],
        None: [None, None],
    }
    point = F.array(functions.longitude("text"), functions.latitude("text"))
    assert_maps(spark, point, "text string", cases)


def test_great_circle_distance_from_identical_to_antipodal_points(spark):
    pairs = [
        (10, 50, 10, 50),
        (0, 0, 0, 90),
        (179, 0, -179, 0),
        (-40, 8, 140, -8),
        (1, None, 2, 3),
    ]
    km_per_degree = math.pi * 6371 / 180
    actual = evaluate(
        spark, functions.great_circle_km(*"abcd"), "a int, b int, c int, d int", pairs
    )
    assert actual == pytest.approx(
        [0, 90 * km_per_degree, 2 * km_per_degree, 180 * km_per_degree, None]
    )


def test_quotient_matches_exact_half_up_rounding(spark):
    rng = random.Random(1)
    pairs = [(1005, 1000), (-1005, 1000), (10**12 - 1, 2 * 10**14), (0, 7)]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([3, 8, 40, 60, 200])) for _ in range(300)
    ]

    def divide_half_up(dividend: int, divisor: int) -> Decimal:
        hundredths = math.floor(Fraction(100 * abs(dividend), divisor) + Fraction(1, 2))
        return Decimal(hundredths if dividend > 0 else -hundredths) / 100

    quotient = functions.quotient_to_hundredths("a", F.col("b"))
    assert_maps(
        spark,
        quotient,
        "a long, b long",
        {pair: divide_half_up(*pair) for pair in pairs},
    )


def test_number_formatting_rounds_half_to_even(spark):
    cases = {
        1234.5: "1,234.50",
        0.125: "0.12",
        0.135: "0.14",
        2.675: "2.68",
        0.125 + 5e-10: "0.12",
        0.125 + 5e-9: "0.13",
        999.999: "1,000.00",
        None: None,
    }
    assert_maps(spark, functions.two_decimals_text("value"), "value double", cases)


def test_percent_is_null_for_zero_denominator_or_null_input(spark):
    cases = {(1, 4): 25.0, (0, 4): 0.0, (1, 0): None, (None, 4): None, (1, None): None}
    assert_maps(spark, functions.percent("part", "whole"), "part int, whole int", cases)


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    value_counts = [(None, 9), ("b", 3), ("a", 3), ("A", 1)]
    mode = functions.most_frequent("value", "copies")
    assert evaluate(spark, mode, "value string, copies int", value_counts) == ["a"]


def test_durations_preserve_or_truncate_fractional_seconds_and_ignore_dst(spark):
    durations_by_interval = {
        ("2024-01-01 00:00:00.900", "2024-01-01 00:00:01.100"): (Decimal("0.2"), 1),
        ("2024-01-01 00:00:01.900", "2024-01-01 00:00:01.100"): (Decimal("-0.8"), 0),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.500"): (1, 1),
        ("2024-03-10 01:30", "2024-03-10 03:30"): (7200, 7200),
        ("2024-01-01 00:00", None): (None, None),
    }
    durations = F.struct(
        functions.seconds_between("a", "b"), functions.whole_seconds_between("a", "b")
    )
    cases = {
        (parse_time(start), parse_time(end)): seconds
        for (start, end), seconds in durations_by_interval.items()
    }
    assert_maps(spark, durations, "a timestamp_ntz, b timestamp_ntz", cases)


def test_month_start_and_date_formatting(spark):
    month_and_day = F.struct(
        functions.month_start("time"), functions.day_text(F.to_date("time"))
    )
    cases = {
        parse_time("2024-02-29 23:59:59.999999"): (date(2024, 2, 1), "29-02-2024"),
        parse_time("2024-03-01 00:00"): (date(2024, 3, 1), "01-03-2024"),
        None: (None, None),
    }
    assert_maps(spark, month_and_day, "time timestamp_ntz", cases)


def test_non_iana_time_zones_fall_back_to_utc(spark):
    cases = {zone: zone for zone in ("Asia/Kolkata", "Etc/GMT+3")}
    cases |= dict.fromkeys(
        ["asia/kolkata", "+03:00", "PST", "UTC,UTC", "No/Town", "", None], "UTC"
    )
    assert_maps(spark, functions.known_zone_or_utc("zone"), "zone string", cases)
