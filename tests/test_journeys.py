"""Test that journeys are identical whether legs are shuffled as narrow or full-width rows."""

import re
from decimal import Decimal

import pytest

from aeromart import open_tables
from aeromart.operators.sizes import (
    BROADCAST_SETTING,
    DEFAULT_BROADCAST_BYTES,
    estimated_bytes,
)
from aeromart.plans.commercial import origin_destination_demand
from aeromart.session import using_settings
from tests.support import (
    assert_same_rows,
    parse_time,
    flight,
    get_physical_plan,
    segment,
    write_tables,
)


@pytest.mark.parametrize("tables", ["untidy", "skewed", "empty"])
def test_narrow_legs_preserve_null_duplicate_and_hot_keys(
    spark, request, as_if_huge, tables
):
    folder = request.getfixturevalue(tables)
    full_width_result = origin_destination_demand(spark, folder).toArrow()
    with using_settings(spark, {BROADCAST_SETTING: str(DEFAULT_BROADCAST_BYTES)}):
        assert_same_rows(origin_destination_demand(spark, folder), full_width_result)


def test_narrow_leg_partitions_are_not_coalesced_for_large_table(spark, medium):
    broadcast_threshold = estimated_bytes(open_tables(spark, medium).ticket_flights) - 1
    with using_settings(spark, {BROADCAST_SETTING: str(broadcast_threshold)}):
        plan = get_physical_plan(origin_destination_demand(spark, medium))
    partition_counts = re.findall(r"\(ticket_no#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert partition_counts == [spark.conf.get("spark.sql.shuffle.partitions")]


def test_null_airports_and_arrival_precision_are_preserved(spark, tmp_path):
    # Synthetic flights. The first spans a DST transition in the session time zone.
    arrival_time = parse_time("2024-03-10 03:30:00.000001")
    flights = [
        flight(1, "AAA-BBB", "2024-03-10 01:30", scheduled_arrival=arrival_time),
        flight(2, "BBB-CCC", "2024-03-10 03:30"),
        flight(
            3, "BBB-CCC", "2024-03-11 03:30:00.000001", minutes=-5, arrival_airport=None
        ),
        flight(4, "CCC-DDD", "2024-03-11 05:00", departure_airport=None),
    ]
    segments = [
        segment("01", 1),
        segment("01", 2),
        *[segment("02", n) for n in (1, 3, 4)],
    ]
    source = write_tables(tmp_path, flights=flights, ticket_flights=segments)
    assert_same_rows(
        origin_destination_demand(spark, source),
        [
            ("AAA", "BBB", 1, 1, Decimal(100)),
            ("BBB", "CCC", 1, 1, Decimal(100)),
            ("AAA", None, 1, 0, Decimal(200)),
            (None, "DDD", 1, 1, Decimal(100)),
        ],
    )
