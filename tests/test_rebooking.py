"""Test that rebooking with running totals matches a sequential reference implementation."""

import random
from collections import Counter

import pytest

from aeromart.operators.skew import HOT_GROUP_SETTING
from aeromart.plans.operations import rebook_cancelled_passengers
from aeromart.session import using_settings
from tests.awkward import SEATS
from tests.support import (
    assert_same_rows,
    flight,
    read_tables,
    to_tuples,
    segment,
    write_tables,
)


def rebook_sequentially(folder: str) -> list[tuple]:
    tables = read_tables(folder)
    flights = [
        row for row in tables["flights"].to_pylist() if row["scheduled_departure"]
    ]
    flights.sort(key=lambda row: (row["scheduled_departure"], row["flight_id"]))
    segments = sorted({row[:2] for row in to_tuples(tables["ticket_flights"])})
    capacity = Counter(tables["seats"]["aircraft_code"].to_pylist())
    booked_seats = Counter(flight_id for _, flight_id in segments)

    def is_eligible(candidate: dict, cancelled: dict) -> bool:
        return (
            all(
                candidate[col] == cancelled[col]
                for col in ("departure_airport", "arrival_airport")
            )
            and candidate["status"] != "Cancelled"
            and candidate["scheduled_departure"] > cancelled["scheduled_departure"]
            and booked_seats[candidate["flight_id"]]
            < capacity[candidate["aircraft_code"]]
        )

    rebookings = []
    for cancelled in (row for row in flights if row["status"] == "Cancelled"):
        for ticket in (
            ticket
            for ticket, flight_id in segments
            if flight_id == cancelled["flight_id"]
        ):
            replacement = next(
                (row for row in flights if is_eligible(row, cancelled)), None
            )
            if replacement is None:
                rebookings.append((cancelled["flight_id"], ticket, None, None))
                continue
            booked_seats[replacement["flight_id"]] += 1
            wait_minutes = (
                replacement["scheduled_departure"] - cancelled["scheduled_departure"]
            ).total_seconds() / 60
            rebookings.append(
                (cancelled["flight_id"], ticket, replacement["flight_id"], wait_minutes)
            )
    return rebookings


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_rebooking_matches_sequential_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        rebook_cancelled_passengers(spark, folder), rebook_sequentially(folder)
    )


@pytest.mark.parametrize("hot_rows", ["100000", "12"])
def test_rebooking_handles_skewed_routes_with_many_ties(spark, tmp_path, hot_rows):
    rng = random.Random(7)
    flights = [
        flight(
            flight_id,
            rng.choice(["AAA-BBB"] * 6 + ["BBB-AAA"] * 3 + [f"AAA-X{flight_id % 5}"]),
            f"2024-01-{rng.randint(1, 28):02d} 10:00",
            status=rng.choice(["Cancelled", "Scheduled", "Scheduled"]),
            aircraft=rng.choice(["S04", "S04", "T02", "XXX"]),
        )
        for flight_id in rng.sample(range(1000), 300)
    ]
    segments = [
        segment(str(rng.randrange(500)), row["flight_id"])
        for row in flights
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5] * 8 + [40]))
    ]
    folder = write_tables(
        tmp_path, flights=flights, ticket_flights=segments, seats=SEATS
    )
    with using_settings(spark, {HOT_GROUP_SETTING: hot_rows}):
        assert_same_rows(
            rebook_cancelled_passengers(spark, folder), rebook_sequentially(folder)
        )
