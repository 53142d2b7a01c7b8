"""Test rotations against a brute-force reference that assigns aircraft in departure order."""

import random
from datetime import datetime, timedelta

import pytest

from aeromart.plans.operations import aircraft_rotation_delays
from tests.support import assert_same_rows, flight, read_tables, write_tables

MIN_TURNAROUND = timedelta(minutes=30)


def brute_force_rotations(folder: str) -> list[tuple]:
    flights = [
        row
        for row in read_tables(folder)["flights"].to_pylist()
        if row["status"] != "Cancelled"
        and row["scheduled_departure"]
        and row["scheduled_arrival"]
        if row["scheduled_arrival"] > row["scheduled_departure"]
    ]
    unmatched_arrivals, legs = [], {}
    for row in sorted(
        flights, key=lambda row: (row["scheduled_departure"], row["flight_id"])
    ):
        flight_id, aircraft, scheduled_at = (
            row["flight_id"],
            row["aircraft_code"],
            row["scheduled_departure"],
        )
        candidates = [
            arrival
            for arrival in unmatched_arrivals
            if arrival["aircraft_code"] == aircraft
            if arrival["arrival_airport"] == row["departure_airport"]
            if arrival["scheduled_arrival"] + MIN_TURNAROUND <= scheduled_at
        ]
        legs[flight_id] = (flight_id, aircraft, flight_id, 1, None, None)
        if candidates:
            inbound = max(
                candidates, key=lambda x: (x["scheduled_arrival"], -x["flight_id"])
            )
            unmatched_arrivals.remove(inbound)
            arrived_at = inbound["actual_arrival"]
            departed_at = row["actual_departure"]
            inherited_delay = None
            if arrived_at and departed_at:
                inherited_delay = max(
                    0.0,
                    (
                        min(departed_at, arrived_at + MIN_TURNAROUND) - scheduled_at
                    ).total_seconds()
                    / 60,
                )
            inbound_id, _, rotation_id, leg_no, _, _ = legs[inbound["flight_id"]]
            legs[flight_id] = (
                flight_id,
                aircraft,
                rotation_id,
                leg_no + 1,
                inbound_id,
                inherited_delay,
            )
        unmatched_arrivals.append(row)
    return list(legs.values())


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_rotations_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        aircraft_rotation_delays(spark, folder), brute_force_rotations(folder)
    )


def test_high_frequency_routes_with_ties_and_long_rotations(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(3)
    flights = [
        flight(
            flight_id,
            rng.choice(["AAA-BBB", "BBB-AAA", "AAA-AAA"]),
            str(datetime(2024, 1, 1) + MIN_TURNAROUND * rng.randrange(150)),
            minutes=rng.choice([30, 60]),
            late=rng.choice([None, -60, 0.5, 1500]),
        )
        for flight_id in range(400)
    ]
    folder = write_tables(tmp_path, flights=flights)
    assert_same_rows(
        aircraft_rotation_delays(spark, folder), brute_force_rotations(folder)
    )
