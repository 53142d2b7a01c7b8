"""Query tests with hand-calculated results on small synthetic datasets that include dirty data."""

import math
from datetime import date
from decimal import Decimal

import pytest

from aeromart.catalog import queries
from tests.awkward import AIRCRAFT, AIRPORTS, SEATS, named
from tests.support import (
    assert_same_rows,
    parse_time,
    flight,
    segment,
    update,
    write_tables,
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        name: str, expected: list[tuple], options: dict | None = None, **tables
    ) -> None:
        lookup_tables = {
            "airports_data": AIRPORTS,
            "aircrafts_data": AIRCRAFT,
            "seats": SEATS,
        }
        source = write_tables(tmp_path, **lookup_tables | tables)
        assert_same_rows(queries()[name](spark, source, **options or {}), expected)

    return assert_query_result


def january(day: int) -> date:
    return date(2024, 1, day)


def test_weekly_timetable(check):
    flights = [
        flight(1, "AAA-BBB", "2024-01-01 09:05", flight_no="T1"),
        flight(2, "AAA-BBB", "2024-01-03 09:05", flight_no="T1", status="Cancelled"),
        flight(3, "AAA-BBB", "2024-01-08 09:05", flight_no="T1", aircraft="T02"),
        flight(4, "AAA-BBB", "2024-01-07 10:00", flight_no="T1"),
        flight(5, "AAA-BBB", None, flight_no="T1"),
    ]
    expected = [
        ("T1", "AAA", "BBB", "09:05", "1.3....", january(1), january(8), "S04", 3, 1),
        ("T1", "AAA", "BBB", "10:00", "......7", january(7), january(7), "S04", 1, 0),
    ]
    check("weekly_timetable", expected, flights=flights)


def test_schedule_padding_excludes_arrival_before_departure(check):
    arrival_times = ["10:50", "10:55", "11:00", "11:05", "11:15", "09:00"]
    flights = [
        flight(
            n,
            "AAA-BBB",
            "2024-01-01 10:00",
            late=0,
            actual_arrival=parse_time(f"2024-01-01 {time}"),
        )
        for n, time in enumerate(arrival_times)
    ]
    expected = [("AAA", "BBB", 5, 40.0, 60.0, 67.0, -7.0)]
    check("schedule_padding_per_route", expected, flights=flights)


def test_revenue_counts_as_flown_when_actual_departure_is_null(check):
    check(
        "unflown_revenue_per_day",
        [
            ("Economy", january(1), 400, 0, 400),
            ("Economy", january(2), 0, 100, 300),
            ("Economy", january(4), 0, 100, 200),
            ("Economy", january(5), 0, 100, 100),
        ],
        flights=[
            flight(1, "AAA-BBB", "2024-01-02 10:00", late=0),
            flight(2, "AAA-BBB", "2024-01-03 23:30", late=0, actual_departure=None),
            flight(3, "AAA-BBB", "2024-01-05 10:00", status="Departed"),
            flight(4, "AAA-BBB", "2024-01-06 10:00", status="Scheduled"),
        ],
        bookings=[("BOOK01", parse_time("2024-01-01 08:00"))],
        tickets=[("01", "BOOK01")],
        ticket_flights=[segment("01", n) for n in (1, 1, 2, 3, 4)],
    )


def test_seat_popularity_counts_duplicate_seat_assignment_once(check):
    check(
        "seat_popularity",
        [
            ("T02", "1A", "Economy", 2, 2, 2.0, 100.0),
            ("T02", "1B", "Economy", 2, 0, None, 0.0),
        ],
        seats=[seat for seat in SEATS if seat[0] == "T02"],
        flights=[
            flight(n, "AAA-BBB", "2024-01-01 10:00", aircraft="T02") for n in (1, 2, 3)
        ],
        boarding_passes=[
            *[("01", 1, 1, "1A"), ("02", 1, 2, "1A")],
            *[("03", 2, 3, "1A"), ("04", 2, 1, None)],
        ],
    )


def test_fleet_use_includes_overnight_flight_from_previous_day(check):
    flights = [
        flight(1, "AAA-BBB", "2024-01-01 23:00", 180),
        flight(2, "AAA-BBB", "2024-01-02 01:00", 60),
        flight(3, "AAA-BBB", "2024-01-02 02:00", 30),
        flight(4, "AAA-BBB", "2024-01-02 01:00", -10),
        flight(5, "AAA-BBB", "2024-01-02 01:00", status="Cancelled"),
    ]
    expected = [("S04", january(1), 1, 3.0, 1), ("S04", january(2), 2, 1.5, 2)]
    check("fleet_use_per_day", expected, flights=flights)


def test_quarter_equator_route_exceeds_aircraft_range(spark, tmp_path):
    coordinates = {"AAA": "(0,0)", "BBB": "(90,0)", "CCC": "(1,0)", "DDD": None}
    routes = [
        ("BBB", "S04"),
        ("BBB", "S04"),
        ("BBB", "007"),
        ("CCC", "S04"),
        ("DDD", "S04"),
    ]
    source = write_tables(
        tmp_path,
        aircrafts_data=AIRCRAFT,
        airports_data=[
            (code, named(code), named(code), point)
            for code, point in coordinates.items()
        ],
        flights=[
            flight(n, f"AAA-{dest}", None, aircraft=aircraft)
            for n, (dest, aircraft) in enumerate(routes)
        ],
    )
    [row] = queries()["routes_beyond_aircraft_range"](spark, source).collect()
    expected_distance_km = pytest.approx(6371 * math.pi / 2, abs=0.1)
    assert tuple(row) == ("AAA", "BBB", "S04", expected_distance_km, 1000, 2)


def test_delay_notice_uses_first_announcement_before_departure(check):
    delayed_flights = [
        flight(n, "AAA-BBB", "2024-01-01 10:00", late=1800) for n in (1, 2)
    ]
    updates = [
        update(4, "2024-01-01 08:00", delayed_flights[0] | {"status": "Delayed"}),
        update(1, "2024-01-01 09:00", delayed_flights[0] | {"status": "Delayed"}),
        *[update(2, "2024-01-01 12:00", delayed_flights[0])] * 2,
        update(3, "2024-01-01 10:05", delayed_flights[1] | {"status": "Delayed"}),
        update(
            5, "2024-01-01 12:00", flight(3, "AAA-BBB", "2024-01-01 10:00", late=900)
        ),
    ]
    check(
        "delay_notice_per_airport", [("AAA", 2, 1, 50.0, 120.0)], flight_updates=updates
    )


@pytest.mark.parametrize("holding", [[], [9]])
def test_double_bookings_with_and_without_configured_holding_flight(check, holding):
    check(
        "double_booked_passengers",
        [("p1", 2, 1, 30.0)] + [("p1", 9, 3, 15.0)] * (not holding),
        {"holding_flights": holding},
        flights=[
            flight(n, "AAA-BBB", f"2024-01-01 {time}")
            for n, time in {1: "10:00", 2: "10:30", 3: "11:30", 9: "12:15"}.items()
        ],
        tickets=[("01", "BOOK01", "p1"), ("02", "BOOK01", None)],
        ticket_flights=[
            segment(ticket, n) for ticket in ("01", "02") for n in (1, 1, 2, 3, 9)
        ],
    )


def test_overbooking_limits_exclude_configured_holding_flight(spark, tmp_path):
    flights = [
        flight(n, "AAA-BBB", "2024-01-01 10:00", status="Scheduled") for n in (1, 9)
    ]
    source = write_tables(tmp_path, seats=SEATS, flights=flights)
    limits_df = queries()["overbooking_limits"](spark, source, holding_flights=[9])
    assert {row.flight_id for row in limits_df.collect()} == {1}


def test_mart_coverage_accounts_for_every_row(check):
    check(
        "mart_coverage_audit",
        [
            *[
                ("num_of_flights", outcome, 1)
                for outcome in ("counted", "unnamed_airport", "no_date")
            ],
            ("num_of_passengers", "counted", 4),
            ("num_of_passengers", "unknown_flight", 1),
            ("num_of_bookings", "counted", 2),
            ("num_of_bookings", "no_flight_that_day", 1),
            ("num_of_bookings", "no_date", 1),
            ("num_of_bookings", "unknown_flight", 1),
        ],
        flights=[
            flight(1, "AAA-BBB", "2024-01-02 10:00"),
            flight(2, "ZZZ-BBB", "2024-01-02 10:00"),
            flight(3, "AAA-BBB", None),
        ],
        bookings=[
            ("BOOK01", parse_time("2024-01-02 08:00")),
            ("BOOK02", parse_time("2024-01-01 08:00")),
        ],
        tickets=[("01", "BOOK01"), ("02", "BOOK02")],
        ticket_flights=[
            *(segment(f"0{n}", 1) for n in (1, 1, 2, 3)),
            segment("01", 99),
        ],
    )


def test_hub_connections_include_window_bounds_and_exclude_return_flights(check):
    departure_times = ["10:44", "10:45", "16:00", "16:01"]
    flights = [
        flight(1, "AAA-HUB", "2024-01-01 09:00"),
        flight(2, "HUB-AAA", "2024-01-01 12:00"),
        flight(3, "HUB-BBB", "2024-01-01 12:00", scheduled_arrival=None),
        *[
            flight(4 + n, "HUB-BBB", f"2024-01-01 {time}")
            for n, time in enumerate(departure_times)
        ],
    ]
    expected = [
        ("HUB", january(1), 1, 2, 2.0),
        ("AAA", january(1), 1, 0, 0.0),
        ("BBB", january(1), 4, 0, 0.0),
    ]
    check("hub_connectivity_per_day", expected, flights=flights)


def test_market_with_only_cancelled_nonstop_flight_is_unserved(check):
    check(
        "unserved_markets",
        [("AAA", "CCC", 2, Decimal(300))],
        flights=[
            flight(1, "AAA-BBB", "2024-01-01 08:00"),
            flight(2, "BBB-CCC", "2024-01-01 10:00"),
            flight(3, "AAA-CCC", "2024-01-01 10:00", status="Cancelled"),
        ],
        ticket_flights=[
            *[segment("01", n) for n in (1, 2, 2)],
            *[segment("02", 1), segment("02", 2, amount=None), segment("03", 1)],
        ],
    )


def test_passenger_delay_is_weighted_by_passenger_count(check):
    check(
        "passenger_delay_per_airport_day",
        [("BBB", january(1), 2, 4, 80.0, 130.0, 9.0, 3)],
        flights=[
            flight(n, "AAA-BBB", "2024-01-01 10:00", late=delay_seconds)
            for n, delay_seconds in {1: 3 * 3600, 2: -1200, 3: None}.items()
        ],
        ticket_flights=[*(segment(f"0{n}", 1) for n in (1, 1, 2, 3)), segment("04", 2)],
    )
