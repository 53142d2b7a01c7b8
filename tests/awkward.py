"""A small airline dataset in which every row covers an edge case.

All names, document numbers, phone numbers and addresses are synthetic. The malformed JSON and
export lines are intentional.
"""

import json
from decimal import Decimal

from tests.support import parse_time, flight, segment, update


def named(english_name: str) -> str:
    return json.dumps({"en": english_name, "ru": "имя"}, ensure_ascii=False)


AIRPORTS = [
    ("AAA", named("Alder Field"), named("Alder"), "(10.5,50.25)", "Europe/Athens"),
    (
        "AAB",
        '{"ru": "x", "en": "Alder Field"}',
        named("Alder"),
        "( 10.5, 50.25 )",
        "Asia/Kolkata",
    ),
    ("BBB", named('Birch "Main"'), named("Birch"), "(-70,-33)", "America/St_Johns"),
    ("CCC", '{"en":"C\\u00e8dre"}', named("Cedar"), "(179.9,0)", "Pacific/Kiritimati"),
    ("DDD", '{"en": "Cut off", "ru": "', "Plain text", "", "Nowhere/Town"),
    ("EEE", None, None, None, None),
    ("FFF", named("alder field "), named("Ålder"), "(5)", "+03:00"),
    ("IDL", named("Idle"), named("Idle"), "(1,1)", "UTC"),
    ("IDM", named("Idle"), '{"ru": "only"}', "(1,1)", "UTC"),
]

AIRCRAFT = [
    ("S04", named("Swift"), 1000),
    ("T02", named("Swift"), 1000),
    ("BIZ", named("Bizjet"), 6000),
    ("007", named("Seatless"), None),
    ("NEW", "not json", 9000),
]

SEATS = [
    ("S04", "1A", "Business"),
    ("S04", "2A", "Comfort"),
    ("S04", "3A", "Economy"),
    ("S04", "3B", "Economy"),
    ("T02", "1A", "Economy"),
    ("T02", "1B", "Economy"),
    ("BIZ", "1A", "Business"),
    ("UNL", "1A", "Economy"),
    ("UNL", "1B", "economy"),
    ("UNL", "1C", "Economy"),
]

FLIGHTS = [
    # Mean delay of exactly 0.305 seconds outbound and exactly -0.005 minutes on the return route.
    flight(1, "AAA-BBB", "2023-12-31 08:00", late=0.61),
    flight(2, "AAB-BBB", "2023-12-31 23:59:59.900", late=0, aircraft="T02"),
    flight(3, "BBB-AAA", "2023-12-31 09:00", late=-0.3),
    # Layovers of exactly 45 minutes, exactly 24 hours, and 24 hours plus one second.
    flight(4, "BBB-CCC", "2023-12-31 09:45", late=900, aircraft="BIZ"),
    flight(5, "CCC-DDD", "2024-01-01 10:45", late=900.000001, aircraft="UNL"),
    flight(6, "DDD-EEE", "2024-01-02 11:45:01", late=-120, aircraft="007"),
    # Arrivals exactly 72 hours after the first midnight, and just past that boundary.
    flight(7, "EEE-FFF", "2024-01-02 23:00", status="ARRIVED"),
    flight(8, "EEE-ZZZ", "2024-01-02 23:00:01", status="Arrived "),
    flight(9, "ZZZ-AAA", "2024-01-20 00:00:00.900", late=0.2, aircraft="XXX"),
    flight(10, "AAA-AAA", "2024-01-20 12:00", minutes=0, late=30),
    flight(11, "AAA-BBB", None, actual_departure=parse_time("2024-01-05 10:00")),
    flight(12, "FFF-AAA", "2024-01-09 10:00", late=5, scheduled_arrival=None),
    # Cancellations, with an operating flight at the same time and a later one with too few seats.
    flight(13, "AAA-BBB", "2024-02-01 10:00", status="Cancelled"),
    flight(14, "AAA-BBB", "2024-02-01 10:00", status="Scheduled"),
    flight(15, "AAA-BBB", "2024-02-01 12:00:30", status="Scheduled", aircraft="T02"),
    flight(16, "AAA-BBB", "2024-02-02 09:00", status="Cancelled", late=60),
    flight(17, "AAA-BBB", "2024-02-29 09:00", late=1800, aircraft="UNL"),
    flight(18, "AAA-BBB", None, status="Cancelled"),
    # DST transitions: nonexistent or ambiguous local times in the session and airport time zones.
    flight(19, "BBB-AAA", "2024-03-10 02:30", late=3600),
    flight(20, "AAA-CCC", "2023-10-29 00:30", late=60),
    flight(
        21,
        "AAA-CCC",
        "2023-10-29 01:30",
        status="Departed",
        late=0,
        actual_arrival=None,
    ),
]

BOOKINGS = [
    ("BOOK01", parse_time("2023-12-31 00:00"), Decimal("900.00")),
    ("BOOK02", parse_time("2023-12-31 05:59:59.999999"), Decimal("200.01")),
    ("BOOK03", parse_time("2024-02-01 06:00"), None),
    ("BOOK04", parse_time("2023-11-15 18:00"), Decimal("-5.00")),
    ("EMPTY0", parse_time("2023-11-15 12:00"), Decimal("0.00")),
    ("LATE00", parse_time("2024-03-10 02:30"), Decimal("99999999.99")),
]

TICKETS = [
    (
        "01",
        "BOOK01",
        "p2",
        "ANN ASH",
        '{"phone": "+999001", "email": "ann@example.test"}',
    ),
    ("02", "BOOK01", "p3", "BO BEECH", '{"email": "bo@example.test"}'),
    ("03", "BOOK02", "p3", None, '{"phone": "+999003", "email": "cut'),
    ("04", "BOOK02", "p1", "CY  CEDAR", "{}"),
    ("05", "BOOK03", None, "DI DATE", '{"note": {"phone": "+999005"}}'),
    ("06", "BOOK03", "P1", "ED ELM", None),
    ("07", "GONE00", "p4", "FAY FIR", '{"phone": "+999007"}'),
    ("08", "GONE00", "p5", "GUS GUM", None),
    ("09", "BOOK04", None, "HAL HAZEL", None),
    ("10", "LATE00", "p2", "ann ash", '{"phone": ""}'),
    ("11", "LATE00", "p2", "Ann Ash", None),
]

SEGMENTS = [
    *[segment("01", flight_id) for flight_id in (6, 1, 5, 4, 4, 4, 13)],
    segment("02", 1, "Business", "300.00"),
    segment("02", 3, "Comfort", None),
    segment("02", 13),
    segment("03", 2, amount="0.00"),
    segment("03", 13),
    segment("03", 14),
    segment("04", 2, "economy"),
    segment("04", 404),
    segment("04", 11),
    segment("05", 16),
    segment("05", 4, "Business"),
    segment("06", 4, "Business"),
    segment("06", 15),
    segment("06", 17),
    segment("06", 18),
    segment("07", 9, amount=None),
    segment("07", 12),
    segment("07", 16),
    segment("10", 16),
    segment("10", 19, amount="99999999.99"),
    segment("10", 20, amount="99999999.99"),
    segment("99", 13),
    segment("99", 17, "Promo"),
    segment("99", 2, "Business"),
]

BOARDING_PASSES = [
    ("01", 1, 1, "3A"),
    ("01", 1, 1, "3A"),
    ("02", 1, 2, "3A"),
    ("02", 3, 1, "9Z"),
    ("03", 2, 1, None),
    ("04", 2, 2, None),
    ("01", 6, 1, "1A"),
    ("05", 4, 1, "1A"),
    ("04", 404, 1, "1A"),
    ("98", 404, 2, "1A"),
    ("98", 17, 1, "1B"),
    ("06", 17, 2, "1a"),
    ("07", 9, 1, "1A"),
]

UPDATES = [
    # A newer update that arrives out of order and is duplicated.
    update(1, "2024-03-20 12:00", flight(1, "BBB-AAA", "2024-01-15 08:00", late=120)),
    update(1, "2024-03-20 12:00", flight(1, "BBB-AAA", "2024-01-15 08:00", late=120)),
    update(2, "2024-03-19 12:00", FLIGHTS[0] | {"status": "Delayed"}),
    # Tied timestamps: the higher update number wins and deletes the day's only flight.
    update(3, "2024-03-20 12:00", FLIGHTS[4]),
    update(4, "2024-03-20 12:00", FLIGHTS[4], is_deleted=True),
    # Deleted, then restored without its actual departure time.
    update(5, "2024-03-20 12:00", FLIGHTS[18]),
    update(6, "2024-03-21 12:00", FLIGHTS[18], is_deleted=True),
    update(7, "2024-03-22 12:00", FLIGHTS[18]),
    update(8, "2024-03-23 12:00", FLIGHTS[18] | {"actual_departure": None}),
    update(9, "2024-03-20 12:00", flight(404, "AAA-CCC", "2024-04-01 08:00", late=45)),
    update(
        10,
        "2024-03-20 12:00",
        flight(405, "AAA-CCC", "2024-04-02 08:00"),
        is_deleted=True,
    ),
    update(11, "2024-03-20 12:00", FLIGHTS[16] | {"scheduled_departure": None}),
]

EXPORT_LINES = [
    "book_ref,book_date,total_amount",
    None,
    "",
    " ",
    "NEW001,2024-03-01 01:00:00+03,10.00",
    "NEW001,2024-02-29 23:00:00-14,",
    "NEW001,2024-02-30 10:00:00+00,30.00",
    "BOOK01,2023-12-31 03:00:00+03,900.00",
    "BOOK03,2024-02-01 06:00:00-00,",
    "BOOK04,2023-11-15 18:00:00+00,",
    "000007,2024-03-10 02:30:00+00,00000001.50",
    "NEW002,2024-03-01 10:00:00+15,1.00",
    "NEW002,2024-03-01 24:00:00+00,1.00",
    "NEW002,2024-03-01 23:59:60+00,1.00",
    "NEW002,2023-02-29 10:00:00+00,1.00",
    "NEW002,0000-01-01 10:00:00+00,1.00",
    "NEW002,2024-03-01T10:00:00+00,1.00",
    "NEW002,2024-03-01 10:00:00+03:00,1.00",
    "NEW002,2024-03-01 10:00:00+00,1.00\n",
    "NEW002,2024-03-01 10:00:00+00,100000000.00",
    "NEW002,2024-03-01 10:00:00+00,-1.00",
    "NEW002,2024-03-01 10:00:00+00,١.٠٠",
    "NEW002,2024-03-01 10:00:00+00,1,00",
    "NEW002,2024-03-01 10:00:00+00,1.00,",
    "NEW002\n,2024-03-01 10:00:00+00,1.00",
    "new002,bad,bad",
    ",,",
]

EDGE_CASE_TABLES = {
    "airports_data": AIRPORTS,
    "aircrafts_data": AIRCRAFT,
    "seats": SEATS,
    "flights": FLIGHTS,
    "bookings": BOOKINGS,
    "tickets": TICKETS,
    "ticket_flights": SEGMENTS,
    "boarding_passes": BOARDING_PASSES,
    "flight_updates": UPDATES,
    "booking_export": list(enumerate(EXPORT_LINES)),
}

# Synthetic data: the rows above, plus rows with null keys or duplicate IDs.
DIRTY_TABLES = EDGE_CASE_TABLES | {
    "flights": [
        *FLIGHTS,
        FLIGHTS[0],
        FLIGHTS[3],
        FLIGHTS[16]
        | {
            "departure_airport": "BBB",
            "scheduled_departure": parse_time("2024-02-01 09:00"),
        },
        flight(30, "AAA-BBB", "2023-12-31 20:00") | {"flight_id": None},
        flight(31, "AAA-BBB", "2023-12-31 20:00", arrival_airport=None),
        flight(32, "BBB-CCC", "2023-12-31 22:00", departure_airport=None),
    ],
    "bookings": [
        *BOOKINGS,
        BOOKINGS[0],
        ("BOOK02", parse_time("2024-02-01 07:00"), None),
        ("NODATE", None, None),
        (None, parse_time("2023-12-31 07:00"), None),
    ],
    "tickets": [
        *TICKETS,
        TICKETS[0],
        ("03", "BOOK03"),
        ("12", "NODATE"),
        ("13", None),
        (None,),
    ],
    "ticket_flights": [
        *SEGMENTS,
        *[
            segment(ticket, flight_id)
            for ticket in ("12", "13", None)
            for flight_id in (1, 4)
        ],
        *[segment("02", flight_id, fare=None) for flight_id in (31, 32, None)],
    ],
    "flight_updates": [
        *UPDATES,
        update(20, "2024-03-20 12:00", FLIGHTS[1] | {"flight_id": None}),
        update(21, "2024-03-20 12:00", FLIGHTS[2] | {"departure_airport": None}),
        update(22, "2024-03-20 12:00", FLIGHTS[14], is_deleted=None),
    ],
}
