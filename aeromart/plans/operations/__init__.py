"""Airline operations analytics: traffic, punctuality, fleet, cabins and cancellations."""

from aeromart.plans.operations.cabins import (
    cabin_load_per_airport_day,
    no_shows_per_route,
    oversold_cabins,
    seat_popularity,
)
from aeromart.plans.operations.cancellations import (
    cancelled_flight_contacts,
    rebook_cancelled_passengers,
)
from aeromart.plans.operations.fleet import (
    fleet_use_per_day,
    routes_beyond_aircraft_range,
)
from aeromart.plans.operations.notices import delay_notice_per_airport
from aeromart.plans.operations.rotations import aircraft_rotation_delays
from aeromart.plans.operations.traffic import (
    airport_local_day_traffic,
    airport_punctuality_per_month,
    airport_rolling_week,
    passenger_delay_per_airport_day,
)

__all__ = [
    "aircraft_rotation_delays",
    "airport_local_day_traffic",
    "airport_punctuality_per_month",
    "airport_rolling_week",
    "cabin_load_per_airport_day",
    "cancelled_flight_contacts",
    "delay_notice_per_airport",
    "fleet_use_per_day",
    "no_shows_per_route",
    "oversold_cabins",
    "passenger_delay_per_airport_day",
    "rebook_cancelled_passengers",
    "routes_beyond_aircraft_range",
    "seat_popularity",
]
