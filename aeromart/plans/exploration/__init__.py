"""Datasets for the charts and listings of the exploration report.

As in the mart, flights of every status are included and rows are not deduplicated.
"""

from aeromart.plans.exploration.airports import (
    airport_directory,
    boarded_passengers_per_location,
    flights_per_location,
    top_airports_by_boarded_passengers,
    top_airports_by_departures,
)
from aeromart.plans.exploration.connections import (
    connection_delay_statistics,
    delay_per_connection,
    occupied_seats_per_connection,
    top_connections_by_arrival_delay,
    top_connections_by_departure_delay,
    top_connections_by_occupied_seats,
)
from aeromart.plans.exploration.fleet import (
    flights_per_aircraft_code,
    flights_per_model,
    range_per_model,
    seats_per_model,
)
from aeromart.plans.exploration.listings import (
    all_bookings_per_airport_day,
    arrivals_per_airport_day,
    mean_flight_occupancy_per_airport_day,
    passengers_per_listed_airport_day,
)
from aeromart.plans.exploration.purchases import (
    booking_amount_statistics,
    flights_per_passenger_year,
    tickets_per_booking_statistics,
)
from aeromart.plans.exploration.series import (
    activity_dates,
    flights_per_day,
    passengers_per_day,
    tickets_per_booking_day,
)

__all__ = [
    "activity_dates",
    "airport_directory",
    "all_bookings_per_airport_day",
    "arrivals_per_airport_day",
    "boarded_passengers_per_location",
    "booking_amount_statistics",
    "connection_delay_statistics",
    "delay_per_connection",
    "flights_per_aircraft_code",
    "flights_per_day",
    "flights_per_location",
    "flights_per_model",
    "flights_per_passenger_year",
    "mean_flight_occupancy_per_airport_day",
    "occupied_seats_per_connection",
    "passengers_per_day",
    "passengers_per_listed_airport_day",
    "range_per_model",
    "seats_per_model",
    "tickets_per_booking_day",
    "tickets_per_booking_statistics",
    "top_airports_by_boarded_passengers",
    "top_airports_by_departures",
    "top_connections_by_arrival_delay",
    "top_connections_by_departure_delay",
    "top_connections_by_occupied_seats",
]
