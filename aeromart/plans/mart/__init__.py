"""The daily airport mart and standalone queries for its six aggregates."""

from aeromart.plans.mart.aggregates import (
    bookings_per_airport_day,
    departure_delay_per_airport_day,
    fare_occupancy_per_airport_day,
    flights_per_airport_day,
    occupancy_per_airport_day,
    passengers_per_airport_day,
)

__all__ = [
    "bookings_per_airport_day",
    "departure_delay_per_airport_day",
    "fare_occupancy_per_airport_day",
    "flights_per_airport_day",
    "occupancy_per_airport_day",
    "passengers_per_airport_day",
]
