"""Structured Streaming jobs. Each resumes from its checkpoint when rerun with the same target."""

from aeromart.streaming.boarding import stream_boarded_segments
from aeromart.streaming.flight_feed import (
    stream_corrected_departure_delay,
    stream_flight_board,
)
from aeromart.streaming.traffic import (
    stream_booking_windows,
    stream_flights_per_airport_day,
    stream_passengers_per_airport_day,
)

__all__ = [
    "stream_boarded_segments",
    "stream_booking_windows",
    "stream_corrected_departure_delay",
    "stream_flight_board",
    "stream_flights_per_airport_day",
    "stream_passengers_per_airport_day",
]
