"""Measure definitions shared by the combined mart and the standalone aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions import null_if_zero, percent
from aeromart.plans.dimensions import FARES, fare_column_name
from aeromart.plans.facts import (
    booked_tickets,
    departure_delay,
    segments_with_ticket,
    with_flight,
)
from aeromart.sources import Tables


def num_of_flights() -> Column:
    return F.count("*").alias("num_of_flights")


def num_of_passengers() -> Column:
    return F.sum("passengers").alias("num_of_passengers")


def avg_delay_in_minutes() -> Column:
    return (F.avg(departure_delay()) / 60).alias("avg_delay_in_minutes")


def avg_occupancy_percent() -> Column:
    """Return capacity-weighted occupancy: total passengers as a percentage of total seats."""
    return percent(F.sum("passengers"), F.sum("listed_seats")).alias(
        "avg_occupancy_percent"
    )


def cabin_totals() -> dict[str, Column]:
    """Return expressions that sum seats and sales per cabin for `cabin_occupancies`.

    Aircraft without Economy seats are excluded, and flights without Economy sales contribute their
    seats but no sales in any cabin. `cabin_load_per_airport_day` applies neither rule.
    """
    has_economy = F.col("economy_seats") > 0
    conditions = {
        "seats": has_economy,
        "sold": has_economy & (F.col("economy_sold") > 0),
    }
    return {
        fare_column_name(fare, suffix): F.sum(
            F.when(condition, F.col(fare_column_name(fare, suffix)))
        )
        for fare in FARES
        for suffix, condition in conditions.items()
    }


def cabin_occupancies() -> dict[str, Column]:
    """Return occupancy percentages per cabin from `cabin_totals`; null if no seats or no sales."""
    return {
        f"avg_occ_{fare.lower()}_percent": percent(
            null_if_zero(fare_column_name(fare, "sold")),
            fare_column_name(fare, "seats"),
        )
        for fare in FARES
    }


def dated_segments(tables: Tables, tickets: DataFrame | None = None) -> DataFrame:
    """Return booking `date`, `flight_id` and `copies` for segments with a ticket and a booking.

    To restrict the result, pass a subset of `tickets` that includes the booking `date`.
    """
    if tickets is None:
        tickets = booked_tickets(tables, "ticket_no")
    return segments_with_ticket(tables, tickets)


def booked_segments(tables: Tables, segments: DataFrame | None = None) -> DataFrame:
    """Return booking `date`, `departure_airport` and `copies` for segments with valid foreign keys.

    Tickets are joined first so that the wide `ticket_no` column is shuffled only once. To restrict
    the result, pass a subset of `dated_segments` as `segments`.
    """
    if segments is None:
        segments = dated_segments(tables)
    origins = tables.flights.select("flight_id", "departure_airport")
    return with_flight(segments, origins, tables).drop("flight_id")
