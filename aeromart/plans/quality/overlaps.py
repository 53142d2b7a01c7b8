"""Detection of passengers booked on overlapping flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import minutes_between
from aeromart.operators.sequences import Sequences, preceding_maximum
from aeromart.plans.facts import (
    FLIGHT_SORT_KEY,
    is_flyable,
    segments_with_ticket,
    ticket_holders,
    with_flight,
)
from aeromart.sources import Source, materialize, open_tables


def double_booked_passengers(
    spark: SparkSession, source: Source, holding_flights: Sequence[int] = ()
) -> DataFrame:
    """Return flights scheduled to depart before the same passenger's earlier flight arrives.

    One of the two seats will go unused and could be resold. Returns one row per passenger and later
    flight. `other_flight_id` is the earlier flight with the latest arrival, found with a running
    maximum to avoid a self-join.

    `holding_flights` lists the IDs of placeholder flights for open-dated segments, which are
    excluded from the check. The source tables do not flag them, so by default every flight is
    treated as a real departure.
    """
    tables = open_tables(spark, source)
    flights = tables.flights.filter(
        is_flyable() & ~F.col("flight_id").isin(*holding_flights)
    )
    flights = flights.select(*FLIGHT_SORT_KEY, "scheduled_arrival")
    segments = segments_with_ticket(tables, ticket_holders(tables)).drop("copies")
    # A passenger can be a hot key through many tickets or one ticket with many segments, so skew
    # can only be detected after the join.
    legs = materialize(with_flight(segments, flights, tables), "passenger-legs")
    overlap_end = F.least("scheduled_arrival", "other.scheduled_arrival")
    return (
        Sequences.of(legs, ["passenger_id"], FLIGHT_SORT_KEY, drop_copies=True)
        .scan(other=preceding_maximum(F.struct("scheduled_arrival", "flight_id")))
        .rows()
        .filter(F.col("scheduled_departure") < F.col("other.scheduled_arrival"))
        .select(
            "passenger_id",
            "flight_id",
            F.col("other.flight_id").alias("other_flight_id"),
            minutes_between("scheduled_departure", overlap_end).alias(
                "overlap_minutes"
            ),
        )
    )
