"""Inferred aircraft rotations: sequences of flights that a single aircraft could operate."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import all_present, minutes_between
from aeromart.operators.chains import compute_chain_positions
from aeromart.operators.sequences import Sequences, lag_scan, running_total
from aeromart.plans.facts import is_flyable
from aeromart.sources import Source, materialize, open_tables

MIN_TURNAROUND = timedelta(minutes=30)

_AIRCRAFT_POOL_KEY = ["aircraft_code", "airport"]
_EVENT_SORT_KEY = ["time", "leaves", "turn"]


def aircraft_rotation_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's inferred rotation, leg number and delay inherited from the previous leg.

    Flights have no tail number, so each departure is matched to the most recently arrived aircraft
    of its type that is scheduled to be ready at its airport. If there is none, it starts a new
    rotation. The inherited delay is the part of the departure delay that elapsed before the
    aircraft was actually ready. Only includes non-cancelled flights whose scheduled arrival is
    after their scheduled departure.
    """
    flights = open_tables(spark, source).flights.filter(is_flyable())
    legs = materialize(_with_previous_flight(flights), "legs")
    positions = compute_chain_positions(legs.select("flight_id", "previous_flight_id"))
    return legs.join(
        positions.toDF("flight_id", "rotation_id", "leg_no"), "flight_id"
    ).select(
        "flight_id",
        "aircraft_code",
        "rotation_id",
        F.col("leg_no").cast("int"),
        "previous_flight_id",
        "inherited_delay_minutes",
    )


def _with_previous_flight(flights: DataFrame) -> DataFrame:
    """Match departures to inbound flights in LIFO order and compute the inherited delay.

    Available aircraft form a stack whose height is a running total: arrivals push and departures
    pop. Each departure matches the latest arrival at the same stack level, avoiding a self-join.
    """
    arrival = _flight_event("arrival", MIN_TURNAROUND, turn=F.bitwise_not("flight_id"))
    departure = _flight_event("departure", timedelta(0), turn=F.col("flight_id"))
    events = flights.select(
        "flight_id", "aircraft_code", F.inline(F.array(arrival, departure))
    )
    departure_flag = F.col("leaves").cast("int")
    heights = Sequences.of(events, _AIRCRAFT_POOL_KEY, _EVENT_SORT_KEY).scan(
        height=running_total(1 - 2 * departure_flag)
    )
    levels = materialize(
        heights.rows().withColumn("level", F.col("height") + departure_flag), "stands"
    )
    matched = Sequences.of(
        levels, [*_AIRCRAFT_POOL_KEY, "level"], _EVENT_SORT_KEY
    ).scan(inbound=lag_scan("flight_id", "actual_time"))
    wait_minutes = minutes_between(
        "time", F.least("actual_time", "inbound.actual_time")
    )
    has_actual_times = all_present("actual_time", "inbound.actual_time")
    inherited_delay = F.when(has_actual_times, F.greatest(wait_minutes, F.lit(0.0)))
    departures = matched.rows().filter("leaves")
    return departures.select(
        "flight_id",
        "aircraft_code",
        F.col("inbound.flight_id").alias("previous_flight_id"),
        inherited_delay.alias("inherited_delay_minutes"),
    )


def _flight_event(event_type: str, time_offset: timedelta, turn: Column) -> Column:
    """Build an arrival or departure event struct with its times shifted by `time_offset`.

    `turn` breaks ties between simultaneous events, so that the lowest flight ID departs first or,
    among arrivals, ends up on top of the stack.
    """
    return F.struct(
        F.col(f"{event_type}_airport").alias("airport"),
        (F.col(f"scheduled_{event_type}") + time_offset).alias("time"),
        (F.col(f"actual_{event_type}") + time_offset).alias("actual_time"),
        F.lit(event_type == "departure").alias("leaves"),
        turn.alias("turn"),
    )
