"""Hub connectivity: scheduled connections between each airport's arrivals and departures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators.sequences import Sequences, running_total
from aeromart.plans.facts import is_flyable
from aeromart.plans.network.reach import MIN_CONNECTION_TIME
from aeromart.sources import Source, open_tables

MAX_LAYOVER = timedelta(hours=6)

# Event types. The values break timestamp ties and act as signs when summing the running totals.
_WINDOW_OPENS = -1
_DEPARTURE = 0
_WINDOW_CLOSES = 1


def hub_connectivity_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count scheduled onward connections per airport and arrival date.

    An arrival connects to every departure 45 minutes to six hours later (inclusive), except flights
    back to its origin. To avoid enumerating pairs, each arrival's count is the running total of
    departures at the end of its connection window minus the total at the start.
    """
    event_array = F.array(
        _flight_event(_DEPARTURE, "departure", "arrival", timedelta(0)),
        _flight_event(_WINDOW_OPENS, "arrival", "departure", MIN_CONNECTION_TIME),
        _flight_event(_WINDOW_CLOSES, "arrival", "departure", MAX_LAYOVER),
    )
    events = (
        open_tables(spark, source)
        .flights.filter(is_flyable())
        .select(F.inline(event_array))
    )
    join_keys = ["airport_code", "date"]
    total_counts = _count_departures_in_windows(events, ["airport_code"])
    return_counts = _count_departures_in_windows(events, ["airport_code", "other_end"])
    connections = F.col("departures") - F.col("back")
    return total_counts.join(
        return_counts.select(*join_keys, F.col("departures").alias("back")), join_keys
    ).select(
        *join_keys,
        "arrivals",
        connections.alias("connections"),
        (connections / F.col("arrivals")).alias("connections_per_arrival"),
    )


def _flight_event(
    event_type: int, endpoint: str, other_endpoint: str, offset: timedelta
) -> Column:
    return F.struct(
        F.col(f"{endpoint}_airport").alias("airport_code"),
        F.col(f"{other_endpoint}_airport").alias("other_end"),
        F.to_date(f"scheduled_{endpoint}").alias("date"),
        (F.col(f"scheduled_{endpoint}") + F.lit(offset)).alias("time"),
        F.lit(event_type).alias("kind"),
    )


def _count_departures_in_windows(events: DataFrame, keys: list[str]) -> DataFrame:
    """Count daily `arrivals` and the `departures` in their connection windows, matched on `keys`."""
    event_type = F.col("kind")
    flight_count = F.col("flights")
    event_counts = events.groupBy(*keys, "date", "time", "kind").agg(
        F.count("*").alias("flights")
    )
    return (
        Sequences.of(event_counts, keys, ["time", "kind"], probe=events)
        .scan(
            departed=running_total(
                F.when(event_type == _DEPARTURE, flight_count).otherwise(0)
            )
        )
        .rows()
        .filter(event_type != _DEPARTURE)
        .groupBy("airport_code", "date")
        .agg(
            F.sum(F.when(event_type == _WINDOW_OPENS, flight_count)).alias("arrivals"),
            F.sum(event_type * flight_count * F.col("departed")).alias("departures"),
        )
    )
