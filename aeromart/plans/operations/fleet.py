"""Fleet utilization and range checks per aircraft type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import seconds_between
from aeromart.operators.sequences import Sequences, running_total
from aeromart.operators.sizes import broadcast_if_small
from aeromart.plans.dimensions import with_distance
from aeromart.plans.facts import ROUTE_KEY, is_cancelled, is_flyable
from aeromart.sources import Source, open_tables


def fleet_use_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return flight count, scheduled hours and peak concurrent flights per aircraft type and day.

    `peak_airborne` is measured at each of the day's departures and includes flights still in the
    air from earlier days, so it is a lower bound on the number of aircraft required. It is computed
    as a running total of departures minus arrivals, which avoids a self-join.
    """
    flights = open_tables(spark, source).flights.filter(is_flyable())
    duration_seconds = seconds_between("scheduled_departure", "scheduled_arrival")
    is_departure = F.col("end") == 0
    event_counts = (
        flights.select(
            "aircraft_code",
            duration_seconds.alias("seconds"),
            F.posexplode(F.array("scheduled_departure", "scheduled_arrival")).alias(
                "end", "time"
            ),
        )
        .groupBy("aircraft_code", "time")
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(~is_departure).alias("arrivals"),
            F.sum(F.when(is_departure, F.col("seconds"))).alias("seconds"),
        )
    )
    return (
        Sequences.of(event_counts, ["aircraft_code"], ["time"], probe=flights)
        .scan(airborne=running_total(F.col("departures") - F.col("arrivals")))
        .rows()
        .filter(F.col("departures") > 0)
        .groupBy("aircraft_code", F.to_date("time").alias("date"))
        .agg(
            F.sum("departures").alias("flights"),
            (F.sum("seconds").cast("double") / 3600).alias("scheduled_hours"),
            F.max("airborne").alias("peak_airborne"),
        )
    )


def routes_beyond_aircraft_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return routes whose great-circle distance exceeds the assigned aircraft type's range.

    Either the flights need a fuel stop, or a coordinate, range or aircraft assignment is wrong.
    Excludes cancelled flights and rows with a missing coordinate or range.
    """
    tables = open_tables(spark, source)
    assignments = (
        tables.flights.filter(~is_cancelled())
        .groupBy(*ROUTE_KEY, "aircraft_code")
        .agg(F.count("*").alias("flights"))
    )
    return (
        with_distance(assignments, tables)
        .join(broadcast_if_small(tables.aircrafts_data), "aircraft_code")
        .filter(F.col("distance_km") > F.col("range_km"))
        .select(*ROUTE_KEY, "aircraft_code", "distance_km", "range_km", "flights")
    )
