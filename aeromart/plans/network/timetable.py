"""Weekly timetable and schedule padding, derived from individual flights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import mean_of, most_frequent, percent, seconds_between
from aeromart.operators.statistics import exact_quantiles
from aeromart.plans.facts import ROUTE_KEY, is_cancelled, has_scheduled_departure
from aeromart.sources import Source, open_tables

# Target fraction of a route's flights that complete within the scheduled duration.
RELIABILITY_THRESHOLD = 0.8


def weekly_timetable(spark: SparkSession, source: Source) -> DataFrame:
    """Return operating days and most frequent aircraft per flight number, route and departure time.

    `departs` is in UTC. `weekdays` uses timetable notation: `1.3.5..` means Monday, Wednesday and
    Friday. A flight number with multiple routes or departure times gets one row per combination.
    """
    flights = open_tables(spark, source).flights.filter(has_scheduled_departure())
    flight_date = F.to_date("scheduled_departure")
    time_parts = {
        "hour": F.hour("scheduled_departure"),
        "minute": F.minute("scheduled_departure"),
    }
    group_keys = ["flight_no", *ROUTE_KEY, *time_parts]
    stats_by_aircraft = (
        flights.withColumns(time_parts)
        .groupBy(*group_keys, "aircraft_code")
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1), F.weekday(flight_date))
            ).alias("days"),
            F.min(flight_date).alias("first_date"),
            F.max(flight_date).alias("last_date"),
            F.count("*").alias("flights"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
    )
    return (
        stats_by_aircraft.groupBy(group_keys)
        .agg(
            F.format_string("%02d:%02d", *time_parts).alias("departs"),
            _format_weekdays(F.bit_or("days")).alias("weekdays"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            most_frequent("aircraft_code", "flights").alias("usual_aircraft"),
            F.sum("flights").alias("flights"),
            F.sum("cancelled").alias("cancelled"),
        )
        .drop(*time_parts)
    )


def schedule_padding_per_route(spark: SparkSession, source: Source) -> DataFrame:
    """Compare scheduled and actual flight durations per route.

    `needed_minutes` is the 80th percentile of actual duration, and `padding_minutes` is the mean
    scheduled duration minus that value. Negative padding indicates late arrivals even after on-time
    departures. Only flights with positive scheduled and actual durations are included.
    """
    scheduled_seconds = seconds_between("scheduled_departure", "scheduled_arrival")
    actual_seconds = seconds_between("actual_departure", "actual_arrival")
    flights = open_tables(spark, source).flights.filter(
        (scheduled_seconds > 0) & (actual_seconds > 0)
    )
    routes = flights.groupBy(ROUTE_KEY).agg(
        F.count("*").alias("flights"),
        percent(F.count_if(actual_seconds > scheduled_seconds), F.count("*")).alias(
            "overrun_percent"
        ),
        (mean_of(F.sum(scheduled_seconds), F.count("*")) / 60).alias(
            "scheduled_minutes"
        ),
    )
    quantiles = exact_quantiles(
        flights,
        ROUTE_KEY,
        actual_seconds,
        {"needed": RELIABILITY_THRESHOLD},
        bin_width=1,
    )
    return (
        routes.join(quantiles, ROUTE_KEY)
        .select(*routes.columns, (F.col("needed") / 60).alias("needed_minutes"))
        .withColumn(
            "padding_minutes", F.col("scheduled_minutes") - F.col("needed_minutes")
        )
    )


def _format_weekdays(bitmask: Column) -> Column:
    flags = [F.bit_get(bitmask, F.lit(weekday)) == 1 for weekday in range(7)]
    return F.concat(
        *[F.when(flag, str(day)).otherwise(".") for day, flag in enumerate(flags, 1)]
    )
