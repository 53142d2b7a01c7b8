"""Airport metrics: traffic by local day, rolling weekly totals and punctuality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions import (
    all_present,
    known_zone_or_utc,
    mean_of,
    month_start,
    most_frequent,
    percent,
    seconds_between,
    zero_if_null,
)
from aeromart.operators.statistics import exact_quantiles
from aeromart.plans.dimensions import with_airport
from aeromart.plans.facts import (
    arrival_delay,
    distinct_segments,
    flight_day,
    is_cancelled,
    has_scheduled_departure,
    is_late_departure,
    with_sales,
)
from aeromart.sources import Source, open_tables

DAYS_PER_WEEK = 7

# Arrival delay threshold at which passengers are entitled to compensation in many countries.
LONG_DELAY_SECONDS = 3 * 60 * 60


def airport_local_day_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Return scheduled departures, arrivals and the peak local hour per airport and local date.

    Excludes cancelled flights. Airports without a valid time zone fall back to UTC.
    """
    tables = open_tables(spark, source)
    movements = (
        tables.flights.filter(~is_cancelled())
        .select(F.inline(F.array(_movement("departure"), _movement("arrival"))))
        .dropna(subset="time")
    )
    utc = F.lit("UTC")
    local_ts = F.convert_timezone(utc, F.coalesce("zone", utc), "time")
    hourly_counts = (
        with_airport(
            movements, tables, "airport_code", zone=known_zone_or_utc("timezone")
        )
        .groupBy(
            "airport_code",
            F.to_date(local_ts).alias("local_date"),
            F.hour(local_ts).alias("hour"),
        )
        .agg(F.count("*").alias("movements"), F.count_if("leaves").alias("departures"))
    )
    return hourly_counts.groupBy("airport_code", "local_date").agg(
        F.sum("departures").alias("departures"),
        F.sum(F.col("movements") - F.col("departures")).alias("arrivals"),
        most_frequent("hour", "movements").alias("peak_hour"),
        F.max("movements").alias("peak_movements"),
    )


def airport_punctuality_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return cancellations, on-time rate and exact median and p90 delay per airport and month."""
    keys = ["departure_airport", "month"]
    flights = open_tables(spark, source).flights.filter(has_scheduled_departure())
    flights = flights.withColumn("month", month_start("scheduled_departure"))
    delay = seconds_between("scheduled_departure", "actual_departure")
    counts = flights.groupBy(keys).agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.count(delay).alias("departed"),
        percent(F.count_if(~is_late_departure()), F.count(delay)).alias(
            "on_time_percent"
        ),
    )
    # A one-second bin holds at most a million distinct delays, regardless of traffic volume.
    quantiles = exact_quantiles(
        flights, keys, delay, {"median": 0.5, "p90": 0.9}, bin_width=1
    )
    return counts.join(quantiles, keys, "left").select(
        *counts.columns,
        (F.col("median") / 60).alias("median_delay_minutes"),
        (F.col("p90") / 60).alias("p90_delay_minutes"),
    )


def passenger_delay_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return arrival delay metrics for ticketed passengers per airport and scheduled arrival date.

    A per-flight average can hide delays on full flights, so a passenger-weighted average is also
    reported. Early arrivals lower both averages but do not offset `hours_lost`. `long_delayed`
    counts passengers delayed by three hours or more.
    """
    tables = open_tables(spark, source)
    arrived_flights = tables.flights.filter(
        all_present("scheduled_arrival", "actual_arrival")
    )
    delay = arrival_delay()
    passengers = zero_if_null("passengers")
    passenger_seconds = delay.cast("double") * passengers
    return (
        with_sales(arrived_flights, distinct_segments(tables))
        .groupBy("arrival_airport", F.to_date("scheduled_arrival").alias("date"))
        .agg(
            F.count("*").alias("flights"),
            F.sum(passengers).alias("passengers"),
            (F.avg(delay) / 60).alias("minutes_per_flight"),
            mean_of(F.sum(passenger_seconds) / 60, F.sum(passengers)).alias(
                "minutes_per_passenger"
            ),
            (F.sum(F.greatest(passenger_seconds, F.lit(0))) / 3600).alias("hours_lost"),
            F.sum(F.when(delay >= LONG_DELAY_SECONDS, passengers).otherwise(0)).alias(
                "long_delayed"
            ),
        )
    )


def airport_rolling_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily flight and passenger counts per airport, with rolling seven-day totals.

    Date gaps are filled with zeros. `week_change_percent` is the week-over-week change in
    passengers. The windows run over daily aggregates, so hub airports do not cause skew.
    """
    tables = open_tables(spark, source)
    by_date = Window.partitionBy("departure_airport").orderBy("date")
    window_7d = by_date.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    active_days = (
        with_sales(
            tables.flights.filter(has_scheduled_departure()), distinct_segments(tables)
        )
        .groupBy("departure_airport", flight_day())
        .agg(F.count("*").alias("flights"), F.sum("passengers").alias("passengers"))
        .withColumn(
            "idle_after",
            zero_if_null(F.datediff(F.lead("date").over(by_date), "date") - 1),
        )
    )
    is_active_day = F.col("offset") == 0
    all_days = active_days.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "idle_after"))
    ).select(
        "departure_airport",
        F.date_add("date", "offset").alias("date"),
        zero_if_null(F.when(is_active_day, F.col("flights"))).alias("flights"),
        zero_if_null(F.when(is_active_day, F.col("passengers"))).alias("passengers"),
    )
    prior_week = F.lag("passengers_7d", DAYS_PER_WEEK).over(by_date)
    return all_days.withColumns(
        {
            "flights_7d": F.sum("flights").over(window_7d),
            "passengers_7d": F.sum("passengers").over(window_7d),
        }
    ).withColumn(
        "week_change_percent", percent(F.col("passengers_7d") - prior_week, prior_week)
    )


def _movement(movement_type: str) -> Column:
    return F.struct(
        F.col(f"{movement_type}_airport").alias("airport_code"),
        F.col(f"scheduled_{movement_type}").alias("time"),
        F.lit(movement_type == "departure").alias("leaves"),
    )
