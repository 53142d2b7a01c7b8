"""Network-wide daily time series. Records without a date are grouped under a null date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.plans.facts import (
    booking_day,
    dated_tickets_per_booking,
    flight_day,
    sales_per_flight,
)
from aeromart.plans.mart.measures import num_of_flights, num_of_passengers
from aeromart.sources import Source, open_tables


def flights_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count flights of every status per scheduled departure date."""
    flights = open_tables(spark, source).flights
    return _sort_by_date(flights.groupBy(flight_day()).agg(num_of_flights()))


def passengers_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count ticketed passengers per day, including empty flights and unmatched segments."""
    tables = open_tables(spark, source)
    flights = tables.flights.join(
        sales_per_flight(tables.ticket_flights), "flight_id", "full"
    )
    return _sort_by_date(flights.groupBy(flight_day()).agg(num_of_passengers()))


def tickets_per_booking_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets per booking date; tickets with no matching booking get a null date."""
    bookings = dated_tickets_per_booking(open_tables(spark, source))
    return _sort_by_date(
        bookings.groupBy("date").agg(F.sum("tickets").alias("num_of_tickets"))
    )


def activity_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the charts' date axis: every date with flights or bookings, with a flag for each."""
    tables = open_tables(spark, source)
    flight_dates = tables.flights.select(flight_day(), F.lit(True).alias("is_flight"))
    booking_dates = tables.bookings.select(
        booking_day(), F.lit(False).alias("is_flight")
    )
    return (
        flight_dates.dropna()
        .unionByName(booking_dates)
        .groupBy("date")
        .agg(
            F.bool_or("is_flight").alias("has_flights"),
            F.bool_or(~F.col("is_flight")).alias("has_bookings"),
        )
    )


def _sort_by_date(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("date"))
