"""Summary statistics for bookings and passengers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators.statistics import describe
from aeromart.plans.facts import ticket_entries, tickets_per_booking
from aeromart.sources import Source, open_tables


def booking_amount_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of booking totals."""
    return open_tables(spark, source).bookings.agg(*describe("total_amount"))


def tickets_per_booking_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of tickets per booking.

    A booking without tickets is treated as having one.
    """
    tables = open_tables(spark, source)
    ticket_counts = tables.bookings.join(
        tickets_per_booking(tables), "book_ref", "left"
    )
    return ticket_counts.fillna({"tickets": 1}).agg(*describe("tickets"))


def flights_per_passenger_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of flights per passenger for each year.

    Tickets without segments and segments without a dated flight are grouped under a null year.
    Tickets without a passenger id are grouped as a single passenger.
    """
    tables = open_tables(spark, source)
    flight_years = tables.flights.select(
        "flight_id", F.year("scheduled_departure").alias("year")
    )
    return (
        ticket_entries(
            tables.tickets.select("ticket_no", "passenger_id"), flight_years, tables
        )
        .groupBy("passenger_id", "year")
        .agg(F.sum("entries").alias("flights"))
        .groupBy("year")
        .agg(F.avg("flights").alias("avg_flights"))
    )
