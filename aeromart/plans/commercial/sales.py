"""Sales and revenue aggregates, computed over deduplicated segments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions import mean_of, money, month_start, percent
from aeromart.operators.skew import repartition_unless_skewed
from aeromart.plans.dimensions import with_airport_name
from aeromart.plans.facts import (
    SEGMENT_KEY,
    booked_tickets,
    distinct_segments,
    distinct_segments_with_ticket,
    is_cancelled,
    has_scheduled_departure,
    segment_skew_probe,
    with_flight,
    with_ticket,
)
from aeromart.sources import Source, open_tables

_TOTALS = ("segments", "priced", "revenue")


def revenue_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a cube of segments and revenue for operating flights by airport, month and fare.

    A null dimension marks a subtotal over all of its values. Segments are pre-aggregated to the
    finest grain so that the cube's eightfold row expansion applies only to the aggregates.
    """
    tables = open_tables(spark, source)
    dimensions = ["departure_airport", "month", "fare_conditions"]
    sum_exprs = [F.sum(name).alias(name) for name in _TOTALS]
    flights = tables.flights.filter(has_scheduled_departure() & ~is_cancelled()).select(
        "flight_id",
        "departure_airport",
        month_start("scheduled_departure").alias("month"),
    )
    return (
        distinct_segments(tables, "fare_conditions", "amount")
        .groupBy("flight_id", "fare_conditions")
        .agg(*_totals())
        .join(flights, "flight_id")
        .groupBy(dimensions)
        .agg(*sum_exprs)
        .cube(*dimensions)
        .agg(*sum_exprs)
        .select(
            *dimensions, "segments", money("revenue").alias("revenue"), _avg_amount()
        )
    )


def booking_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the segment count and mean price by fare and booking lead time in days.

    `sold_percent` is the cumulative percentage of the fare's segments sold at least `days_ahead`
    days before departure.
    """
    tables = open_tables(spark, source)
    flights = tables.flights.filter(has_scheduled_departure()).select(
        "flight_id", F.to_date("scheduled_departure").alias("flight_date")
    )
    fare_window = Window.partitionBy("fare_conditions")
    cumulative_sold = F.sum("segments").over(fare_window.orderBy(F.desc("days_ahead")))
    tickets = booked_tickets(tables, "ticket_no")
    segments = distinct_segments_with_ticket(
        tables, tickets, "fare_conditions", "amount"
    )
    return (
        with_flight(segments.drop("ticket_no"), flights, tables)
        .groupBy(
            "fare_conditions", F.datediff("flight_date", "date").alias("days_ahead")
        )
        .agg(*_totals())
        .select(
            "fare_conditions",
            "days_ahead",
            "segments",
            _avg_amount(),
            percent(cumulative_sold, F.sum("segments").over(fare_window)).alias(
                "sold_percent"
            ),
        )
    )


def distinct_bookings_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact booking, ticket and segment counts per booking day and listed airport.

    The mart's `num_of_bookings` counts only segments. Here the counts are aggregated in stages,
    each reducing the row count, to avoid the row expansion of multiple distinct aggregates.
    """
    tables = open_tables(spark, source)
    origins = tables.flights.select("flight_id", "departure_airport")
    joined = with_flight(tables.ticket_flights.select(SEGMENT_KEY), origins, tables)
    segments = repartition_unless_skewed(
        joined, ["ticket_no"], segment_skew_probe(tables)
    ).distinct()
    per_ticket = (
        with_airport_name(segments, tables, how="inner")
        .groupBy("ticket_no", "airport")
        .agg(F.count("*").alias("segments"))
    )
    return (
        with_ticket(per_ticket, booked_tickets(tables, "ticket_no", "book_ref"), tables)
        .groupBy("date", "airport", "book_ref")
        .agg(F.count("*").alias("tickets"), F.sum("segments").alias("segments"))
        .groupBy("date", "airport")
        .agg(
            F.count("*").alias("bookings"),
            F.sum("tickets").alias("tickets"),
            F.sum("segments").alias("segments"),
        )
    )


def unflown_revenue_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return `sold` and `flown` revenue and the running `unflown` balance per fare and day.

    Revenue is deferred until the flight's actual departure. A sale recorded after departure is
    recognized on the sale date. If a departed flight has no actual departure time, the date falls
    back to its actual arrival, then to its scheduled departure. Segments without a booking are
    excluded.
    """
    tables = open_tables(spark, source)
    tickets = booked_tickets(tables, "ticket_no").withColumnRenamed("date", "sold_on")
    segments = distinct_segments_with_ticket(
        tables, tickets, "fare_conditions", "amount"
    )
    has_departed = F.col("status").isin("Departed", "Arrived")
    fallback_departure = F.when(
        has_departed, F.coalesce("actual_arrival", "scheduled_departure")
    )
    departure_date = F.to_date(
        F.coalesce("actual_departure", fallback_departure)
    ).alias("left_on")
    flights = tables.flights.select("flight_id", departure_date)
    recognition_date = F.when(F.isnotnull("left_on"), F.greatest("left_on", "sold_on"))
    is_sale = F.col("event") == 0
    cumulative_window = Window.partitionBy("fare_conditions").orderBy("date")
    return (
        with_flight(segments.drop("ticket_no"), flights, tables, "left")
        .groupBy("fare_conditions", "sold_on", recognition_date.alias("flown_on"))
        .agg(F.sum("amount").alias("amount"))
        .select(
            "*", F.posexplode(F.array("sold_on", "flown_on")).alias("event", "date")
        )
        .filter(F.isnotnull("date"))
        .groupBy("fare_conditions", "date")
        .agg(
            money(F.sum(F.when(is_sale, F.col("amount")))).alias("sold"),
            money(F.sum(F.when(~is_sale, F.col("amount")))).alias("flown"),
        )
        .withColumn(
            "unflown",
            money(F.sum(F.col("sold") - F.col("flown")).over(cumulative_window)),
        )
    )


def _totals() -> list[Column]:
    return [
        F.count("*").alias("segments"),
        F.count("amount").alias("priced"),
        F.sum("amount").alias("revenue"),
    ]


def _avg_amount() -> Column:
    return mean_of("revenue", "priced").alias("avg_amount")
