"""Passenger analytics keyed by `passenger_id`. Tickets without a passenger id are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions import money, month_start, percent, zero_if_null
from aeromart.operators.components import connected_components
from aeromart.operators.skew import repartition_unless_skewed, salted_join
from aeromart.plans.facts import (
    booked_tickets,
    distinct_segments_with_ticket,
    has_passenger_id,
    ticket_holders,
    with_flight,
)
from aeromart.sources import Source, open_tables


def passenger_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each passenger's latest name, purchases, spend, travel dates and most common origin.

    Segments with no matching flight are included in counts and spend, but have no date or airport.
    """
    tables = open_tables(spark, source)
    tickets = repartition_unless_skewed(
        tables.tickets.filter(has_passenger_id()), ["passenger_id"]
    )
    purchase_stats = tickets.groupBy("passenger_id").agg(
        F.max_by("passenger_name", "ticket_no").alias("passenger_name"),
        F.count_distinct("book_ref").alias("bookings"),
        F.count("*").alias("tickets"),
    )
    flights = tables.flights.select(
        "flight_id", "departure_airport", "scheduled_departure"
    )
    segments = distinct_segments_with_ticket(tables, ticket_holders(tables), "amount")
    # The aggregation buffer for `mode` holds one count per airport, regardless of segment count.
    travel_stats = (
        with_flight(segments.drop("ticket_no"), flights, tables, "left")
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("segments"),
            F.sum("amount").alias("spend"),
            F.min("scheduled_departure").alias("first_departure"),
            F.max("scheduled_departure").alias("last_departure"),
            F.mode("departure_airport", deterministic=True).alias("usual_airport"),
        )
    )
    return purchase_stats.join(travel_stats, "passenger_id", "left").withColumns(
        {"segments": zero_if_null("segments"), "spend": money("spend")}
    )


def returning_passengers_by_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly passenger retention, with cohorts defined by first booking month."""
    tickets = booked_tickets(open_tables(spark, source), "passenger_id").filter(
        has_passenger_id()
    )
    # Each collected set is bounded by the number of calendar months, regardless of ticket count.
    activity = tickets.groupBy("passenger_id").agg(
        F.collect_set(month_start("date")).alias("months")
    )
    months_later = F.months_between("month", "cohort_month").cast("int")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_later")
    return (
        activity.withColumns(
            {"cohort_month": F.array_min("months"), "month": F.explode("months")}
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("passengers"))
        .select("cohort_month", months_later.alias("months_later"), "passengers")
        .withColumn(
            "retained_percent",
            percent("passengers", F.first("passengers").over(cohort_window)),
        )
    )


def travel_companion_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group passengers transitively connected by shared bookings, such as families and teams.

    The group id is the smallest passenger id in the connected component. Each passenger gets an
    edge to one member of the booking rather than to all of them, so a booking of n passengers
    adds fewer than n edges.
    """
    tickets = open_tables(spark, source).tickets.filter(has_passenger_id())
    tickets = tickets.select("book_ref", "passenger_id")
    tickets_by_booking = repartition_unless_skewed(tickets, ["book_ref"])
    multi_ticket_bookings = (
        tickets_by_booking.groupBy("book_ref")
        .agg(F.min("passenger_id").alias("companion"), F.count("*").alias("tickets"))
        .filter(F.col("tickets") > 1)
    )
    edges = salted_join(
        tickets_by_booking, multi_ticket_bookings, ["book_ref"], probe=tickets
    )
    components = connected_components(edges.select("passenger_id", "companion"))
    components = components.withColumnRenamed("node", "passenger_id")
    groups = components.groupBy("component").agg(
        F.min("passenger_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        tickets.select("passenger_id")
        .distinct()
        .join(salted_join(components, groups, ["component"]), "passenger_id", "left")
        .select(
            "passenger_id",
            F.coalesce("group_id", "passenger_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
