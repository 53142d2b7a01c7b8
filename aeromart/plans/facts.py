"""Shared transformations for the large fact tables.

Retried loads create duplicate rows in `ticket_flights` and `boarding_passes`. The mart and the
exploration report include these duplicates in their counts; all other queries deduplicate them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions import seconds_between, whole_seconds_between
from aeromart.operators.latest import latest_per_key
from aeromart.operators.sizes import hash_if_it_fits, spark_will_broadcast
from aeromart.operators.skew import (
    Probe,
    repartition_unless_skewed,
    is_skewed,
    salted_join,
    salted_join_children,
)
from aeromart.plans.dimensions import count_per_fare
from aeromart.sources import Tables
from aeromart.sources.schemas import FLIGHT_COLUMNS

# Valid flight statuses, with the pre-departure statuses first.
UPCOMING_STATUSES = ("Scheduled", "On Time", "Delayed")
STATUSES = (*UPCOMING_STATUSES, "Departed", "Arrived", "Cancelled")

# Maximum departure delay (inclusive) that still counts as on time.
ON_TIME_THRESHOLD_SECONDS = 15 * 60

SEGMENT_KEY = ["ticket_no", "flight_id"]
# For sort-based aggregation. Ticket numbers share a prefix, which defeats Spark's prefix sort.
SEGMENT_SORT_KEY = ["flight_id", "ticket_no"]
ROUTE_KEY = ["departure_airport", "arrival_airport"]
FLIGHT_SORT_KEY = ["scheduled_departure", "flight_id"]

# `update_id` is assigned at ingestion, so it is only a tiebreaker for equal `changed_at` values.
UPDATE_SORT_KEY = ["changed_at", "update_id"]


def is_cancelled() -> Column:
    return F.col("status") == "Cancelled"


def has_arrived() -> Column:
    return F.col("status") == "Arrived"


def is_upcoming() -> Column:
    return F.col("status").isin(*UPCOMING_STATUSES)


def is_flyable() -> Column:
    """Check that the flight is not cancelled and is scheduled to arrive after it departs."""
    return ~is_cancelled() & (F.col("scheduled_arrival") > F.col("scheduled_departure"))


def is_late_departure() -> Column:
    """Check if the departure delay exceeds the on-time threshold; null if either time is null."""
    return (
        seconds_between("scheduled_departure", "actual_departure")
        > ON_TIME_THRESHOLD_SECONDS
    )


def has_scheduled_departure() -> Column:
    """Check that the flight has a scheduled departure, from which its date is derived."""
    return F.col("scheduled_departure").isNotNull()


def has_passenger_id() -> Column:
    """Check that the ticket has a passenger ID (travel document number)."""
    return F.col("passenger_id").isNotNull()


def flight_day() -> Column:
    return F.to_date("scheduled_departure").alias("date")


def booking_day() -> Column:
    return F.to_date("book_date").alias("date")


def departure_delay() -> Column:
    """Return the departure delay in whole seconds; negative if early."""
    return whole_seconds_between("scheduled_departure", "actual_departure")


def arrival_delay() -> Column:
    """Return the arrival delay in whole seconds; negative if early."""
    return whole_seconds_between("scheduled_arrival", "actual_arrival")


def distinct_segments(tables: Tables, *columns: str) -> DataFrame:
    """Deduplicate segments. Pass only the required columns, since all of them are shuffled."""
    return tables.ticket_flights.select(*SEGMENT_KEY, *columns).distinct()


def distinct_passes(tables: Tables, *columns: str) -> DataFrame:
    """Deduplicate boarding passes."""
    return tables.boarding_passes.select(*SEGMENT_KEY, *columns).distinct()


def sales_per_flight(segments: DataFrame) -> DataFrame:
    """Count `passengers` per flight, adding fare counts (e.g. `economy_sold`) and `revenue` if their
    source columns exist. Aggregating before a join avoids skew by leaving one row per flight.
    """
    agg_exprs = [F.count("*").alias("passengers")]
    if "fare_conditions" in segments.columns:
        agg_exprs += count_per_fare("sold")
    if "amount" in segments.columns:
        agg_exprs.append(F.sum("amount").alias("revenue"))
    return segments.groupBy("flight_id").agg(*agg_exprs)


def with_sales(flights: DataFrame, segments: DataFrame) -> DataFrame:
    """Left join `sales_per_flight` to flights; sales are null for flights without segments.

    `segments` can be raw rows or the output of `sales_per_flight`, which is used as is.
    """
    sales = segments if "passengers" in segments.columns else sales_per_flight(segments)
    return flights.join(sales, "flight_id", "left")


def boarded_per_flight(boarding_passes: DataFrame) -> DataFrame:
    return boarding_passes.groupBy("flight_id").agg(F.count("*").alias("boarded"))


def with_boarded(flights: DataFrame, boarding_passes: DataFrame) -> DataFrame:
    """Add the boarding pass count to flights as `boarded`; null for flights without passes."""
    return flights.join(boarded_per_flight(boarding_passes), "flight_id", "left")


def segment_skew_probe(tables: Tables) -> Probe:
    """Return a shared probe that detects both `ticket_no` and `flight_id` skew in segments."""
    return Probe.of(tables.ticket_flights, ["ticket_no"], ["flight_id"])


def with_flight(
    segments: DataFrame, flights: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Join segments to `flights` on `flight_id`.

    The join is salted because all open-dated segments share one placeholder flight.
    """
    return salted_join(
        segments,
        flights,
        ["flight_id"],
        how,
        segment_skew_probe(tables),
        tables.flights,
    )


def with_ticket(
    segments: DataFrame, tickets: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Join segments to `tickets` on `ticket_no`.

    The join is salted because repeated load retries can turn one ticket into a hot key.
    """
    return salted_join(
        segments,
        tickets,
        ["ticket_no"],
        how,
        segment_skew_probe(tables),
        tables.tickets,
    )


def segments_with_ticket(
    tables: Tables, tickets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join segments to `tickets`, keeping `flight_id` and dropping `ticket_no`.

    `copies` is the number of source rows each row represents. Salting works best on distinct rows,
    so if `ticket_no` is skewed, duplicates are pre-aggregated before the shuffle join.
    """
    segments = tables.ticket_flights.select(*SEGMENT_KEY, F.lit(1).alias("copies"))
    if not spark_will_broadcast(tables.tickets) and _has_hot_ticket(tables):
        segments = segments.groupBy(SEGMENT_KEY).agg(F.count("*").alias("copies"))
    return with_ticket(segments, tickets, tables, how).drop("ticket_no")


def distinct_segments_with_ticket(
    tables: Tables, tickets: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate segments and join them to `tickets`, shuffling them once instead of twice."""
    segments = tables.ticket_flights.select(*SEGMENT_KEY, *columns)
    if not spark_will_broadcast(tables.tickets):
        segments = repartition_unless_skewed(
            segments, ["ticket_no"], segment_skew_probe(tables)
        )
    return with_ticket(segments.distinct(), tickets, tables, how)


def ticket_entries(
    tickets: DataFrame,
    flights: DataFrame,
    tables: Tables,
    is_ticket: Column | bool = True,
) -> DataFrame:
    """Left join tickets to their segments and flights; a ticket without segments gets one row.

    `entries` is the number of joined rows each row represents. The nullable side of an outer join
    cannot be split, so if `ticket_no` is skewed, identical segments are pre-aggregated. Rows that
    fail `is_ticket` match no segments, regardless of their `ticket_no`.
    """
    segments = tables.ticket_flights.select(SEGMENT_KEY)
    legs = with_flight(segments, flights, tables, "left").drop("flight_id")
    legs = legs.withColumnRenamed("ticket_no", "sold_on")
    entry_count = F.lit(1)
    if _has_hot_ticket(tables):
        legs = legs.groupBy(legs.columns).agg(F.count("*").alias("entries"))
        entry_count = F.coalesce("entries", entry_count)
    join_condition = (F.col("ticket_no") == F.col("sold_on")) & is_ticket
    joined = hash_if_it_fits(tickets, tables.tickets).join(legs, join_condition, "left")
    return joined.drop("sold_on").withColumn("entries", entry_count)


def booking_entries(flights: DataFrame, tables: Tables) -> DataFrame:
    """Return `ticket_entries` with the booking `date`; a booking without tickets gets one row."""
    booking_dates = tables.bookings.select("book_ref", booking_day())
    ticket_keys = tables.tickets.select("book_ref", "ticket_no")
    # Fall back to `book_ref` for bookings without tickets, so null keys don't skew one partition.
    tickets = salted_join_children(
        booking_dates, ticket_keys, ["book_ref"], tables.tickets
    ).select(
        "date",
        F.coalesce("ticket_no", "book_ref").alias("ticket_no"),
        F.col("ticket_no").isNotNull().alias("is_ticket"),
    )
    entries = ticket_entries(tickets, flights, tables, F.col("is_ticket"))
    return entries.drop("ticket_no", "is_ticket")


def ticket_holders(tables: Tables) -> DataFrame:
    """Return `ticket_no` and `passenger_id` for tickets with a non-null passenger ID."""
    return tables.tickets.filter(has_passenger_id()).select("ticket_no", "passenger_id")


def booked_tickets(tables: Tables, *columns: str) -> DataFrame:
    """Return the given columns and the booking `date` for tickets with a matching booking."""
    tickets = tables.tickets.select(*dict.fromkeys(["book_ref", *columns]))
    booking_dates = tables.bookings.select("book_ref", booking_day())
    joined = salted_join(tickets, booking_dates, ["book_ref"], probe=tables.tickets)
    return joined.select(*columns, "date")


def tickets_per_booking(tables: Tables) -> DataFrame:
    """Count tickets for each `book_ref` in the tickets table."""
    return tables.tickets.groupBy("book_ref").agg(F.count("*").alias("tickets"))


def dated_tickets_per_booking(tables: Tables) -> DataFrame:
    """Add the booking `date` to `tickets_per_booking`; null if the booking is missing."""
    booking_dates = tables.bookings.select("book_ref", booking_day())
    return tickets_per_booking(tables).join(
        hash_if_it_fits(booking_dates), "book_ref", "left"
    )


def flights_with_check_in(tables: Tables) -> DataFrame:
    """Return arrived flights with boarding passes. No passes means check-in was not recorded."""
    pass_counts = boarded_per_flight(tables.boarding_passes)
    return (
        tables.flights.filter(has_arrived())
        .join(pass_counts, "flight_id")
        .drop("boarded")
    )


def segments_and_passes(tables: Tables, *pass_columns: str) -> DataFrame:
    """Merge segments and boarding passes into one row per ticket and flight, adding `has_pass`.

    `fare_conditions` is null for passes without a segment. One aggregation over the union both
    deduplicates and matches the rows. The result can be joined to tickets without another shuffle.
    """
    segments = tables.ticket_flights.select(*SEGMENT_KEY, "fare_conditions")
    passes = tables.boarding_passes.select(*SEGMENT_KEY, *pass_columns)
    return (
        repartition_unless_skewed(
            segments.unionByName(passes, allowMissingColumns=True), ["ticket_no"]
        )
        .groupBy(SEGMENT_SORT_KEY)
        .agg(
            F.bool_or(F.isnull("fare_conditions")).alias("has_pass"),
            *[F.max(name).alias(name) for name in ("fare_conditions", *pass_columns)],
        )
    )


def segments_with_no_show(tables: Tables) -> DataFrame:
    """Return deduplicated segments with their fare class and a `no_show` flag (no boarding pass)."""
    segments = segments_and_passes(tables).dropna(subset="fare_conditions")
    return segments.select(
        *SEGMENT_KEY, "fare_conditions", (~F.col("has_pass")).alias("no_show")
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each flight, including deletes."""
    return latest_per_key(updates, "flight_id", UPDATE_SORT_KEY)


def apply_updates(flights: DataFrame, deduped_updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes (at most one per flight), adding `update_id` (null if unchanged)."""
    unchanged = flights.select(*FLIGHT_COLUMNS).join(
        deduped_updates, "flight_id", "left_anti"
    )
    return unchanged.unionByName(
        upserted_flights(deduped_updates), allowMissingColumns=True
    )


def upserted_flights(deduped_updates: DataFrame) -> DataFrame:
    """Return inserted and updated flights with their `update_id`, excluding deletes."""
    return deduped_updates.filter(~F.col("is_deleted")).select(
        *FLIGHT_COLUMNS, "update_id"
    )


def _has_hot_ticket(tables: Tables) -> bool:
    return is_skewed(segment_skew_probe(tables), ["ticket_no"])
