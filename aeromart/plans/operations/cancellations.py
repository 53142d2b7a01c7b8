"""Contact lists and rebooking for passengers on cancelled flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import json_fields, minutes_between, zero_if_null
from aeromart.operators.pruning import prefilter_by_keys
from aeromart.operators.sequences import (
    Sequences,
    lag_scan,
    running_minimum,
    running_total,
)
from aeromart.operators.skew import salted_join
from aeromart.plans.dimensions import with_seat_counts
from aeromart.plans.facts import (
    ROUTE_KEY,
    SEGMENT_KEY,
    distinct_segments,
    is_cancelled,
    has_scheduled_departure,
    with_flight,
    with_sales,
)
from aeromart.sources import Source, Tables, materialize, open_tables


def cancelled_flight_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name, phone and email of each passenger on a cancelled flight.

    `reachable` is true if a phone or email is present. Tickets are prefiltered and their contact
    JSON is parsed before the join, so the raw JSON is never shuffled.
    """
    tables = open_tables(spark, source)
    affected_segments = materialize(cancelled_segments(tables), "stranded-segments")
    contacts = (
        prefilter_by_keys(tables.tickets, affected_segments, "ticket_no")
        .withColumn("contact", json_fields("contact_data", "phone", "email"))
        .select("ticket_no", "book_ref", "passenger_name", "contact.*")
    )
    return (
        affected_segments.join(contacts, "ticket_no", "left")
        .select("flight_id", *contacts.columns)
        .withColumn("reachable", F.isnotnull("phone") | F.isnotnull("email"))
    )


def rebook_cancelled_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each affected passenger's next same-route flight with a free seat, and the wait time.

    Each route is a FIFO queue ordered by cancelled flight, then by ticket number. Passengers who
    cannot be rebooked get nulls. Instead of simulating the queue, the job numbers its positions,
    uses running totals to find the positions each flight serves, and joins passengers to seats on
    route and position.
    """
    tables = open_tables(spark, source)
    timeline = materialize(_rebooking_queue_timeline(tables), "rebooking-timeline")
    cancelled_flights = timeline.filter("is_cancelled").select(
        "flight_id", *ROUTE_KEY, "scheduled_departure", "first_place"
    )
    # One row per assigned seat, so the explode is bounded by the aircraft's capacity.
    assigned_seats = timeline.filter("not is_cancelled").select(
        *ROUTE_KEY,
        F.explode(F.sequence("first_place", "last_place")).alias("place"),
        F.col("flight_id").alias("new_flight_id"),
        F.col("scheduled_departure").alias("new_departure"),
    )
    segments = materialize(cancelled_segments(tables), "stranded-segments")
    ranked = Sequences.of(segments, ["flight_id"], ["ticket_no"]).scan(
        turn=running_total(F.lit(1))
    )
    queue = salted_join(
        ranked.rows(), cancelled_flights, ["flight_id"], probe=segments
    ).withColumn("place", F.col("first_place") + F.col("turn") - 1)
    return queue.join(assigned_seats, [*ROUTE_KEY, "place"], "left").select(
        "flight_id",
        "ticket_no",
        "new_flight_id",
        minutes_between("scheduled_departure", "new_departure").alias("wait_minutes"),
    )


def cancelled_segments(tables: Tables) -> DataFrame:
    """Return the distinct segments on cancelled flights.

    Few flights are cancelled, so it is cheaper to deduplicate after the join than before it.
    """
    cancelled_flights = tables.flights.filter(is_cancelled()).select("flight_id")
    segments = tables.ticket_flights.select(SEGMENT_KEY)
    return with_flight(segments, cancelled_flights, tables, "left_semi").distinct()


def _rebooking_queue_timeline(tables: Tables) -> DataFrame:
    """Return the range of positions each flight adds to or serves from its route's queue.

    A flight fills its free seats, capped by the number of passengers queued so far. Cumulatively,
    `taken = min(previous taken + free, joined)`. In closed form, this is the total seats offered
    minus the unused seats, which are the running maximum surplus of seats over queued passengers.
    """
    flights = with_sales(
        tables.flights.filter(has_scheduled_departure()), distinct_segments(tables)
    )
    seats_sold = zero_if_null("passengers")
    cancelled = F.col("is_cancelled")
    events = (
        with_seat_counts(flights, tables)
        .withColumn("is_cancelled", is_cancelled())
        .select(
            *ROUTE_KEY,
            "scheduled_departure",
            "is_cancelled",
            "flight_id",
            F.when(cancelled, seats_sold).otherwise(0).alias("stranded"),
            F.when(cancelled, 0)
            .otherwise(zero_if_null("seats") - seats_sold)
            .alias("free"),
        )
        .filter((F.col("stranded") > 0) | (F.col("free") > 0))
    )
    # Operating flights sort first on ties, since passengers can only move to a later departure.
    sort_key = ["scheduled_departure", "is_cancelled", "flight_id"]
    total_rebooked = F.col("offered") + F.least("shortfall", F.lit(0))
    timeline = (
        Sequences.of(events, ROUTE_KEY, sort_key, probe=tables.flights)
        .scan(joined=running_total("stranded"), offered=running_total("free"))
        .scan(shortfall=running_minimum(F.col("joined") - F.col("offered")))
        .scan(before=lag_scan(total_rebooked.alias("taken")))
        .rows()
    )
    queue_offset = F.when(cancelled, F.col("joined") - F.col("stranded")).otherwise(
        zero_if_null("before.taken")
    )
    return timeline.select(
        *ROUTE_KEY,
        *sort_key,
        (queue_offset + 1).alias("first_place"),
        F.when(cancelled, F.col("joined"))
        .otherwise(total_rebooked)
        .alias("last_place"),
    ).filter(F.col("first_place") <= F.col("last_place"))
