"""Data retention job that erases personal data (PII) from expired tickets."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators.skew import salted_join
from aeromart.plans.facts import SEGMENT_KEY, has_scheduled_departure, with_flight
from aeromart.sources import (
    ScratchTable,
    Source,
    Tables,
    Target,
    open_tables,
    open_target_folder,
)

PERSONAL_COLUMNS = ("passenger_id", "passenger_name", "contact_data")

_log = logging.getLogger(__name__)


def passenger_data_retention(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Null out PII in the target's `tickets` whose last activity is before `cutoff` (UTC).

    The table is initialized from the source. A ticket's activity is its booking time and the
    scheduled departures of its flights; a ticket with neither never expires. Expired tickets are
    flagged as `erased` but keep their ticket number and booking reference, so the mart is
    unaffected. Returns the stored table.

    The table is fully rewritten and then swapped in, so its files contain no erased data and an
    interrupted run loses nothing. The write is skipped if no more tickets have expired. Previous
    copies are not deleted: the job logs their paths, which must be purged to complete the erasure.
    """
    tables = open_tables(spark, source).check(
        ["tickets", "bookings", "ticket_flights", "flights"]
    )
    folder = open_target_folder(spark, target)
    table_exists = folder.has(spark, "tickets")
    tickets = tables.tickets.withColumn("erased", F.lit(False))
    if table_exists:
        tickets = folder.read_as(spark, "tickets", tickets.schema).fillna(
            {"erased": False}
        )

    expired = _find_expired_tickets(tickets.filter(~F.col("erased")), tables, cutoff)
    with ScratchTable(
        expired.withColumn("is_due", F.lit(True)), "expired-tickets"
    ) as expired:
        if not (table_exists and expired.isEmpty()):
            masked_cols = {
                name: F.when(~F.col("erased"), F.col(name)) for name in PERSONAL_COLUMNS
            }
            flagged = tickets.join(expired, "ticket_no", "left")
            flagged = flagged.withColumn("erased", F.coalesce("is_due", "erased")).drop(
                "is_due"
            )
            tickets = folder.replace(flagged.withColumns(masked_cols), "tickets")
    if stale_paths := folder.replaced_paths(spark, "tickets"):
        _log.warning(
            "earlier copies still hold personal data: %s", ", ".join(stale_paths)
        )
    return tickets


def _find_expired_tickets(
    tickets: DataFrame, tables: Tables, cutoff: datetime
) -> DataFrame:
    """Return the `ticket_no` of each ticket whose last activity is before `cutoff`."""
    if cutoff.tzinfo:
        cutoff = (cutoff - cutoff.utcoffset()).replace(tzinfo=None)
    bookings = tables.bookings.select("book_ref", F.col("book_date").alias("time"))
    flights = tables.flights.filter(has_scheduled_departure())
    flights = flights.select("flight_id", F.col("scheduled_departure").alias("time"))
    candidates = tickets.select("ticket_no", "book_ref", F.lit(True).alias("is_open"))
    booking_events = salted_join(candidates, bookings, ["book_ref"], "left")
    flight_events = with_flight(
        tables.ticket_flights.select(SEGMENT_KEY), flights, tables
    )
    is_before_cutoff = F.max("time") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    return (
        booking_events.unionByName(flight_events, allowMissingColumns=True)
        .groupBy("ticket_no")
        .agg((F.bool_or("is_open") & is_before_cutoff).alias("has_expired"))
        .filter("has_expired")
        .select("ticket_no")
    )
