"""Reconciliation of booking totals against segment amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import money, zero_if_null
from aeromart.plans.facts import distinct_segments_with_ticket
from aeromart.sources import Source, open_tables


def booking_amount_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings whose total is null or differs from the sum of their segment amounts."""
    tables = open_tables(spark, source)
    tickets = tables.tickets.select("ticket_no", "book_ref")
    segment_totals = (
        distinct_segments_with_ticket(tables, tickets, "amount")
        .groupBy("book_ref")
        .agg(F.count("*").alias("segments"), F.sum("amount").alias("amount"))
    )
    return (
        tables.bookings.join(segment_totals, "book_ref", "left")
        .select(
            "book_ref",
            "total_amount",
            zero_if_null("segments").alias("segments"),
            money("amount").alias("segment_amount"),
        )
        .withColumn("difference", F.col("total_amount") - F.col("segment_amount"))
        .filter(~F.col("difference").eqNullSafe(0))
    )
