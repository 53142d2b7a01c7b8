"""Streaming aggregates of flights, passengers and bookings. Each table is partitioned by month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import money, month_start
from aeromart.plans.dimensions import with_airport_name
from aeromart.plans.facts import (
    SEGMENT_KEY,
    flight_day,
    has_scheduled_departure,
    sales_per_flight,
)
from aeromart.plans.mart.measures import (
    avg_delay_in_minutes,
    num_of_flights,
    num_of_passengers,
)
from aeromart.sources import (
    ScratchTable,
    Source,
    Target,
    open_tables,
    open_target_folder,
)
from aeromart.streaming.arrivals import deduplicate_stream
from aeromart.streaming.merging import merge_into, upsert
from aeromart.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream_to_table


def stream_flights_per_airport_day(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `live_flights`: flight count and mean departure delay per day and airport."""
    tables = open_tables(spark, source)
    table = open_target_folder(spark, target).table(spark, "live_flights", "month")
    totals = (
        with_airport_name(
            trigger_config.read(tables, "flights").filter(has_scheduled_departure()),
            tables,
        )
        .groupBy(flight_day(), "airport")
        .agg(num_of_flights(), avg_delay_in_minutes())
        .withColumn("month", month_start("date"))
    )
    table.create(totals.schema)
    run_stream_to_table(
        table, totals, partial(upsert, table, ["date", "airport"]), trigger_config
    )
    return table.read().drop("month")


def stream_booking_windows(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `live_booking_windows`: booking count and value per 24h window, sliding every 6h."""
    table = open_target_folder(spark, target).table(
        spark, "live_booking_windows", "month"
    )
    windows = (
        trigger_config.read(open_tables(spark, source), "bookings")
        .groupBy(F.window("book_date", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("bookings"),
            money(F.sum("total_amount")).alias("total_amount"),
            F.max("total_amount").alias("max_amount"),
        )
        .select("window.*", "bookings", "total_amount", "max_amount")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        .withColumn("month", month_start("window_start"))
    )
    table.create(windows.schema)
    run_stream_to_table(
        table, windows, partial(upsert, table, ["window_start"]), trigger_config
    )
    return table.read().drop("month")


def stream_passengers_per_airport_day(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `live_passengers`: deduplicated segment count and revenue per day and airport.

    Each micro-batch's new segments are pre-aggregated by flight before joining to flights, so the
    holding flight (a hot key) is a single row in the join. Segments whose flight is unknown or has
    no scheduled departure are excluded.
    """
    tables = open_tables(spark, source)
    table = open_target_folder(spark, target).table(spark, "live_passengers", "month")
    flights = with_airport_name(
        tables.flights.filter(has_scheduled_departure()), tables
    )
    group_keys = ["date", "airport", "month"]

    def compute_deltas(sales: DataFrame) -> DataFrame:
        return (
            sales.join(flights, "flight_id")
            .groupBy(
                flight_day(),
                "airport",
                month_start("scheduled_departure").alias("month"),
            )
            .agg(num_of_passengers(), money(F.sum("revenue")).alias("revenue"))
        )

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(group_keys).agg(
            F.sum("num_of_passengers").alias("num_of_passengers"),
            money(F.sum("revenue")).alias("revenue"),
        )

    def process_batch(segments: DataFrame, commit_metadata: dict) -> None:
        # Materialize so that Spark knows the batch size and avoids shuffling flights if it's small.
        with ScratchTable(sales_per_flight(segments), "sales") as sales:
            merge_into(table, compute_deltas(sales), sum_metrics, commit_metadata)

    segment_stream = trigger_config.read(tables, "ticket_flights").select(
        *SEGMENT_KEY, "amount"
    )
    table.create(compute_deltas(sales_per_flight(segment_stream)).schema)
    run_stream_to_table(
        table,
        deduplicate_stream(segment_stream),
        process_batch,
        trigger_config,
        large_state=True,
    )
    return table.read().drop("month")
