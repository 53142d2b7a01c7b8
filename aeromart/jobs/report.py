"""Job that runs all exploratory analysis queries."""

from collections.abc import Callable
from contextlib import ExitStack

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from aeromart.plans import exploration, mart
from aeromart.plans.facts import (
    boarded_per_flight,
    sales_per_flight,
    tickets_per_booking,
)
from aeromart.session import run_concurrently
from aeromart.sources import Source, Target, open_tables, open_target
from aeromart.sources.schemas import DATABASE_TABLES

# The query behind each chart and table, in report order.
REPORT = (
    exploration.airport_directory,
    exploration.delay_per_connection,
    exploration.connection_delay_statistics,
    exploration.top_connections_by_departure_delay,
    exploration.top_connections_by_arrival_delay,
    exploration.top_airports_by_departures,
    exploration.seats_per_model,
    exploration.range_per_model,
    exploration.flights_per_aircraft_code,
    exploration.flights_per_model,
    exploration.occupied_seats_per_connection,
    exploration.top_connections_by_occupied_seats,
    exploration.flights_per_day,
    exploration.passengers_per_day,
    exploration.top_airports_by_boarded_passengers,
    exploration.boarded_passengers_per_location,
    exploration.flights_per_location,
    exploration.tickets_per_booking_day,
    exploration.booking_amount_statistics,
    exploration.tickets_per_booking_statistics,
    exploration.flights_per_passenger_year,
    exploration.passengers_per_listed_airport_day,
    mart.departure_delay_per_airport_day,
    exploration.all_bookings_per_airport_day,
    exploration.arrivals_per_airport_day,
    exploration.mean_flight_occupancy_per_airport_day,
    mart.fare_occupancy_per_airport_day,
)


def exploration_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write each of the 27 results to a folder named after its query, and return the row counts.

    Aggregates shared by several queries are cached for the duration of the job, and Spark reuses
    them wherever their plans appear. A rerun overwrites the results.
    """
    tables = open_tables(spark, source).check(DATABASE_TABLES)
    store = open_target(spark, target)
    shared_aggregates = [
        sales_per_flight(tables.ticket_flights),
        boarded_per_flight(tables.boarding_passes),
        tickets_per_booking(tables),
        exploration.delay_per_connection(spark, tables),
    ]

    def write_result(query: Callable[[SparkSession, Source], DataFrame]) -> dict:
        result = store.replace(query(spark, tables), query.__name__)
        return {"result": query.__name__, "row_count": result.count()}

    with ExitStack() as stack:
        for aggregate in shared_aggregates:
            stack.callback(aggregate.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        run_concurrently(spark, lambda df: df.count(), shared_aggregates)
        row_counts = run_concurrently(spark, write_result, REPORT, at_once=len(REPORT))
    return spark.createDataFrame(pa.Table.from_pylist(row_counts))
