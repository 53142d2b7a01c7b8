"""All six measures in one table, with one row per day and departure airport that has flights."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions import named
from aeromart.operators.pruning import prefilter_by_keys
from aeromart.plans.dimensions import with_airport_name, with_listed_seat_counts
from aeromart.plans.facts import (
    booked_tickets,
    booking_day,
    flight_day,
    segments_with_ticket,
    with_sales,
)
from aeromart.plans.mart import measures
from aeromart.plans.mart.counted import AggregatedTables
from aeromart.sources import Tables, scratch_tables

MART_INPUTS = (
    "aircrafts_data",
    "airports_data",
    "bookings",
    "flights",
    "seats",
    "ticket_flights",
    "tickets",
)


def mart_rows(tables: Tables) -> DataFrame:
    """Build the full mart.

    The five flight measures come from a single aggregation by flight date. The booking count is
    aggregated by booking date, regardless of flight date, and then joined. In rows with a null
    date or airport, every measure except overall occupancy is set to null.
    """
    tables.check(MART_INPUTS)
    if isinstance(tables, AggregatedTables):
        segments = tables.sales
        purchases = tables.purchases
    else:
        segments = tables.ticket_flights
        purchases = measures.booked_segments(tables)
    return _join_mart_measures(tables.flights, segments, purchases, tables)


@contextmanager
def mart_rows_on(
    tables: Tables, on_days: Callable[[Column], Column]
) -> Iterator[DataFrame]:
    """Yield the mart rows matching the `on_days` date predicate; valid only in the `with` block.

    Segments are prefiltered before any aggregation or shuffle: by the matching flights for sales,
    and by the matching tickets for bookings. With `AggregatedTables`, raw segments are not read.
    """
    flights = tables.check(MART_INPUTS).flights.filter(on_days(flight_day()))
    filtered_tables = tables.with_tables(
        bookings=tables.bookings.filter(on_days(booking_day()))
    )

    with scratch_tables("mart-days") as materialize:
        flights = materialize(flights)
        if isinstance(tables, AggregatedTables):
            segments, purchases = tables.sales, tables.purchases.filter(
                on_days(F.col("date"))
            )
        else:
            segments, tickets = tables.ticket_flights, materialize(
                booked_tickets(filtered_tables, "ticket_no")
            )
            pruned_tables = tables.with_tables(
                ticket_flights=prefilter_by_keys(segments, tickets, "ticket_no")
            )
            purchases = measures.booked_segments(
                pruned_tables, measures.dated_segments(pruned_tables, tickets)
            )
        yield _join_mart_measures(
            flights,
            prefilter_by_keys(segments, flights, "flight_id"),
            purchases,
            tables,
        )


def mart_versions(tables: Tables, flights: DataFrame) -> DataFrame:
    """Build the mart for each `version` of `flights`, sharing segment scans across versions."""
    segments = segments_with_ticket(
        tables.check(MART_INPUTS), booked_tickets(tables, "ticket_no")
    )
    segment_counts = segments.groupBy("flight_id", "date").agg(
        F.sum("copies").alias("copies")
    )
    purchases = segment_counts.join(flights, "flight_id")
    return _join_mart_measures(
        flights, tables.ticket_flights, purchases, tables, "version"
    )


def _join_mart_measures(
    flights: DataFrame,
    segments: DataFrame,
    purchases: DataFrame,
    tables: Tables,
    *group_keys: str
) -> DataFrame:
    flight_loads = with_listed_seat_counts(with_sales(flights, segments), tables)
    occupancy_exprs = measures.cabin_occupancies()
    flight_measures = (
        with_airport_name(flight_loads, tables)
        .groupBy(*group_keys, flight_day(), "airport")
        .agg(
            measures.avg_occupancy_percent(),
            measures.avg_delay_in_minutes(),
            measures.num_of_passengers(),
            measures.num_of_flights(),
            *named(measures.cabin_totals()),
        )
        .withColumns(occupancy_exprs)
    )
    total_sold = F.sum("copies").alias("sold")
    counts_by_code = purchases.groupBy(*group_keys, "date", "departure_airport").agg(
        total_sold
    )
    booking_counts = (
        with_airport_name(counts_by_code, tables, how="inner")
        .groupBy(*group_keys, "date", "airport")
        .agg(F.sum("sold").alias("num_of_bookings"))
    )

    has_date_and_airport = F.col("date").isNotNull() & F.col("airport").isNotNull()
    detail_columns = [
        *occupancy_exprs,
        "num_of_bookings",
        "avg_delay_in_minutes",
        "num_of_passengers",
        "num_of_flights",
    ]
    return flight_measures.join(
        booking_counts, [*group_keys, "date", "airport"], "left"
    ).select(
        *group_keys,
        "date",
        "airport",
        "avg_occupancy_percent",
        *[
            F.when(has_date_and_airport, F.col(name)).alias(name)
            for name in detail_columns
        ],
    )
