"""Test that shared joins keep partitions balanced when one hot key has a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from aeromart import open_tables
from aeromart.catalog import queries
from aeromart.plans import facts
from aeromart.session import using_settings
from tests import reshaping
from tests.support import SQL, assert_same_rows, get_physical_plan, run_sql

STEPS = {
    "segments to flights": lambda t: facts.with_flight(
        t.ticket_flights, t.flights, t, "left"
    ),
    "segments to tickets": lambda t: facts.segments_with_ticket(t, t.tickets, "left"),
    "distinct segments to tickets": lambda t: facts.distinct_segments_with_ticket(
        t, t.tickets
    ),
    "tickets to segments": lambda t: facts.ticket_entries(t.tickets, t.flights, t),
    "tickets to bookings": lambda t: facts.booked_tickets(t, "ticket_no"),
    "bookings to segments": lambda t: facts.booking_entries(t.flights, t),
    "segments to passes": facts.segments_and_passes,
}


@pytest.fixture
def tables(spark, skewed, as_if_huge):
    """Yield the skewed tables with AQE disabled, since it would coalesce such small partitions."""
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield open_tables(spark, skewed)


@pytest.fixture(scope="module")
def one_long_ticket(spark, small, tmp_path_factory) -> str:
    """Write a dataset with a hot ticket whose segments, unlike duplicates, cannot be pre-aggregated."""
    folder = str(tmp_path_factory.mktemp("long-ticket"))
    return reshaping.store(
        reshaping.with_hot_ticket(open_tables(spark, small)), folder, files=3
    )


@pytest.fixture
def twenty_tasks_of_segments(spark, small, as_if_huge):
    """Limit each task to 1/20 of the segments, leaving AQE partition coalescing enabled."""
    max_rows_per_task = open_tables(spark, small).ticket_flights.count() // 20
    with using_settings(
        spark, {"spark.aeromart.maxClusteredRowsPerTask": str(max_rows_per_task)}
    ):
        yield


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("child", "parent", "key"),
    [
        ("ticket_flights", "flights", "flight_id"),
        ("ticket_flights", "tickets", "ticket_no"),
        ("tickets", "bookings", "book_ref"),
    ],
)
def test_plain_join_produces_skewed_partitions(tables, child, parent, key):
    assert (
        largest_partition_share(tables[child].join(tables[parent], key, "left")) > 1 / 3
    )


@pytest.mark.parametrize("step", STEPS)
def test_largest_of_eight_partitions_has_under_a_quarter_of_rows(tables, step):
    assert largest_partition_share(STEPS[step](tables)) < 1 / 4


def test_bookings_without_tickets_are_balanced_and_match_no_segments(tables):
    # These booking references collide with the numbers of tickets that do have segments.
    book_refs = tables.ticket_flights.select(
        F.col("ticket_no").alias("book_ref")
    ).distinct()
    bookings = book_refs.withColumns(
        {
            "book_date": F.lit("2024-01-01").cast("timestamp_ntz"),
            "total_amount": F.lit(None).cast("decimal(10,2)"),
        }
    )
    entries = facts.booking_entries(
        tables.flights, tables.with_tables(bookings=bookings)
    )
    assert largest_partition_share(entries) < 1 / 4
    assert entries.agg(F.sum("entries"), F.count("flight_no")).first() == (
        bookings.count(),
        0,
    )


@pytest.mark.usefixtures("tables")
@pytest.mark.parametrize("step", STEPS)
def test_hot_ticket_is_split_across_partitions(spark, one_long_ticket, step):
    assert (
        largest_partition_share(STEPS[step](open_tables(spark, one_long_ticket)))
        < 1 / 4
    )


@pytest.mark.parametrize(
    "name", ["daily_airport_mart", "all_bookings_per_airport_day", "passenger_profiles"]
)
def test_splitting_hot_ticket_preserves_results(
    spark, one_long_ticket, as_if_huge, name
):
    assert_same_rows(
        queries()[name](spark, one_long_ticket), run_sql(SQL[name], one_long_ticket)
    )


@pytest.mark.usefixtures("twenty_tasks_of_segments")
@pytest.mark.parametrize("step", ["distinct segments to tickets", "segments to passes"])
def test_partitions_scale_with_segment_count_and_are_not_coalesced(spark, small, step):
    assert largest_partition_share(STEPS[step](open_tables(spark, small))) < 1 / 12


@pytest.mark.usefixtures("twenty_tasks_of_segments")
@pytest.mark.parametrize(
    "name",
    ["distinct_bookings_per_airport_day", "unflown_revenue_per_day", "booking_curve"],
)
def test_sales_aggregations_limit_partition_size(spark, small, name):
    result = queries()[name](spark, small)
    partition_counts = re.findall(
        r"\(ticket_no#\d+, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(result)
    )
    assert len(partition_counts) == 1 and int(partition_counts[0]) >= 20
    assert_same_rows(result, run_sql(SQL[name], small))
