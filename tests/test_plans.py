"""Test physical plan properties that affect performance at scale but not query results."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from aeromart import Tables, jobs, open_tables
from aeromart.operators import skew
from aeromart.plans import commercial, estimates, exploration, mart, operations, quality
from aeromart.plans.mart.combined import MART_INPUTS, mart_rows, mart_rows_on
from aeromart.plans.operations.cancellations import cancelled_segments
from aeromart.session import using_settings
from tests.support import get_physical_plan, get_shuffle_keys

QUERIES = [
    getattr(package, name)
    for package in (mart, exploration, quality, operations, commercial, estimates)
    for name in package.__all__
]


def get_file_scans(plan: str) -> list[tuple[str, set[str]]]:
    """Return the table name and columns read by each file scan in the plan."""
    matches = re.findall(r"(\w+)\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan)
    return [(table, set(re.findall(r"(\w+):", columns))) for table, columns in matches]


def nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_type}\b", plan, re.MULTILINE))


@pytest.fixture
def scans_of_writes(monkeypatch) -> Counter:
    """Count the scans of each table across the plans of all Parquet writes in a test."""
    counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        counts.update(
            table for table, _ in get_file_scans(get_physical_plan(writer._df))
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


@pytest.mark.parametrize("query", QUERIES)
def test_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, awkward, as_if_huge, query
):
    plan = get_physical_plan(query(spark, awkward))
    assert not re.search(
        "Python|InPandas|InArrow|ExistingRDD|Cartesian|NestedLoop", plan
    )
    # Only the small hot-key tables are still broadcast.
    assert nodes(plan, "BroadcastExchange") == nodes(plan, "LocalTableScan")


def test_mart_prunes_unused_columns(spark, small):
    scans = get_file_scans(get_physical_plan(mart_rows(open_tables(spark, small))))
    large_scans = [
        scan for scan in scans if scan[0] in ("ticket_flights", "tickets", "bookings")
    ]
    assert large_scans == [
        ("ticket_flights", {"flight_id", "fare_conditions"}),
        ("ticket_flights", {"ticket_no", "flight_id"}),
        ("tickets", {"ticket_no", "book_ref"}),
        ("bookings", {"book_ref", "book_date"}),
    ]


def test_mart_broadcasts_lookup_tables(spark, small):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(mart_rows(open_tables(spark, small)))
    assert (nodes(plan, "Join"), nodes(plan, "BroadcastHashJoin")) == (9, 4)


def test_single_day_mart_pushes_down_ticket_range_filter(spark, medium, as_if_huge):
    with mart_rows_on(
        open_tables(spark, medium), lambda day: day == date(2024, 1, 10)
    ) as df:
        bounds = (
            r"GreaterThanOrEqual\(ticket_no,\d+\), LessThanOrEqual\(ticket_no,\d+\)"
        )
        assert re.search(f"PushedFilters: .*{bounds}", get_physical_plan(df))


def test_passenger_count_reads_only_flight_id_from_segments(spark, small):
    plan = get_physical_plan(mart.passengers_per_airport_day(spark, small))
    assert dict(get_file_scans(plan))["ticket_flights"] == {"flight_id"}


def test_filters_are_pushed_down_to_file_scans(spark, small):
    delays_plan = get_physical_plan(mart.departure_delay_per_airport_day(spark, small))
    assert re.search(r"PushedFilters: .*IsNotNull\(actual_departure\)", delays_plan)
    cancellations_plan = get_physical_plan(
        cancelled_segments(open_tables(spark, small))
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(status,Cancelled\)", cancellations_plan
    )


def test_top_n_query_avoids_global_sort(spark, small):
    plan = get_physical_plan(exploration.top_connections_by_arrival_delay(spark, small))
    assert nodes(plan, "TakeOrderedAndProject") == 1 and "rangepartitioning" not in plan


def test_lookup_joins_do_not_shuffle_tables_without_statistics(spark, awkward):
    stored = open_tables(spark, awkward)
    no_stats_dfs = {
        name: stored[name].rdd.toDF(stored[name].schema) for name in MART_INPUTS
    }
    tables = Tables(spark, **no_stats_dfs)
    for df in (
        mart_rows(tables),
        exploration.all_bookings_per_airport_day(spark, tables),
        commercial.distinct_bookings_per_airport_day(spark, tables),
    ):
        shuffle_keys = get_shuffle_keys(df)
        assert shuffle_keys and ["departure_airport"] not in shuffle_keys
        # Counting seats shuffles once on aircraft_code; a shuffle join would add one for flights.
        assert shuffle_keys.count(["aircraft_code"]) <= 1


def test_restatements_scan_segments_no_more_often_than_mart(spark, small, as_if_huge):
    scanned = [
        table
        for table, _ in get_file_scans(
            get_physical_plan(quality.mart_restatements(spark, small))
        )
    ]
    assert scanned.count("ticket_flights") == 2


@pytest.mark.parametrize(
    "job", [jobs.mart_backfill_with_restart, jobs.mart_catalog_reload]
)
def test_multi_load_jobs_do_not_rescan_large_tables(
    spark, awkward, scans_of_writes, job
):
    job(spark, awkward)
    scan_counts = [
        scans_of_writes[table] for table in ("ticket_flights", "tickets", "bookings")
    ]
    assert scan_counts == [2, 1, 1]


def test_all_bookings_query_scans_each_table_once(spark, small, as_if_huge):
    plan = get_physical_plan(exploration.all_bookings_per_airport_day(spark, small))
    scanned = sorted(table for table, _ in get_file_scans(plan))
    assert scanned == [
        "airports_data",
        "bookings",
        "flights",
        "ticket_flights",
        "tickets",
    ]


def test_contact_data_is_never_shuffled(spark, small, as_if_huge):
    plan = get_physical_plan(operations.cancelled_flight_contacts(spark, small))
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput (.*)", plan)
    assert exchange_inputs and not any(
        "contact_data" in columns for columns in exchange_inputs
    )


def test_journey_leg_shuffle_excludes_airport_and_arrival_columns(spark, small):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(commercial.origin_destination_demand(spark, small))
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\(ticket_no", plan
    )
    assert not re.search("airport|scheduled_arrival", shuffle_input)
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    assert not any("flight_id" in columns for columns in broadcast_inputs)
    assert nodes(plan, "Exchange") - len(broadcast_inputs) == 4


def test_mart_probes_hot_keys_once_per_table(spark, small, as_if_huge):
    misses_before = skew._probe_hot_keys.cache_info().misses
    mart_rows(open_tables(spark, small))
    assert skew._probe_hot_keys.cache_info().misses - misses_before == 2
