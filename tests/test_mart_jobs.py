"""Test the mart's full load, monthly backfill and incremental refresh jobs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aeromart import FolderStore, jobs, open_tables
from aeromart.jobs.mart import open_dated_mart
from aeromart.plans.mart.combined import mart_rows_on
from aeromart.plans.mart.counted import counted_segments
from aeromart.plans.quality import mart_restatements
from aeromart.sources import SchemaError, VersionedTable
from tests.awkward import AIRCRAFT, AIRPORTS, EDGE_CASE_TABLES, FLIGHTS, SEATS
from tests.support import (
    SQL,
    assert_same_rows,
    parse_time,
    flight,
    read_tables,
    to_tuples,
    run_sql,
    segment,
    update,
    write_tables,
)

MART_SQL = SQL["daily_airport_mart"]


def expected_refreshed_mart(folder: str):
    return run_sql(MART_SQL, folder, flights=run_sql(SQL["flights_upsert"], folder))


def partition_paths_by_date(spark, target) -> dict[str, str]:
    paths = open_dated_mart(spark, target).current_paths()
    return {path.rsplit("=", 1)[1]: path for path in paths}


def changed_dates(before: dict[str, str], after: dict[str, str]) -> set[str]:
    return {day for day in before | after if before.get(day) != after.get(day)}


def test_mart_metrics_for_single_fully_booked_delayed_flight(spark, tmp_path):
    source = write_tables(
        tmp_path,
        airports_data=AIRPORTS,
        aircrafts_data=AIRCRAFT,
        seats=[*SEATS, ("T02", "1C", "Economy")],
        flights=[flight(1, "AAA-BBB", "2024-01-10 10:00", late=240, aircraft="T02")],
        bookings=[
            (f"BOOK0{n}", parse_time("2024-01-10 08:00"), Decimal(100))
            for n in range(3)
        ],
        tickets=[(f"0{n}", f"BOOK0{n}") for n in range(3)],
        ticket_flights=[segment(f"0{n}", 1) for n in range(3)],
    )
    assert to_tuples(jobs.daily_airport_mart(spark, source)) == [
        (date(2024, 1, 10), "Alder Field", 100.0, 100.0, None, None, 3, 4.0, 3, 1)
    ]


def test_mart_appends_by_default_and_supports_errorifexists(spark, awkward, tmp_path):
    first_run_rows = to_tuples(
        jobs.daily_airport_mart(spark, awkward, tmp_path, mode="errorifexists")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.daily_airport_mart(spark, awkward, tmp_path, mode="errorifexists")
    jobs.daily_airport_mart(spark, awkward, tmp_path)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "aggregates")), first_run_rows * 2
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_airport_mart,
        jobs.backfill_mart,
        jobs.mart_incremental_refresh,
        jobs.exploration_report,
        jobs.warehouse_load,
    ],
)
def test_invalid_schema_fails_job_before_writing(spark, awkward, tmp_path, job):
    tables = read_tables(awkward)
    tables["tickets"] = tables["tickets"].drop("book_ref")
    source = write_tables(tmp_path / "in", **tables)
    with pytest.raises(SchemaError, match="tickets: book_ref is missing"):
        job(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_mart_can_read_deduplicated_segments(spark, awkward, tmp_path):
    jobs.ticket_flights_without_repeats(spark, awkward, tmp_path)
    source = FolderStore(
        awkward, names={"ticket_flights": f"{tmp_path}/distinct_ticket_flights"}
    )
    distinct_segments = run_sql("SELECT DISTINCT * FROM ticket_flights", awkward)
    expected = run_sql(MART_SQL, awkward, ticket_flights=distinct_segments)
    assert_same_rows(jobs.daily_airport_mart(spark, source), expected)


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_restarted_backfill_produces_complete_mart(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        jobs.mart_backfill_with_restart(spark, folder), run_sql(MART_SQL, folder)
    )


@pytest.mark.parametrize("tables", ["untidy", "skewed"])
def test_precomputed_counts_match_full_load_with_null_duplicate_and_hot_keys(
    spark, request, as_if_huge, tables
):
    folder = request.getfixturevalue(tables)
    expected = jobs.daily_airport_mart(spark, folder)
    assert_same_rows(jobs.mart_backfill_with_restart(spark, folder), expected)


def test_replacing_segments_invalidates_precomputed_counts(spark, awkward):
    distinct_segments = run_sql("SELECT DISTINCT * FROM ticket_flights", awkward)
    expected = run_sql(
        f"FROM ({MART_SQL}) WHERE date IS NOT NULL",
        awkward,
        ticket_flights=distinct_segments,
    )
    with counted_segments(open_tables(spark, awkward)) as tables_with_counts:
        deduplicated_tables = tables_with_counts.with_tables(
            ticket_flights=tables_with_counts.ticket_flights.distinct()
        )
        with mart_rows_on(deduplicated_tables, F.isnotnull) as result:
            assert_same_rows(result, expected)


def test_partial_loads_preserve_all_rows_on_large_skewed_tables(
    spark, skewed, as_if_huge, tmp_path
):
    jobs.backfill_mart(spark, skewed, tmp_path, stop_after=1)
    assert_same_rows(
        jobs.backfill_mart(spark, skewed, tmp_path), run_sql(MART_SQL, skewed)
    )
    assert_same_rows(
        jobs.mart_incremental_refresh(spark, skewed, tmp_path),
        expected_refreshed_mart(skewed),
    )


def test_mart_includes_dates_without_bookings(spark, awkward, as_if_huge):
    null_date_rows = run_sql(f"SELECT * FROM ({MART_SQL}) WHERE date IS NULL", awkward)
    with mart_rows_on(open_tables(spark, awkward), F.isnull) as result:
        assert len(null_date_rows) > 0
        assert_same_rows(result, null_date_rows)


def test_failed_backfill_resumes_without_reprocessing_months(
    spark, awkward, tmp_path, monkeypatch
):
    original_publish = VersionedTable._publish

    def fail_on_third_commit(table, commit):
        if commit.number == 3:
            raise OSError("power cut")
        original_publish(table, commit)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(VersionedTable, "_publish", fail_on_third_commit)
        jobs.backfill_mart(spark, awkward, tmp_path)
    paths_before = partition_paths_by_date(spark, tmp_path)
    assert set(paths_before) == {"2023-10-29", "2023-12-31"}

    result = jobs.backfill_mart(spark, awkward, tmp_path, months_per_pass=3)
    assert_same_rows(result, run_sql(MART_SQL, awkward))
    assert paths_before.items() <= partition_paths_by_date(spark, tmp_path).items()


def test_reload_overwrites_only_partitions_in_date_range(spark, awkward, tmp_path):
    target = tmp_path / "out"
    jobs.backfill_mart(spark, awkward, target)
    paths_before = partition_paths_by_date(spark, target)
    remaining_flights = [row for row in FLIGHTS if row["flight_id"] != 19]
    source = write_tables(
        tmp_path / "in", **EDGE_CASE_TABLES | {"flights": remaining_flights}
    )

    result = jobs.backfill_mart(
        spark, source, target, date(2024, 2, 2), date(2024, 3, 31), True
    )
    assert_same_rows(result, run_sql(MART_SQL, source))
    affected_dates = changed_dates(paths_before, partition_paths_by_date(spark, target))
    assert affected_dates == {"2024-02-02", "2024-02-29", "2024-03-10"}


def test_partial_backfill_does_not_mark_month_complete(spark, awkward, tmp_path):
    jobs.backfill_mart(spark, awkward, tmp_path, date(2024, 1, 1), date(2024, 1, 5))
    assert set(partition_paths_by_date(spark, tmp_path)) == {"2024-01-01", "2024-01-02"}
    assert_same_rows(
        jobs.backfill_mart(spark, awkward, tmp_path), run_sql(MART_SQL, awkward)
    )


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_refresh_matches_full_rebuild_from_upserted_flights(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    for _ in range(2):
        result = jobs.mart_incremental_refresh(spark, folder, tmp_path)
        assert_same_rows(result, expected_refreshed_mart(folder))


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_restatements_list_measures_changed_by_refresh(spark, request, tables):
    def unpivot_measures(mart) -> dict:
        return {
            (row["date"], row["airport"], measure): row[measure]
            for row in mart.to_pylist()
            for measure in mart.column_names[2:]
        }

    folder = request.getfixturevalue(tables)
    before = unpivot_measures(run_sql(MART_SQL, folder))
    after = unpivot_measures(expected_refreshed_mart(folder))
    changed_keys = [key for key in before | after if before.get(key) != after.get(key)]
    assert bool(changed_keys) == (tables != "empty")
    expected = [(*key, before.get(key), after.get(key)) for key in changed_keys]
    assert_same_rows(mart_restatements(spark, folder), expected)


def test_refresh_rewrites_only_affected_partitions_as_change_feed_grows(
    spark, awkward, tmp_path
):
    target = tmp_path / "out"
    jobs.backfill_mart(spark, awkward, target)
    rescheduled = FLIGHTS[16] | {"scheduled_departure": parse_time("2024-04-05 09:00")}
    rerouted = rescheduled | {
        "scheduled_departure": parse_time("2024-04-06 09:00"),
        "departure_airport": "BBB",
    }
    updates = [
        update(1, "2024-03-20 10:00", rescheduled),
        update(2, "2024-03-21 10:00", rerouted),
    ]
    # Only the airport change also affects the partition for the flight's booking date.
    affected_dates = [
        {"2024-02-29", "2024-04-05"},
        {"2024-04-05", "2024-04-06", "2024-02-01"},
    ]

    for num_updates, expected_dates in enumerate(affected_dates, start=1):
        source = write_tables(
            tmp_path / f"in{num_updates}",
            **EDGE_CASE_TABLES | {"flight_updates": updates[:num_updates]},
        )
        paths_before = partition_paths_by_date(spark, target)
        result = jobs.mart_incremental_refresh(spark, source, target)
        assert_same_rows(result, expected_refreshed_mart(source))
        assert (
            changed_dates(paths_before, partition_paths_by_date(spark, target))
            == expected_dates
        )

    files_before = set(target.rglob("*"))
    jobs.mart_incremental_refresh(spark, source, target)
    assert set(target.rglob("*")) == files_before


def test_refresh_skips_partitions_of_already_applied_updates(spark, tmp_path):
    target = tmp_path / "out"
    updates = [
        update(
            update_id,
            "2024-03-20 10:00",
            FLIGHTS[flight_index] | {"aircraft_code": "T02"},
        )
        for update_id, flight_index in enumerate((0, 16))
    ]
    for num_updates in (1, 2):
        source = write_tables(
            tmp_path / f"in{num_updates}",
            **EDGE_CASE_TABLES | {"flight_updates": updates[:num_updates]},
        )
        paths_before = partition_paths_by_date(spark, target)
        jobs.mart_incremental_refresh(spark, source, target)
    assert changed_dates(paths_before, partition_paths_by_date(spark, target)) == {
        "2024-02-29"
    }

    jobs.backfill_mart(spark, source, target, reload=True)
    assert_same_rows(
        jobs.mart_incremental_refresh(spark, source, target),
        expected_refreshed_mart(source),
    )
