"""Tests for what downstream readers see after catalog reloads, nightly runs and data retention."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aeromart import CatalogStore, FolderStore, jobs, open_tables
from aeromart.jobs import nightly
from aeromart.plans.facts import apply_updates, latest_updates
from aeromart.plans.mart.combined import mart_rows
from aeromart.sources import CatalogTable
from aeromart.sources.filesystem import NewFolder
from tests.awkward import EDGE_CASE_TABLES, FLIGHTS
from tests.support import (
    SQL,
    assert_same_rows,
    read_tables,
    run_sql,
    update,
    write_tables,
)

MART_SQL = SQL["daily_airport_mart"]


def expected_reloaded_mart(source: str, start_date: date, end_date: date):
    corrected = run_sql(
        MART_SQL, source, flights=run_sql(SQL["flights_upsert"], source)
    )
    in_date_range = f"coalesce(date BETWEEN '{start_date}' AND '{end_date}', false)"
    union_sql = f"FROM old WHERE NOT {in_date_range} UNION ALL FROM corrected WHERE {in_date_range}"
    return run_sql(
        union_sql, source, old=run_sql(MART_SQL, source), corrected=corrected
    )


def expected_nightly_mart(source: str):
    flights = run_sql(SQL["flights_upsert"], source)
    valid_flights_sql = (
        f"FROM flights ANTI JOIN ({SQL['flight_validation']}) USING (flight_id)"
    )
    return run_sql(
        MART_SQL,
        source,
        flights=run_sql(valid_flights_sql, source, flights=flights),
        bookings=run_sql(SQL["booking_export_merge"], source),
        ticket_flights=run_sql("SELECT DISTINCT * FROM ticket_flights", source),
    )


def power_cut(*arguments):
    raise OSError("power cut")


@pytest.mark.parametrize("tables", ["medium", "empty"])
def test_repeated_reload_updates_only_its_date_range(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected = expected_reloaded_mart(source, date(2024, 3, 1), date(2024, 3, 24))
    assert_same_rows(jobs.mart_catalog_reload(spark, source), expected)


@pytest.mark.parametrize("tables", ["untidy", "skewed"])
def test_shared_counts_reflect_updates_with_null_duplicate_and_skewed_keys(
    spark, request, as_if_huge, tables
):
    source = request.getfixturevalue(tables)
    date_range = (date(2023, 12, 31), date(2024, 2, 1))
    source_tables = open_tables(spark, source)
    flights_df = apply_updates(
        source_tables.flights, latest_updates(source_tables.flight_updates)
    )
    in_date_range = F.coalesce(F.col("date").between(*date_range), F.lit(False))
    corrected_df = mart_rows(source_tables.with_tables(flights=flights_df)).filter(
        in_date_range
    )
    expected_df = (
        mart_rows(source_tables).filter(~in_date_range).unionByName(corrected_df)
    )
    assert_same_rows(jobs.mart_catalog_reload(spark, source, *date_range), expected_df)


@pytest.mark.parametrize("made_by", [jobs.daily_airport_mart, jobs.backfill_mart])
def test_interrupted_reload_of_existing_table_can_be_retried(
    spark, tmp_path, database, monkeypatch, made_by
):
    delete_event = update(1, "2024-03-20 10:00", FLIGHTS[16], is_deleted=True)
    source = write_tables(
        tmp_path / "in", **EDGE_CASE_TABLES | {"flight_updates": [delete_event]}
    )
    store = CatalogStore(database, names={"aggregates_by_date": "aggregates"})
    original = run_sql(MART_SQL, source)
    assert_same_rows(made_by(spark, source, store), original)
    name = f"{database}.aggregates"
    date_range = (date(2024, 2, 2), date(2024, 3, 31))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(NewFolder, "uri", property(power_cut))
        jobs.reload_mart_days(spark, source, name, *date_range)
    assert_same_rows(spark.table(name)[original.column_names], original)
    jobs.reload_mart_days(spark, source, name, *date_range)
    reloaded_df = spark.newSession().table(name)[original.column_names]
    assert_same_rows(reloaded_df, expected_reloaded_mart(source, *date_range))
    assert reloaded_df.count() == len(original) - 1


def test_backfill_resumes_and_reloads_in_catalog(spark, awkward, database):
    store = CatalogStore(database)
    jobs.backfill_mart(spark, awkward, store, stop_after=1)
    jobs.backfill_mart(spark, awkward, store)
    assert_same_rows(
        jobs.backfill_mart(spark, awkward, store, reload=True),
        run_sql(MART_SQL, awkward),
    )


def test_catalog_table_rejects_schema_mismatch(spark, database):
    table = CatalogTable(spark, f"{database}.numbers")
    table.replace(spark.range(3))
    with pytest.raises(ValueError, match="other columns"):
        table.replace(spark.range(3).toDF("number"))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.airport_month_rollup, "airport_months"),
        (jobs.flight_facts, "flight_facts"),
    ],
)
def test_native_readers_see_no_duplicates_after_replace(
    spark, awkward, tmp_path, database, job, name
):
    for target in (tmp_path, CatalogStore(database)) * 2:
        job(spark, awkward, target)
    expected = run_sql(SQL[job.__name__], awkward)
    assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)
    assert_same_rows(spark.table(f"{database}.{name}"), expected)


def test_interrupted_swap_leaves_previous_copy_readable(spark, tmp_path, monkeypatch):
    store = FolderStore(tmp_path)
    store.replace(spark.range(3), "numbers")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(NewFolder, "remove", lambda folder: None)
        patch.setattr(
            "aeromart.sources.stores._swap",
            lambda current, staged, backup: power_cut(current.move_to(backup)),
        )
        store.replace(spark.range(5), "numbers")
    assert store.read(spark, "numbers").count() == 3
    assert store.replace(spark.range(5), "numbers").count() == 5


@pytest.mark.parametrize("tables", ["medium", "empty"])
def test_nightly_run_is_idempotent(spark, request, tmp_path, tables):
    source = request.getfixturevalue(tables)
    row_counts = []
    for _ in range(2):
        jobs.nightly_warehouse_run(spark, source, tmp_path)
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "aggregates")),
            expected_nightly_mart(source),
        )
        quarantine_tables = ("quarantined_flights", "rejected_export_lines")
        row_counts.append(
            [len(pq.read_table(tmp_path / name)) for name in quarantine_tables]
        )
    assert row_counts[0] == row_counts[1] and all(row_counts[0]) == (tables == "medium")


def test_nightly_run_in_catalog_is_independent_of_previous_run(
    spark, small, awkward, database
):
    for source in (small, awkward):
        jobs.nightly_warehouse_run(spark, source, CatalogStore(database))
    assert_same_rows(
        spark.table(f"{database}.aggregates"), expected_nightly_mart(awkward)
    )


def test_mart_failing_validation_is_not_published(
    spark, awkward, tmp_path, monkeypatch
):
    mart_df = jobs.nightly_warehouse_run(spark, awkward, tmp_path)
    with pytest.raises(nightly.UnsoundMartError, match="several rows"):
        nightly.check_mart(mart_df.union(mart_df), open_tables(spark, awkward))
    monkeypatch.setattr(nightly, "mart_rows", lambda tables: mart_df.limit(1))
    with pytest.raises(nightly.UnsoundMartError, match="num_of_flights adds up to"):
        jobs.nightly_warehouse_run(spark, awkward, tmp_path)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "aggregates")), expected_nightly_mart(awkward)
    )


def test_retention_erases_more_with_later_cutoff_and_loses_no_data_on_failure(
    spark, small, tmp_path, monkeypatch, caplog
):
    expected = run_sql(SQL["passenger_data_retention"], small)
    initial_result = jobs.passenger_data_retention(
        spark, small, tmp_path, datetime(2024, 1, 1)
    ).toArrow()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(NewFolder, "move_to", power_cut)
        jobs.passenger_data_retention(spark, small, tmp_path)
    assert_same_rows(pq.read_table(tmp_path / "tickets"), initial_result)

    for cutoff in (datetime(2024, 2, 1), datetime(2024, 2, 1), datetime(2023, 1, 1)):
        jobs.passenger_data_retention(spark, small, tmp_path, cutoff)
        assert_same_rows(pq.read_table(tmp_path / "tickets"), expected)
    [replaced_path] = FolderStore(tmp_path).replaced_paths(spark, "tickets")
    assert replaced_path in caplog.text
    assert_same_rows(
        run_sql(MART_SQL, small, tickets=expected), run_sql(MART_SQL, small)
    )


def test_retention_erases_passenger_data_in_warehouse_copy(spark, awkward, tmp_path):
    FolderStore(tmp_path).replace(open_tables(spark, awkward).tickets, "tickets")
    redacted_df = jobs.passenger_data_retention(spark, awkward, tmp_path)
    assert_same_rows(redacted_df, run_sql(SQL["passenger_data_retention"], awkward))
    assert redacted_df.count() == len(read_tables(awkward)["tickets"])
