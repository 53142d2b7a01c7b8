"""What the other writing jobs leave behind, also when they are repeated or stopped."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from aeromart import FolderStore, jobs, open_tables
from aeromart.jobs.warehouse import IncompleteCopyError
from aeromart.sources import VersionedTable
from aeromart.sources.schemas import DATABASE_TABLES
from tests.awkward import EDGE_CASE_TABLES, EXPORT_LINES, FLIGHTS
from tests.support import (
    SQL,
    assert_same_rows,
    parse_time,
    flight,
    read_tables,
    to_tuples,
    run_sql,
    update,
    write_tables,
)


def read_output(spark, target, name: str):
    return spark.read.parquet(f"{target}/{name}")


@pytest.mark.parametrize("data_format", ["parquet", "orc", "json", "csv"])
def test_warehouse_copies_every_value_from_any_format(
    spark, small, awkward, tmp_path, data_format
):
    export = FolderStore(tmp_path / "export", data_format)
    target = tmp_path / "warehouse"
    for name in DATABASE_TABLES:
        export.write(open_tables(spark, awkward)[name], name)
    jobs.warehouse_load(spark, small, target)
    summary = jobs.warehouse_load(spark, export, target)
    assert_same_rows(summary, run_sql(SQL["warehouse_load"], awkward))
    for name in DATABASE_TABLES:
        assert_same_rows(read_output(spark, target, name), read_tables(awkward)[name])


def test_a_copy_that_lost_rows_is_not_published(
    spark, small, awkward, tmp_path, monkeypatch
):
    jobs.warehouse_load(spark, awkward, tmp_path)
    replace = FolderStore.replace
    monkeypatch.setattr(
        FolderStore,
        "replace",
        lambda store, rows, *rest: replace(store, rows.limit(2), *rest),
    )
    with pytest.raises(IncompleteCopyError, match="copied 2 rows"):
        jobs.warehouse_load(spark, small, tmp_path)
    assert_same_rows(
        read_output(spark, tmp_path, "flights"), read_tables(awkward)["flights"]
    )


def test_every_export_line_is_loaded_or_kept_with_its_text(spark, awkward, tmp_path):
    jobs.booking_export_load(spark, awkward, tmp_path)
    loaded = to_tuples(read_output(spark, tmp_path, "exported_bookings"))
    rejected = to_tuples(read_output(spark, tmp_path, "rejected_export_lines"))
    assert sorted(row[0] for row in loaded + rejected) == list(range(len(EXPORT_LINES)))
    assert all(text == EXPORT_LINES[line_id] for line_id, _, text in rejected)
    assert (4, "NEW001", parse_time("2024-02-29 22:00"), Decimal("10.00")) in loaded


def test_every_flight_is_clean_or_quarantined(spark, awkward, tmp_path):
    broken = {
        row.flight_id
        for row in jobs.flight_validation(spark, awkward, tmp_path).collect()
    }
    clean = read_output(spark, tmp_path, "clean_flights")
    quarantined = read_output(spark, tmp_path, "quarantined_flights")
    assert {row.flight_id for row in quarantined.collect()} == broken
    both = clean.unionByName(quarantined.drop("broken_rules"))
    assert_same_rows(both, read_tables(awkward)["flights"])


@pytest.mark.parametrize("job", [jobs.flights_upsert, jobs.booking_export_merge])
def test_a_repeated_merge_writes_and_changes_nothing(spark, awkward, tmp_path, job):
    job(spark, awkward, tmp_path)
    files = set(tmp_path.rglob("*"))
    assert_same_rows(job(spark, awkward, tmp_path), run_sql(SQL[job.__name__], awkward))
    assert set(tmp_path.rglob("*")) == files


def test_one_update_rewrites_only_the_months_that_its_flight_leaves_and_enters(
    spark, tmp_path
):
    flights = [
        flight(n, "AAA-BBB", f"{2000 + n % 100}-01-01 10:00") for n in range(100_000)
    ]
    feed = [update(1, "2024-03-20 10:00", flight(5, "AAA-BBB", "2007-01-02 10:00"))]
    target = tmp_path / "out"
    jobs.flights_upsert(
        spark, write_tables(tmp_path / "before", flights=flights), target
    )
    files = set(target.rglob("*.parquet"))
    source = write_tables(tmp_path / "after", flights=flights, flight_updates=feed)
    assert jobs.flights_upsert(spark, source, target).count() == len(flights)
    written = set(target.rglob("*.parquet")) - files
    assert sum(pq.read_metadata(file).num_rows for file in written) == 2000 + len(feed)


def test_older_updates_in_a_later_feed_neither_undo_nor_revive(spark, tmp_path):
    early = [
        update(1, "2024-03-21 10:00", FLIGHTS[0] | {"status": "Delayed"}),
        update(2, "2024-03-21 10:00", FLIGHTS[1], is_deleted=True),
    ]
    late = [update(3 + index, "2024-03-20 10:00", FLIGHTS[index]) for index in range(3)]
    sources = [
        write_tables(
            tmp_path / f"in{number}", **EDGE_CASE_TABLES | {"flight_updates": feed}
        )
        for number, feed in enumerate([early, late, early + late])
    ]
    jobs.flights_upsert(spark, sources[0], tmp_path / "out")
    result = jobs.flights_upsert(spark, sources[1], tmp_path / "out")
    assert_same_rows(result, run_sql(SQL["flights_upsert"], sources[2]))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.flights_upsert, "merged_flights"),
        (jobs.booking_export_merge, "merged_bookings"),
    ],
)
def test_a_stopped_merge_leaves_the_earlier_table(
    spark, awkward, tmp_path, monkeypatch, job, name
):
    no_feeds = EDGE_CASE_TABLES | {"flight_updates": [], "booking_export": []}
    job(spark, write_tables(tmp_path / "in", **no_feeds), tmp_path)
    original = read_tables(awkward)[name.removeprefix("merged_")]
    publish = VersionedTable._publish

    def crash_on_the_merged_table(table, commit):
        if table.path == f"{tmp_path}/{name}":
            raise OSError("power cut")
        publish(table, commit)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(VersionedTable, "_publish", crash_on_the_merged_table)
        job(spark, awkward, tmp_path)
    assert_same_rows(
        FolderStore(tmp_path).read(spark, name)[original.column_names], original
    )
    assert_same_rows(job(spark, awkward, tmp_path), run_sql(SQL[job.__name__], awkward))


def test_a_passenger_id_is_recovered_only_when_it_is_certain(spark, tmp_path):
    # All names, document numbers and contact details are made up for the test.
    tickets = [
        (
            "01",
            "B1",
            "p1",
            "ANN ASH",
            '{"phone": "+999001", "email": "ann@example.test"}',
        ),
        ("02", "B1", "p2", "BO ASH", '{"phone": "+999001"}'),
        ("03", "B2", "p3", "BO ASH", '{"email": "bo@example.test"}'),
        ("04", "B3", None, " ann  Ash", '{"email": "ANN@example.test"}'),
        (
            "05",
            "B3",
            None,
            "BO ASH",
            '{"phone": "+999001", "email": "bo@example.test"}',
        ),
        ("06", "B3", None, "CY ASH", '{"phone": "+999001"}'),
        ("07", "B3", None, "ANN ASH", None),
    ]
    source = write_tables(tmp_path / "in", tickets=tickets)
    result = jobs.tickets_with_recovered_passengers(spark, source, tmp_path)
    outcomes = [("04", "p1", "recovered"), ("05", None, "ambiguous")]
    assert_same_rows(
        result, outcomes + [(ticket, None, "unmatched") for ticket in ("06", "07")]
    )
    tickets[3] = ("04", "B3", "p1", *tickets[3][3:])
    assert_same_rows(
        read_output(spark, tmp_path, "identified_tickets").drop("outcome"), tickets
    )
