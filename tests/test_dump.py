"""Test that tables round-trip through a PostgreSQL dump unchanged."""

from datetime import datetime, timedelta

import pytest

from aeromart import FolderStore, jobs, read_dump
from aeromart.cli import main
from aeromart.session import using_settings
from aeromart.sources import SchemaError
from tests.support import (
    SQL,
    to_arrow,
    assert_same_rows,
    parse_time,
    read_tables,
    to_tuples,
    run_sql,
)

ESCAPES = str.maketrans(
    {"\\": r"\\", "\n": r"\n", "\r": r"\r", "\t": r"\t", "\v": r"\v"}
)
BOOKINGS_COPY_HEADER = "COPY bookings (book_ref, book_date, total_amount) FROM stdin;"


def as_field(value) -> str:
    if value is None:
        return r"\N"
    if isinstance(value, bool):
        return "t" if value else "f"
    if isinstance(value, datetime):
        return f"{value + timedelta(hours=3)}+03"
    return str(value).translate(ESCAPES)


def dump_lines(tables: dict, schema: str = "bookings") -> list[str]:
    lines = ["SET client_encoding = 'UTF8';", ""]
    for name, table in tables.items():
        columns = ", ".join(table.column_names).replace("range_km", '"range"')
        lines += [
            f"-- Data for {name}",
            f"COPY {schema}.{name} ({columns}) FROM stdin;",
        ]
        lines += ["\t".join(map(as_field, row)) for row in to_tuples(table)] + [
            r"\.",
            "",
        ]
    return lines


def write_dump(folder, lines: list[str]):
    (folder / "dump.sql").write_text("\n".join(lines), encoding="utf-8")
    return folder / "dump.sql"


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_all_tables_round_trip_with_multiple_input_splits(
    spark, request, tmp_path, tables
):
    original = read_tables(request.getfixturevalue(tables))
    dump = write_dump(tmp_path, dump_lines(original))
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(dump.stat().st_size // 13)
    }
    with using_settings(spark, split_settings):
        restored = read_dump(spark, dump)
    for name, expected in original.items():
        assert_same_rows(restored[name], expected)


def test_text_resembling_copy_syntax_is_preserved(spark, tmp_path):
    texts = [
        r"\N",
        r"\.",
        r"\\n",
        "a\tb\nc\r\v",
        "ends in \\",
        "",
        None,
        BOOKINGS_COPY_HEADER,
    ]
    booking_export = to_arrow("booking_export", enumerate(texts))
    dump = write_dump(tmp_path, dump_lines({"booking_export": booking_export}))
    assert_same_rows(read_dump(spark, dump).booking_export, booking_export)


def test_timestamps_default_to_utc_and_respect_offsets(spark, tmp_path):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-10 08:00:00+05:30",
        "2024-03-09 23:30:00-03",
    ]
    dump = write_dump(
        tmp_path, [BOOKINGS_COPY_HEADER, *[f"B\t{ts}\t1" for ts in timestamps], r"\."]
    )
    actual = read_dump(spark, dump).bookings.select("book_date")
    assert to_tuples(actual) == [(parse_time("2024-03-10 02:30"),)] * 3


def test_ambiguous_table_requires_schema_qualified_name(spark, awkward, tmp_path):
    seats = read_tables(awkward)["seats"]
    lines = dump_lines({"seats": seats}) + dump_lines(
        {"seats": seats.slice(0, 1)}, "archive"
    )
    dump = write_dump(tmp_path, lines)
    with pytest.raises(SchemaError, match="several"):
        read_dump(spark, dump)
    assert_same_rows(read_dump(spark, dump, {"seats": "bookings.seats"}).seats, seats)


def test_rejects_malformed_dump(spark, tmp_path):
    # Both dumps are synthetic and intentionally malformed.
    with pytest.raises(SchemaError, match="cut off"):
        read_dump(
            spark,
            write_dump(tmp_path, [BOOKINGS_COPY_HEADER, "B\t2024-01-01 00:00:00\t1"]),
        )
    tables = read_dump(
        spark,
        write_dump(tmp_path, [BOOKINGS_COPY_HEADER, "B\t2024-01-01 00:00:00", r"\."]),
    )
    with pytest.raises(Exception, match="does not have 3 fields"):
        tables.bookings.collect()
    with pytest.raises(SchemaError, match="table flights"):
        tables.check(["flights"])


def test_mart_runs_directly_on_dump(spark, awkward, tmp_path):
    tables = read_dump(spark, write_dump(tmp_path, dump_lines(read_tables(awkward))))
    expected = run_sql(SQL["daily_airport_mart"], awkward)
    assert_same_rows(jobs.daily_airport_mart(spark, tables), expected)


def test_warehouse_loads_directly_from_dump(spark, awkward, tmp_path):
    original = read_tables(awkward)
    dump = write_dump(tmp_path, dump_lines(original))
    target = tmp_path / "warehouse"
    assert (
        main(["warehouse_load", "--source", f"dump:{dump}", "--target", str(target)])
        == 0
    )
    assert_same_rows(FolderStore(target).read(spark, "flights"), original["flights"])
