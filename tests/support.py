"""Helpers for building test tables and comparing results."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from aeromart.catalog import sql_statements
from aeromart.operators.iteration import TASK_ROWS_SETTING
from aeromart.operators.sizes import BROADCAST_SETTING, HASH_JOIN_SETTING
from aeromart.operators.skew import HOT_GROUP_SETTING
from aeromart.sources import SCHEMAS

SQL = sql_statements()

# Low thresholds that force test tables through the large-data code paths and disable broadcasts.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "-1",
    HASH_JOIN_SETTING: "-1",
    HOT_GROUP_SETTING: "20",
    TASK_ROWS_SETTING: "10",
}


def parse_time(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def flight(
    flight_id: int,
    route: str,
    departure_time: str | None,
    minutes: float = 60,
    late: float | None = None,
    status: str = "Arrived",
    aircraft: str = "S04",
    **overrides,
) -> dict:
    """Build a flights row for a route like `AAA-BBB`, departing and arriving `late` seconds late."""
    origin, destination = route.split("-")
    departure = parse_time(departure_time)
    arrival = departure and departure + timedelta(minutes=minutes)
    has_actual_times = departure and late is not None
    return {
        "flight_id": flight_id,
        "flight_no": f"T{flight_id:04d}",
        "scheduled_departure": departure,
        "scheduled_arrival": arrival,
        "departure_airport": origin,
        "arrival_airport": destination,
        "status": status,
        "aircraft_code": aircraft,
        "actual_departure": (
            departure + timedelta(seconds=late) if has_actual_times else None
        ),
        "actual_arrival": (
            arrival + timedelta(seconds=late) if has_actual_times else None
        ),
    } | overrides


def update(
    update_id: int, changed_at: str, row: dict, is_deleted: bool = False
) -> dict:
    return {
        "update_id": update_id,
        "changed_at": parse_time(changed_at),
        "is_deleted": is_deleted,
    } | row


def segment(
    ticket_no: str, flight_id: int, fare: str = "Economy", amount: str | None = "100.00"
):
    return ticket_no, flight_id, fare, amount and Decimal(amount)


def to_arrow(table_name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[tuple | dict] | pa.Table) -> str:
    """Write all ten tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        rows = rows if isinstance(rows, pa.Table) else to_arrow(name, rows)
        pq.write_table(rows, folder / f"{name}.parquet")
    return str(folder)


def read_tables(folder: str) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{folder}/{name}.parquet") for name in SCHEMAS}


def run_sql(statement: str, folder: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query on the tables in a folder, replacing any given in `overrides`."""
    with duckdb.connect() as connection:
        for name, table in (read_tables(folder) | overrides).items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle in the physical plan."""
    shuffles = re.findall(r"hashpartitioning\((.*)", get_physical_plan(df))
    return [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order (float tolerance 1e-9), and schemas too if both have one."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        actual_items, expected_items = (
            [(f.name, f.type) for f in table.schema] for table in (actual, expected)
        )
        assert (
            actual_items == expected_items
        ), f"columns {actual_items}, expected {expected_items}"
    actual_items, expected_items = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_items, expected_items):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row}, expected {expected_row}"
    assert len(actual_items) == len(
        expected_items
    ), f"{len(actual_items)} rows, expected {len(expected_items)}"


def _sort_key(row: tuple) -> list:
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(value is None, value) for value in rounded]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
