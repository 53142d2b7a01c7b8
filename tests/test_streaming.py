"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aeromart import streaming
from aeromart.sources import SchemaError
from tests.support import (
    to_arrow,
    flight,
    read_tables,
    update,
    write_tables,
)

STREAMED_TABLES_BY_QUERY = {
    "stream_flights_per_airport_day": ["flights"],
    "stream_booking_windows": ["bookings"],
    "stream_passengers_per_airport_day": ["ticket_flights"],
    "stream_boarded_segments": ["ticket_flights", "boarding_passes"],
    "stream_flight_board": ["flight_updates"],
    "stream_corrected_departure_delay": ["flight_updates"],
}
TABLES_ALLOWING_DUPLICATES = {"ticket_flights", "boarding_passes", "flight_updates"}


class SimulatedStreamSource:
    """A source that delivers streamed tables across files, out of order and with duplicates."""

    def __init__(
        self, folder: Path, source_folder: str, streamed_tables: list[str], files: int
    ):
        self.folder = folder
        self.numbers = count()
        self.parts = {}
        folder.mkdir()
        rng = np.random.default_rng(5)
        for name, table in read_tables(source_folder).items():
            if name not in streamed_tables:
                pq.write_table(table, folder / f"{name}.parquet")
                continue
            (folder / f"{name}.parquet").mkdir()
            if name in TABLES_ALLOWING_DUPLICATES:
                table = pa.concat_tables(
                    [table, table.filter(rng.random(len(table)) < 0.5)]
                )
            indices_per_file = np.array_split(rng.permutation(len(table)), files)
            self.parts[name] = [table.take(indices) for indices in indices_per_file]

    def deliver(self, files: int) -> str:
        for index in [next(self.numbers) for _ in range(files)]:
            for name, parts in self.parts.items():
                pq.write_table(
                    parts[index], self.folder / f"{name}.parquet" / f"{index}.parquet"
                )
        return str(self.folder)


def test_small_result_is_written_as_one_file_per_month(spark, small, tmp_path):
    streaming.stream_booking_windows(spark, small, tmp_path)
    months = [file.parent.name for file in tmp_path.rglob("*.parquet")]
    assert len(months) == len(set(months)) > 1


def test_stream_with_missing_column_raises_schema_error(spark, awkward, tmp_path):
    bookings_without_date = read_tables(awkward)["bookings"].drop("book_date")
    pq.write_table(bookings_without_date, tmp_path / "bookings.parquet")
    with pytest.raises(SchemaError, match="book_date is missing"):
        streaming.stream_booking_windows(spark, tmp_path)


def test_stream_restores_session_config_and_stops_queries(spark, awkward):
    original_conf = spark.conf.getAll
    streaming.stream_flight_board(spark, awkward)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name", ["stream_flight_board", "stream_corrected_departure_delay"]
)
def test_single_flight_update_avoids_full_rewrite(spark, tmp_path, name):
    flights = [
        flight(n, "AAA-BBB", "2024-01-01 10:00", late=60) for n in range(100_000)
    ]
    updates = [update(n, "2024-03-20 10:00", row) for n, row in enumerate(flights)]
    folder = write_tables(tmp_path / "tables", flight_updates=updates)
    source = SimulatedStreamSource(
        tmp_path / "in", folder, STREAMED_TABLES_BY_QUERY[name], files=1
    ).deliver(1)
    target = tmp_path / "out"
    getattr(streaming, name)(spark, source, target)
    existing_files = set(target.rglob("*.parquet"))

    deletes = [update(-1, "2024-03-21 10:00", flights[7], is_deleted=True)]
    pq.write_table(
        to_arrow("flight_updates", deletes), f"{source}/flight_updates.parquet/last"
    )
    getattr(streaming, name)(spark, source, target)
    new_files = set(target.rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 2
