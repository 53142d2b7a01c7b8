"""Lazily load a query's input tables and validate them against their declared schemas."""

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aeromart.session import run_concurrently
from aeromart.sources.schemas import SchemaError, conform_to_schema
from aeromart.sources.stores import FolderStore, Store

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def _table(name: str) -> property:
    return property(lambda tables: tables[name])


class Tables:
    """Input tables backed by a store, by named DataFrames, or by both.

    `lenient` allows looser source types, such as prices stored as floats; see `conform_to_schema`.
    """

    aircrafts_data = _table("aircrafts_data")
    airports_data = _table("airports_data")
    boarding_passes = _table("boarding_passes")
    booking_export = _table("booking_export")
    bookings = _table("bookings")
    flight_updates = _table("flight_updates")
    flights = _table("flights")
    seats = _table("seats")
    ticket_flights = _table("ticket_flights")
    tickets = _table("tickets")

    def __init__(
        self,
        spark: SparkSession,
        store: Store | None = None,
        lenient: bool = False,
        **dataframes: DataFrame,
    ):
        self.spark = spark
        self._store = store
        self._lenient = lenient
        self._frames = {
            name: conform_to_schema(df, name, lenient)
            for name, df in dataframes.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = conform_to_schema(
                self._read(name), name, self._lenient
            )
        return self._frames[name]

    def check(self, names: Iterable[str]) -> "Tables":
        """Validate these tables eagerly so a schema mismatch fails the job before any writes."""
        run_concurrently(
            self.spark, self.__getitem__, sorted(set(names) - self._frames.keys())
        )
        return self

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table as a stream, conformed to its declared schema."""
        stream_df = self._store_of(name).read_stream(self.spark, name, **options)
        return conform_to_schema(stream_df, name, self._lenient)

    def with_tables(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            self.spark, self._store, self._lenient, **(self._frames | overrides)
        )

    def _read(self, name: str) -> DataFrame:
        try:
            return self._store_of(name).read(self.spark, name)
        except AnalysisException as error:
            if error.getCondition() not in _NOT_FOUND_ERRORS:
                raise
            location = ", ".join(error.getMessageParameters().values())
            raise SchemaError(f"table {name}: not found at {location}") from error

    def _store_of(self, name: str) -> Store:
        if self._store is None:
            raise SchemaError(f"table {name}: there is no store to read it from")
        return self._store


Source = Tables | Store | str | os.PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return `Tables` for a folder of Parquet tables, a store, or an existing `Tables` instance."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source if isinstance(source, Store) else FolderStore(source))
