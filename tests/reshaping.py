"""Helpers that scale up and skew test tables while preserving their key constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.sources import SCHEMAS, Tables

DIMENSIONS = ("aircrafts_data", "airports_data", "seats")
TEXT_IDS = ("ticket_no", "book_ref", "passenger_id")
NUMERIC_IDS = ("flight_id", "update_id", "line_id")


def scale_tables(tables: Tables, scale_factor: int) -> Tables:
    """Replicate the fact tables `scale_factor` times with new IDs, leaving dimensions unchanged."""

    def replicate(df: DataFrame) -> DataFrame:
        copy_index = F.col("copy")
        overrides = {name: F.concat(name, F.lit("/"), copy_index) for name in TEXT_IDS}
        overrides |= {name: F.col(name) + copy_index * 10**6 for name in NUMERIC_IDS}
        overrides |= {
            f"{kind}_{event}": F.col(f"{kind}_{event}")
            + F.make_dt_interval(mins=copy_index)
            for kind in ("scheduled", "actual")
            for event in ("departure", "arrival")
        }
        replicated_df = df.repartition(8).withColumn(
            "copy", F.explode(F.lit(list(range(scale_factor))))
        )
        return replicated_df.select(
            *[overrides.get(name, F.col(name)).alias(name) for name in df.columns]
        )

    fact_tables = {
        name: replicate(tables[name]) for name in SCHEMAS if name not in DIMENSIONS
    }
    return tables.with_tables(**fact_tables)


def with_hot_keys(tables: Tables, status: str) -> Tables:
    """Skew about a third of the rows onto a single flight, booking, passenger and route.

    The hot flight has the given status. One ticket also gets a segment for every flight.
    """
    candidates_df = tables.flights.filter(F.col("status") == status).dropna(
        subset="scheduled_departure"
    )
    hot_flight = candidates_df.orderBy("scheduled_departure", "flight_id").first()
    hot_ticket = (
        tables.tickets.dropna(subset="passenger_id").orderBy("ticket_no").first()
    )

    def skew_to_hot_flight(df: DataFrame) -> DataFrame:
        skewed_df = _overwrite_third_of_rows(
            df, F.xxhash64("ticket_no", "flight_id"), flight_id=hot_flight.flight_id
        )
        return skewed_df.dropDuplicates(["ticket_no", "flight_id"])

    hot_ticket_segments_df = tables.flights.select(
        F.lit(hot_ticket.ticket_no),
        "flight_id",
        F.lit("Economy"),
        F.lit(1).cast("decimal(10,2)"),
    )
    tickets_df = _overwrite_third_of_rows(
        tables.tickets, F.xxhash64("ticket_no"), book_ref=hot_ticket.book_ref
    )
    hot_line = "HOT000,2024-03-20 14:03:00+03,1.00"
    return tables.with_tables(
        flights=_overwrite_third_of_rows(
            tables.flights,
            F.xxhash64("flight_id"),
            departure_airport=hot_flight.departure_airport,
            arrival_airport=hot_flight.arrival_airport,
        ),
        ticket_flights=skew_to_hot_flight(
            tables.ticket_flights.union(hot_ticket_segments_df)
        ),
        boarding_passes=skew_to_hot_flight(tables.boarding_passes),
        tickets=_overwrite_third_of_rows(
            tickets_df, F.hash("ticket_no"), passenger_id=hot_ticket.passenger_id
        ),
        flight_updates=_overwrite_third_of_rows(
            tables.flight_updates, F.hash("update_id"), flight_id=hot_flight.flight_id
        ),
        booking_export=_overwrite_third_of_rows(
            tables.booking_export, F.hash("line_id"), raw_line=hot_line
        ),
    )


def with_hot_ticket(tables: Tables) -> Tables:
    """Skew about a third of segments and boarding passes onto one ticket, with distinct flight IDs."""
    (hot_ticket_no,) = (
        tables.tickets.dropna(subset="passenger_id").agg(F.min("ticket_no")).first()
    )

    def skew_to_hot_ticket(df: DataFrame) -> DataFrame:
        key_cols = "ticket_no", "flight_id"
        return _overwrite_third_of_rows(
            df,
            F.hash(*key_cols),
            ticket_no=hot_ticket_no,
            flight_id=F.xxhash64(*key_cols),
        )

    table_names = ("ticket_flights", "boarding_passes")
    return tables.with_tables(
        **{name: skew_to_hot_ticket(tables[name]) for name in table_names}
    )


def with_hot_duplicates(tables: Tables) -> Tables:
    """Duplicate one row until it makes up about a third of each table that allows duplicates."""

    def append_duplicates(df: DataFrame) -> DataFrame:
        first_row_json = df.orderBy(df.columns).toJSON().first()
        duplicate_row = F.from_json(F.lit(first_row_json), df.schema).alias("row")
        half_df = df.filter(F.pmod(F.xxhash64(*df.columns), 2) == 0)
        return df.union(half_df.select(duplicate_row).select("row.*"))

    table_names = ("ticket_flights", "boarding_passes", "flight_updates")
    return tables.with_tables(
        **{name: append_duplicates(tables[name]) for name in table_names}
    )


def store(tables: Tables, output_dir: str, files: int) -> str:
    """Write the tables as Parquet, splitting each fact table into `files` randomly ordered files."""
    for name in SCHEMAS:
        df = tables[name]
        if name not in DIMENSIONS:
            df = df.repartition(files).sortWithinPartitions(F.rand(1))
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return output_dir


def _overwrite_third_of_rows(df: DataFrame, hash_col: Column, **values) -> DataFrame:
    is_selected = F.pmod(hash_col, 3) == 0
    return df.withColumns(
        {
            name: F.when(is_selected, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
