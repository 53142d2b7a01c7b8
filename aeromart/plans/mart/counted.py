"""Pre-aggregated segment counts for jobs that compute mart rows more than once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.skew import salted_join
from aeromart.plans.facts import sales_per_flight, segment_skew_probe
from aeromart.plans.mart.measures import booked_segments, dated_segments
from aeromart.sources import Tables, scratch_tables


class AggregatedTables(Tables):
    """Tables with aggregates that the mart reads instead of segments, tickets and bookings.

    `sales` is the output of `sales_per_flight`, and `purchases` has the `booked_segments` columns.
    Replacing a table returns a plain `Tables`, so stale aggregates are never reused.
    """

    def __init__(self, tables: Tables, sales: DataFrame, purchases: DataFrame):
        super().__init__(tables.spark, tables._store, tables._lenient, **tables._frames)
        self.sales, self.purchases = sales, purchases


class UpdatableAggregatedTables(AggregatedTables):
    """Aggregated tables whose counts remain valid after `flight_updates` are applied.

    In `purchase_counts`, flights in the update feed are keyed by `flight_id` instead of airport,
    and their airport is looked up in the current flights. A replacement `flights` table must
    differ only in flights that appear in the feed.
    """

    def __init__(self, tables: Tables, sales: DataFrame, purchase_counts: DataFrame):
        unchanged = purchase_counts.filter(F.isnull("flight_id")).drop("flight_id")
        updated = purchase_counts.filter(F.isnotnull("flight_id")).drop(
            "departure_airport"
        )
        super().__init__(
            tables, sales, unchanged.unionByName(booked_segments(tables, updated))
        )
        self._bought = purchase_counts

    def with_tables(self, **overrides: DataFrame) -> Tables:
        new_tables = super().with_tables(**overrides)
        if overrides.keys() != {"flights"}:
            return new_tables
        return UpdatableAggregatedTables(new_tables, self.sales, self._bought)


@contextmanager
def counted_segments(tables: Tables) -> Iterator[AggregatedTables]:
    """Yield `tables` with segment counts materialized for reuse by mart loads in the `with` block.

    This costs about as much as building the full mart, so skip it for a single load of a few days.
    """
    with _materialize_counts(tables, booked_segments(tables)) as (sales, purchases):
        yield AggregatedTables(tables, sales, purchases)


@contextmanager
def counted_for_corrections(tables: Tables) -> Iterator[UpdatableAggregatedTables]:
    """Like `counted_segments`, but valid both before and after `flight_updates` are applied."""
    updated_ids = tables.flight_updates.select("flight_id").distinct()
    origins = tables.flights.select("flight_id", "departure_airport")
    group_key_lookup = origins.join(updated_ids, "flight_id", "left_anti").unionByName(
        updated_ids.withColumn("updated_flight", F.col("flight_id")),
        allowMissingColumns=True,
    )
    # The feed can insert flights, so `flights` alone is not an upper bound on the lookup's size.
    flight_versions = tables.flights.unionByName(
        tables.flight_updates, allowMissingColumns=True
    )
    segments = dated_segments(tables)
    probe = segment_skew_probe(tables)
    purchases = (
        salted_join(
            segments,
            group_key_lookup,
            ["flight_id"],
            probe=probe,
            made_from=flight_versions,
        )
        .drop("flight_id")
        .withColumnRenamed("updated_flight", "flight_id")
    )
    with _materialize_counts(tables, purchases, "flight_id") as (
        sales,
        purchase_counts,
    ):
        yield UpdatableAggregatedTables(tables, sales, purchase_counts)


@contextmanager
def _materialize_counts(
    tables: Tables, booked: DataFrame, *by: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    sales = sales_per_flight(tables.ticket_flights.drop("amount"))
    segment_count = F.sum("copies").alias("copies")
    purchase_counts = booked.groupBy("date", "departure_airport", *by).agg(
        segment_count
    )
    with scratch_tables("segment-counts") as materialize:
        yield materialize(sales), materialize(purchase_counts)
