"""Referential integrity checks for rows that joins would silently drop or group under null."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import zero_if_null
from aeromart.operators.statistics import summary_rows
from aeromart.plans.dimensions import with_airport, with_listed_seat_counts
from aeromart.plans.facts import SEGMENT_KEY
from aeromart.sources import Source, Tables, open_tables
from aeromart.sources.schemas import DATABASE_TABLES


@dataclass(frozen=True)
class Relation:
    """A foreign key relationship and the rule names reported for unmatched rows on each side."""

    key: Sequence[str]
    child: str
    parent: str
    orphan_rule: str
    childless_rule: str | None = None


RELATIONS = (
    Relation(
        ["book_ref"],
        "tickets",
        "bookings",
        "ticket_without_booking",
        "booking_without_ticket",
    ),
    Relation(
        ["ticket_no"],
        "ticket_flights",
        "tickets",
        "segment_without_ticket",
        "ticket_without_segment",
    ),
    Relation(["flight_id"], "ticket_flights", "flights", "segment_without_flight"),
    Relation(SEGMENT_KEY, "boarding_passes", "ticket_flights", "pass_without_segment"),
    Relation(["aircraft_code"], "seats", "aircrafts_data", "seat_without_aircraft"),
)


def broken_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return checked and failed row counts for each of the eleven referential integrity rules."""
    tables = open_tables(spark, source).check(DATABASE_TABLES)
    audits = [_audit_relation(tables, relation) for relation in RELATIONS]
    return reduce(DataFrame.unionByName, audits, _audit_flights(tables))


def _audit_relation(tables: Tables, relation: Relation) -> DataFrame:
    """Check both sides of a relation with one per-key count over a union, avoiding join skew."""
    children = tables[relation.child].select(
        *relation.key, F.lit(True).alias("is_child")
    )
    parents = tables[relation.parent].select(
        *relation.key, F.lit(False).alias("is_child")
    )
    key_counts = (
        children.unionByName(parents)
        .groupBy(*relation.key)
        .agg(
            F.count_if("is_child").alias("children"),
            F.count_if(~F.col("is_child")).alias("parents"),
        )
    )
    checks = [
        _audit_result_columns(
            relation.orphan_rule, F.col("parents") == 0, F.col("children")
        )
    ]
    if relation.childless_rule:
        checks.append(
            _audit_result_columns(
                relation.childless_rule, F.col("children") == 0, F.col("parents")
            )
        )
    return summary_rows(key_counts, checks)


def _audit_flights(tables: Tables) -> DataFrame:
    """Check the origin, destination, aircraft and seat lookups in a single pass over flights."""
    flights = with_listed_seat_counts(tables.flights, tables)
    flights = with_airport(flights, tables, "departure_airport", has_origin=F.lit(True))
    flights = with_airport(
        flights, tables, "arrival_airport", has_destination=F.lit(True)
    )
    lookups = {
        "unknown_departure_airport": "has_origin",
        "unknown_arrival_airport": "has_destination",
        "unknown_aircraft": "is_listed",
        "flight_without_seats": "seats",
    }
    return summary_rows(
        flights,
        [
            _audit_result_columns(rule, F.isnull(column), F.lit(1))
            for rule, column in lookups.items()
        ],
    )


def _audit_result_columns(
    rule: str, is_violation: Column, row_count: Column
) -> list[Column]:
    return [
        F.lit(rule).alias("rule"),
        zero_if_null(F.sum(row_count)).alias("checked_rows"),
        zero_if_null(F.sum(F.when(is_violation, row_count))).alias("failed_rows"),
    ]
