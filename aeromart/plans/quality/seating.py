"""Validation of seat assignments on boarding passes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators.sizes import broadcast_lookup_if_small
from aeromart.operators.skew import Probe, repartition_unless_skewed, salted_join
from aeromart.plans.dimensions import with_seat_counts
from aeromart.plans.facts import SEGMENT_KEY, segments_and_passes
from aeromart.sources import Source, materialize, open_tables

_SEAT_KEY = ["flight_id", "seat_no"]


def boarding_pass_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per boarding pass and seat problem, skipping passes without a seat.

    The `problem` column is one of:

    - `seat_shared`: another pass on the same flight has the same seat.
    - `seat_not_on_aircraft`: the seat is missing from the aircraft's seat map.
    - `other_cabin`: the seat's cabin differs from the ticketed cabin.
    """
    tables = open_tables(spark, source)
    aircraft = tables.flights.select("flight_id", "aircraft_code")
    seat_map = broadcast_lookup_if_small(
        tables.seats.withColumnRenamed("fare_conditions", "cabin"), tables.seats
    )
    problems = F.array(
        F.when(F.col("is_shared"), "seat_shared"),
        F.when(F.isnotnull("seats") & F.isnull("cabin"), "seat_not_on_aircraft"),
        F.when(F.col("cabin") != F.col("fare_conditions"), "other_cabin"),
    )
    passes = segments_and_passes(tables, "seat_no").dropna(subset="seat_no")
    seat_probe = Probe.of(
        tables.boarding_passes.filter(F.isnotnull("seat_no")), _SEAT_KEY, ["flight_id"]
    )
    passes = salted_join(
        passes, _find_double_booked_seats(seat_probe), _SEAT_KEY, "left", seat_probe
    )
    passes = salted_join(passes, aircraft, ["flight_id"], "left", seat_probe)
    return (
        with_seat_counts(passes, tables)
        .join(seat_map, ["aircraft_code", "seat_no"], "left")
        .select(*SEGMENT_KEY, F.explode(problems).alias("problem"), "seat_no")
        .dropna(subset="problem")
    )


def _find_double_booked_seats(seat_probe: Probe) -> DataFrame:
    """Return seats assigned to more than one ticket on the same flight.

    Comparing the minimum and maximum ticket numbers avoids a self-join. The result is materialized
    so that Spark knows how small it is and can join it without shuffling the boarding passes.
    """
    double_booked_seats = (
        repartition_unless_skewed(seat_probe.rows, _SEAT_KEY, seat_probe)
        .groupBy(_SEAT_KEY)
        .agg((F.min("ticket_no") != F.max("ticket_no")).alias("is_shared"))
        .filter("is_shared")
    )
    return materialize(double_booked_seats, "shared-seats")
