"""Per-cabin overbooking limits based on historical no-show rates."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import zero_if_null
from aeromart.plans.dimensions import explode_cabins, with_seat_counts
from aeromart.plans.facts import ROUTE_KEY, distinct_segments, is_upcoming, with_sales
from aeromart.plans.operations import no_shows_per_route
from aeromart.sources import Source, materialize, open_tables

# Pseudo-count, in passengers, for smoothing no-show rates. Route rates are shrunk towards the
# cabin's rate, and cabin rates towards zero.
_PRIOR_WEIGHT = 200


def overbooking_limits(
    spark: SparkSession,
    source: Source,
    risk: float = 0.05,
    placeholder_flight_ids: Sequence[int] = (),
) -> DataFrame:
    """Compute the ticket sales limit for each cabin of each upcoming flight.

    `sales_limit` keeps the probability that more passengers show up than there are seats within
    `risk`. It assumes they show up independently, at the `show_rate` observed on arrived flights
    for that route and cabin. `still_for_sale` is negative if sales already exceed the limit.

    `placeholder_flight_ids` lists the flights that hold open-dated segments, which are excluded.
    The tables do not flag them, so any flight not listed is treated as a real departure.
    """
    if not 0 < risk < 0.5:
        raise ValueError(f"risk must lie between 0 and 0.5, not {risk}")
    tables = open_tables(spark, source)
    route_no_shows = materialize(no_shows_per_route(spark, tables), "no-shows")
    cabin_no_show_rates = route_no_shows.groupBy("fare_conditions").agg(
        (F.sum("no_shows") / (F.sum("ticketed") + _PRIOR_WEIGHT)).alias("fare_rate")
    )
    smoothed_no_shows = zero_if_null("no_shows") + _PRIOR_WEIGHT * zero_if_null(
        "fare_rate"
    )
    flights = tables.flights.filter(
        is_upcoming() & ~F.col("flight_id").isin(*placeholder_flight_ids)
    )
    flights = with_sales(flights, distinct_segments(tables, "fare_conditions"))
    return (
        with_seat_counts(flights, tables)
        .select("flight_id", *ROUTE_KEY, explode_cabins())
        .filter(F.col("seats") > 0)
        .join(route_no_shows, [*ROUTE_KEY, "fare_conditions"], "left")
        .join(materialize(cabin_no_show_rates, "no-shows"), "fare_conditions", "left")
        .select(
            "flight_id",
            "fare_conditions",
            "seats",
            zero_if_null("sold").alias("sold"),
            (1 - smoothed_no_shows / (zero_if_null("ticketed") + _PRIOR_WEIGHT)).alias(
                "show_rate"
            ),
        )
        .withColumn(
            "sales_limit", sales_limit(F.col("seats"), F.col("show_rate"), risk)
        )
        .withColumn("still_for_sale", F.col("sales_limit") - F.col("sold"))
    )


def sales_limit(seats: Column, show_rate: Column, risk: float) -> Column:
    """Return the largest ticket count n for which `n * show_rate + margin * sqrt(n)` fits `seats`.

    Uses the normal approximation to the binomial distribution, which is conservative as long as
    most passengers show up.
    """
    margin = NormalDist().inv_cdf(1 - risk) * F.sqrt(show_rate * (1 - show_rate))
    sqrt_limit = (F.sqrt(margin**2 + 4 * show_rate * (seats + 0.5)) - margin) / (
        2 * show_rate
    )
    return F.greatest(seats, F.floor(sqrt_limit**2))
