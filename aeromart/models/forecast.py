"""Forecast daily passengers per airport from the flight schedule and historical load factors."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import zero_if_null
from aeromart.models.estimators import apply_correction_factors
from aeromart.models.features import departs_before
from aeromart.plans.dimensions import with_seat_counts
from aeromart.plans.facts import ROUTE_KEY, distinct_segments, flight_day, with_sales
from aeromart.sources import Source, materialize, open_tables

FORECAST_FROM = date(2024, 3, 1)

# (grouping keys, prior weight) for each correction, applied in order. The prior weight is the
# number of flights at which a group gets half of its observed correction.
_CORRECTIONS = (
    (["aircraft_code"], 2),
    (["weekday"], 10),
    (["departure_airport"], 20),
    (ROUTE_KEY, 10),
)


def airport_passenger_forecast(
    spark: SparkSession,
    source: Source,
    start_date: date = FORECAST_FROM,
    horizon_days: int = 14,
) -> DataFrame:
    """Return daily forecast and actual passengers over `horizon_days` for airports with history.

    Each scheduled flight is estimated from the historical load factor, corrected for aircraft
    type, weekday, airport and route. An airport's forecast is the sum over its flights.
    """
    tables = open_tables(spark, source)
    end_date = start_date + timedelta(horizon_days - 1)
    flights = tables.flights.filter(departs_before(end_date + timedelta(1)))
    flights = with_sales(flights, distinct_segments(tables))
    services = flights.groupBy(flight_day(), *ROUTE_KEY, "aircraft_code").agg(
        F.count("*").alias("flights"),
        zero_if_null(F.sum("passengers")).alias("passengers"),
    )
    services = materialize(with_seat_counts(services, tables), "services")
    services = services.withColumn("weekday", F.dayofweek("date"))
    is_historical = F.col("date") < F.lit(start_date)

    known_capacity_passengers = F.sum(F.when(F.isnotnull("seats"), F.col("passengers")))
    per_seat = F.try_divide(
        known_capacity_passengers, F.sum(F.col("flights") * F.col("seats"))
    )
    per_flight = F.try_divide(F.sum("passengers"), F.sum("flights"))
    load_factor, avg_passengers = (
        services.filter(is_historical).agg(per_seat, per_flight).fillna(0).first()
    )
    baseline = F.col("flights") * F.coalesce(
        F.col("seats") * load_factor, F.lit(avg_passengers)
    )
    services = services.withColumn("expected", baseline)
    for group_keys, prior_weight in _CORRECTIONS:
        factors = _group_factors(
            services.filter(is_historical), group_keys, prior_weight
        )
        services = apply_correction_factors(services, factors, "expected")

    forecast_dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "date"
    )
    airports = services.filter(is_historical).select("departure_airport").distinct()
    totals = (
        services.filter(~is_historical)
        .groupBy("departure_airport", "date")
        .agg(
            F.sum("passengers").alias("actual_passengers"),
            F.sum("expected").alias("forecast_passengers"),
        )
    )
    airport_days = airports.select("departure_airport", forecast_dates)
    return airport_days.join(totals, ["departure_airport", "date"], "left").fillna(0)


def _group_factors(
    history: DataFrame, group_keys: list[str], prior_weight: int
) -> DataFrame:
    """Compute each group's `factor`, the ratio of actual to expected passengers, shrunk towards 1.

    Each group is smoothed with `prior_weight` pseudo-flights that match the estimate, so groups
    with little history get only a small correction.
    """
    pseudo_count = prior_weight * F.sum("expected") / F.sum("flights")
    factor = F.try_divide(
        F.sum("passengers") + pseudo_count, F.sum("expected") + pseudo_count
    )
    return materialize(
        history.groupBy(group_keys).agg(factor.alias("factor")), "factors"
    )
