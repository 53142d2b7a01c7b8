"""Predict expected segment prices to help identify mispriced sales."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import minutes_between
from aeromart.models.estimators import TRAINING_CUTOFF, apply_correction_factors
from aeromart.models.features import booking_lead_days, fare_class, departs_before
from aeromart.plans.dimensions import FARES
from aeromart.plans.facts import (
    ROUTE_KEY,
    SEGMENT_KEY,
    booked_tickets,
    distinct_segments_with_ticket,
    has_arrived,
    has_scheduled_departure,
    with_flight,
)
from aeromart.sources import Source, Tables, materialize, open_tables

# Linear spline knots, in days before departure. The price curve is flat beyond the last knot.
_SPLINE_KNOTS = (3, 7, 14, 21, 30, 45)

# Shrinkage strength: a route's mean residual gets 50% weight at this many sold segments.
_ROUTE_PRIOR_WEIGHT = 20


def segment_price_model(
    spark: SparkSession, source: Source, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and expected price of each paid segment on an arrived flight.

    Trains on flights scheduled before `learn_before` and scores the rest. Log price is regressed
    on route duration, fare class and booking lead time, then adjusted by a correction factor for
    each route with training data. Both steps use the mean log price per feature combination,
    which keeps the training set small.
    """
    tables = open_tables(spark, source)
    flights = tables.flights.filter(has_arrived() & has_scheduled_departure())
    flights = flights.select("flight_id", *ROUTE_KEY, "scheduled_departure")
    tickets = booked_tickets(tables, "ticket_no")
    sales = distinct_segments_with_ticket(
        tables, tickets, "fare_conditions", "amount", how="left"
    )
    segments = materialize(
        with_flight(sales.filter(F.col("amount") > 0), flights, tables).select(
            *SEGMENT_KEY,
            *ROUTE_KEY,
            "amount",
            fare_class().alias("fare"),
            booking_lead_days(_SPLINE_KNOTS[-1]).alias("days_ahead"),
            departs_before(learn_before).alias("is_past"),
        ),
        "price-features",
    )
    durations = _route_durations(tables)
    train_df = materialize(
        segments.filter("is_past")
        .groupBy(*ROUTE_KEY, "fare", "days_ahead")
        .agg(F.avg(F.log("amount")).alias("log_price"), F.count("*").alias("segments"))
        .join(durations, ROUTE_KEY, "left"),
        "training-cells",
    )
    predicted_log_price = _fit_log_price(train_df)
    residual_sum = F.sum((F.col("log_price") - predicted_log_price) * F.col("segments"))
    route_factor = F.exp(residual_sum / (F.sum("segments") + _ROUTE_PRIOR_WEIGHT))
    route_factors = train_df.groupBy(ROUTE_KEY).agg(route_factor.alias("factor"))

    scoring_df = segments.filter("not is_past").join(durations, ROUTE_KEY, "left")
    scoring_df = scoring_df.withColumn("expected_amount", F.exp(predicted_log_price))
    return apply_correction_factors(
        scoring_df, route_factors, "expected_amount"
    ).select(*SEGMENT_KEY, "amount", "expected_amount")


def _route_durations(tables: Tables) -> DataFrame:
    """Return each route's approximate median duration, which is robust to bad schedule data."""
    minutes = minutes_between("scheduled_departure", "scheduled_arrival")
    median = F.percentile_approx(minutes, 0.5, 100).alias("route_minutes")
    return materialize(
        tables.flights.filter(minutes > 0).groupBy(ROUTE_KEY).agg(median),
        "route-lengths",
    )


def _fit_log_price(train_df: DataFrame) -> Column:
    """Fit the log-price regression and return it as a column expression, or 0 for empty input."""
    if train_df.isEmpty():
        return F.lit(0.0)
    log_hours = F.log(F.col("route_minutes") / 60)
    terms = [
        log_hours,
        log_hours**2,
        F.isnull("route_minutes"),
        F.isnull("days_ahead"),
        *[F.greatest(knot - F.col("days_ahead"), F.lit(0)) for knot in _SPLINE_KNOTS],
        *[F.col("fare") == fare.lower() for fare in FARES],
    ]
    terms = [F.coalesce(term.cast("double"), F.lit(0.0)) for term in terms]
    model = LinearRegression(
        labelCol="log_price", weightCol="segments", solver="normal", regParam=1e-4
    ).fit(train_df.withColumn("features", array_to_vector(F.array(*terms))))
    weighted = [
        term * float(weight)
        for term, weight in zip(terms, model.coefficients.toArray())
    ]
    return sum(weighted, F.lit(model.intercept))
