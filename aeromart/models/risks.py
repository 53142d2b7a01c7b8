"""Predict late departure and passenger no-show probabilities.

Both models train on flights scheduled before a cutoff date and score those on or after it, using
only features available before departure. The actual outcome is included for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.models.estimators import TRAINING_CUTOFF, with_probability
from aeromart.models.features import booking_lead_days, fare_class, departs_before
from aeromart.operators.skew import salted_join
from aeromart.plans.facts import (
    SEGMENT_KEY,
    dated_tickets_per_booking,
    flights_with_check_in,
    has_scheduled_departure,
    is_late_departure,
    segments_with_no_show,
    with_flight,
    with_ticket,
)
from aeromart.sources import Source, materialize, open_tables

# Party sizes and booking lead times above these caps fall into the last bucket.
_MAX_PARTY_SIZE = 4
_MAX_WEEKS_AHEAD = 12


def late_departure_model(
    spark: SparkSession, source: Source, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of departing over 15 minutes late from airport, hour and weekday."""
    flights = open_tables(spark, source).flights.withColumn(
        "was_late", is_late_departure()
    )
    hour = F.hour("scheduled_departure")
    features = {
        "airport": F.col("departure_airport"),
        "weekday": F.dayofweek("scheduled_departure").cast("string"),
        "quarter_of_day": F.floor(hour / 6).cast("string"),
        # Delays accumulate over the day.
        "time_of_day": (hour - 12) / 6,
    }
    is_train = departs_before(learn_before)
    train_df = flights.filter(is_train).dropna(subset="was_late")
    return with_probability(
        flights.filter(~is_train), train_df, "was_late", features
    ).select("flight_id", "was_late", F.col("probability").alias("late_probability"))


def no_show_model(
    spark: SparkSession, source: Source, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each segment's no-show probability from fare, party size and booking lead time.

    Covers arrived flights with check-in data. Features derived from a missing ticket or booking
    get a separate "unknown" category.
    """
    tables = open_tables(spark, source)
    flights = flights_with_check_in(tables).filter(has_scheduled_departure())
    flights = flights.select("flight_id", "scheduled_departure")
    tickets = tables.tickets.select("ticket_no", "book_ref")
    ticket_counts = dated_tickets_per_booking(tables)
    tickets = salted_join(
        tickets, ticket_counts, ["book_ref"], made_from=tables.tickets
    )
    party_size = F.when(F.col("tickets") > _MAX_PARTY_SIZE, _MAX_PARTY_SIZE).otherwise(
        F.col("tickets")
    )
    categorical_features = {
        "fare": fare_class(),
        "party": party_size.cast("string"),
        "weeks_ahead": F.floor(booking_lead_days(7 * _MAX_WEEKS_AHEAD) / 7).cast(
            "string"
        ),
    }
    sales = with_ticket(
        segments_with_no_show(tables), tickets.drop("book_ref"), tables, "left"
    )
    segments = materialize(
        with_flight(sales, flights, tables)
        .withColumns({"is_past": departs_before(learn_before), **categorical_features})
        .select(*SEGMENT_KEY, "no_show", "is_past", *categorical_features)
        .fillna("unknown", list(categorical_features)),
        "no-show-features",
    )
    features = {name: F.col(name) for name in categorical_features}
    train_df = segments.filter("is_past")
    scoring_df = segments.filter("not is_past")
    return with_probability(scoring_df, train_df, "no_show", features).select(
        *SEGMENT_KEY, "no_show", F.col("probability").alias("no_show_probability")
    )
