"""Test model accuracy on holdout data and check for data leakage from the scored rows."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from aeromart import jobs, models
from aeromart.models.anomalies import MIN_SPREAD, score_airport_days
from tests.awkward import AIRCRAFT, AIRPORTS, SEATS
from tests.support import (
    assert_same_rows,
    flight,
    read_tables,
    to_tuples,
    run_sql,
    segment,
    write_tables,
)

HOLDOUT_FILTER = "scheduled_departure >= '2024-02-15'"
SEGMENTS_SQL = "(SELECT DISTINCT * FROM ticket_flights) JOIN flights USING (flight_id)"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir) -> str:
    return str(data_dir / request.param)


def roc_auc(pdf, label: str, score_col: str) -> float:
    pdf = pdf.dropna(subset=label)
    is_positive = pdf[label].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (pdf[score_col].rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def copy_tables_with_overrides(tmp_path, folder: str, **overrides: str) -> str:
    """Copy the tables, replacing each one named in `overrides` with its SQL query result."""
    replacements = {name: run_sql(query, folder) for name, query in overrides.items()}
    return write_tables(tmp_path, **(read_tables(folder) | replacements))


def assert_same_scores(left, right, keys: list[str], score_col: str) -> None:
    left, right = (df.toArrow().to_pandas().sort_values(keys) for df in (left, right))
    assert np.allclose(left[score_col], right[score_col], rtol=1e-6)


def test_late_departure_model_meets_auc_threshold(spark, folder):
    result = models.late_departure_model(spark, folder).toArrow()
    labels_sql = f"""SELECT flight_id, actual_departure > scheduled_departure + INTERVAL 15 MINUTE
        AS was_late FROM flights WHERE {HOLDOUT_FILTER}"""
    assert_same_rows(result.drop("late_probability"), run_sql(labels_sql, folder))
    assert result.to_pandas()["late_probability"].between(0, 1).all()
    assert roc_auc(result.to_pandas(), "was_late", "late_probability") >= 0.65


def test_late_departure_model_ignores_holdout_outcomes(spark, medium, tmp_path):
    masked_flights_sql = f"""SELECT * REPLACE (
        if({HOLDOUT_FILTER}, 'Scheduled', status) AS status,
        if({HOLDOUT_FILTER}, NULL, actual_departure) AS actual_departure,
        if({HOLDOUT_FILTER}, NULL, actual_arrival) AS actual_arrival) FROM flights"""
    sources = medium, copy_tables_with_overrides(
        tmp_path, medium, flights=masked_flights_sql
    )
    results = [models.late_departure_model(spark, source) for source in sources]
    assert_same_scores(*results, ["flight_id"], "late_probability")


def test_no_show_model_meets_auc_threshold(spark, folder):
    result = models.no_show_model(spark, folder).toArrow()
    labels_sql = f"""SELECT DISTINCT ticket_no, flight_id, boarding_no IS NULL AS no_show
        FROM {SEGMENTS_SQL} LEFT JOIN boarding_passes USING (ticket_no, flight_id)
        WHERE {HOLDOUT_FILTER} AND status = 'Arrived'
            AND flight_id IN (SELECT flight_id FROM boarding_passes)"""
    assert_same_rows(result.drop("no_show_probability"), run_sql(labels_sql, folder))
    assert result.to_pandas()["no_show_probability"].between(0, 1).all()
    assert roc_auc(result.to_pandas(), "no_show", "no_show_probability") >= 0.65


def test_no_show_model_ignores_holdout_boarding_passes(spark, medium, tmp_path):
    single_pass_sql = f"""SELECT boarding_passes.*
        FROM boarding_passes LEFT JOIN flights USING (flight_id)
        QUALIFY ({HOLDOUT_FILTER}) IS NOT TRUE OR row_number() OVER (PARTITION BY flight_id) = 1"""
    sources = medium, copy_tables_with_overrides(
        tmp_path, medium, boarding_passes=single_pass_sql
    )
    results = [models.no_show_model(spark, source) for source in sources]
    assert_same_scores(*results, ["ticket_no", "flight_id"], "no_show_probability")


def test_price_model_halves_median_baseline_mae(spark, folder):
    result = models.segment_price_model(spark, folder).toArrow()
    paid_sql = f"FROM {SEGMENTS_SQL} WHERE amount > 0 AND status = 'Arrived'"
    expected_rows = run_sql(
        f"SELECT ticket_no, flight_id, amount {paid_sql} AND {HOLDOUT_FILTER}", folder
    )
    assert_same_rows(result.drop("expected_amount"), expected_rows)
    [(median,)] = to_tuples(
        run_sql(
            f"SELECT median(amount::DOUBLE) {paid_sql} AND NOT {HOLDOUT_FILTER}", folder
        )
    )
    pdf = result.to_pandas().astype({"amount": float})
    assert (pdf["expected_amount"] > 0).all()
    mae = (pdf["amount"] - pdf["expected_amount"]).abs().mean()
    assert mae <= 0.5 * (pdf["amount"] - median).abs().mean()


def test_price_model_ignores_holdout_amounts_and_booking_totals(
    spark, medium, tmp_path
):
    repriced_sql = f"""SELECT ticket_flights.* REPLACE (
        if({HOLDOUT_FILTER} AND amount > 0, 1, amount)::DECIMAL(10, 2) AS amount)
        FROM ticket_flights LEFT JOIN flights USING (flight_id)"""
    null_totals_sql = (
        "SELECT * REPLACE (NULL::DECIMAL(10, 2) AS total_amount) FROM bookings"
    )
    sources = medium, copy_tables_with_overrides(
        tmp_path, medium, ticket_flights=repriced_sql, bookings=null_totals_sql
    )
    results = [models.segment_price_model(spark, source) for source in sources]
    assert_same_scores(*results, ["ticket_no", "flight_id"], "expected_amount")


def test_forecast_outperforms_recent_mean_baseline(spark, folder):
    result = models.airport_passenger_forecast(spark, folder).toArrow()
    expected = run_sql(
        f"""WITH daily AS (
            SELECT departure_airport, scheduled_departure::DATE AS date, count(*) AS carried
            FROM {SEGMENTS_SQL} GROUP BY ALL
        ), recent AS (
            SELECT departure_airport, sum(carried) / 28 AS mean
            FROM daily WHERE date BETWEEN '2024-02-02' AND '2024-02-29' GROUP BY ALL
        ), wanted AS (
            SELECT DISTINCT departure_airport, DATE '2024-03-01' + unnest(range(14))::INT AS date
            FROM flights WHERE scheduled_departure < '2024-03-01'
        )
        SELECT wanted.*, coalesce(carried, 0) AS actual_passengers, coalesce(mean, 0) AS naive
        FROM wanted
        LEFT JOIN daily USING (departure_airport, date)
        LEFT JOIN recent USING (departure_airport)""",
        folder,
    )
    assert_same_rows(result.drop("forecast_passengers"), expected.drop("naive"))
    result = result.to_pandas()
    expected = expected.to_pandas()
    assert (result["forecast_passengers"] >= 0).all()
    error = (result["actual_passengers"] - result["forecast_passengers"]).abs().sum()
    assert (
        error <= 0.8 * (expected["actual_passengers"] - expected["naive"]).abs().sum()
    )


def test_forecast_ignores_sales_and_status_in_forecast_horizon(spark, medium, tmp_path):
    horizon_filter = "scheduled_departure >= '2024-03-01'"
    masked = copy_tables_with_overrides(
        tmp_path,
        medium,
        flights=f"SELECT * REPLACE (if({horizon_filter}, 'Cancelled', status) AS status) FROM flights",
        ticket_flights=f"""SELECT * FROM ticket_flights
            WHERE flight_id NOT IN (SELECT flight_id FROM flights WHERE {horizon_filter})""",
    )
    results = [
        models.airport_passenger_forecast(spark, source) for source in (medium, masked)
    ]
    assert_same_scores(*results, ["departure_airport", "date"], "forecast_passengers")


def test_clusters_explain_most_of_the_variance(spark, folder):
    result = models.passenger_clusters(spark, folder).toArrow()
    features_sql = """SELECT
            passenger_id,
            count(*) AS segments,
            coalesce(avg(amount) FILTER (amount > 0), 0) AS avg_amount,
            avg((fare_conditions = 'Business')::INT) AS business_share
        FROM tickets JOIN (SELECT DISTINCT * FROM ticket_flights) USING (ticket_no)
        WHERE passenger_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows(result.drop("cluster"), run_sql(features_sql, folder))
    pdf = result.to_pandas()
    features = pdf[["business_share"]].assign(
        often=np.log(pdf["segments"]), dear=np.log1p(pdf["avg_amount"])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(pdf["cluster"]).transform("mean")
    assert set(pdf["cluster"]) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()
    feature_groups = pdf.groupby(["segments", "avg_amount", "business_share"])
    assert feature_groups["cluster"].nunique().max() == 1


def test_only_injected_delay_anomaly_is_flagged(spark, tmp_path):
    days = [datetime(2024, 1, 1, 9) + timedelta(offset) for offset in range(30)]
    long_history = [
        flight(
            flight_id,
            "AAA-BBB",
            str(day),
            late=7200 if flight_id == 20 else 60 * (flight_id % 7),
        )
        for flight_id, day in enumerate(days)
    ]
    # The same delay must not be flagged at an airport with insufficient history.
    short_history = [
        flight(100 + n, "BBB-AAA", str(days[n]), late=7200 * (n == 2)) for n in range(5)
    ]
    source = write_tables(
        tmp_path,
        airports_data=AIRPORTS,
        aircrafts_data=AIRCRAFT,
        seats=SEATS,
        flights=long_history + short_history,
        ticket_flights=[
            segment("01", row["flight_id"]) for row in long_history + short_history
        ],
    )
    [anomaly] = models.unusual_airport_days(spark, source).collect()
    assert anomaly[:4] == (
        date(2024, 1, 21),
        "Alder Field",
        "avg_delay_in_minutes",
        120.0,
    )
    assert anomaly.typical == 3.0 and anomaly.days_of_history == 30


def test_days_without_passengers_or_flights_are_anomalies(spark, tmp_path):
    flights = [
        flight(10 * day + n, "AAA-BBB", f"2024-01-{day:02d} 09:00", aircraft="007")
        for day in set(range(1, 31)) - {20}
        for n in range(10)
    ]
    booked_flight_ids = [
        row["flight_id"] for row in flights if row["flight_id"] // 10 != 10
    ]
    segments = [
        segment(f"{n}", flight_id) for flight_id in booked_flight_ids for n in range(20)
    ]
    source = write_tables(
        tmp_path, airports_data=AIRPORTS, flights=flights, ticket_flights=segments
    )
    anomalies = models.unusual_airport_days(spark, source).collect()
    assert {(row.date.day, row.measure, row.value) for row in anomalies} == {
        (10, "num_of_passengers", 0),
        (20, "num_of_passengers", 0),
        (20, "num_of_flights", 0),
    }


def test_anomaly_scores_match_reference_calculation(spark, medium):
    mart_df = jobs.daily_airport_mart(spark, medium)
    scores = score_airport_days(mart_df).toArrow().to_pandas()
    for (_, measure), days in scores.groupby(["airport", "measure"]):
        deviation = days["value"] - days["value"].median()
        spread = max(1.4826 * deviation.abs().median(), MIN_SPREAD[measure])
        assert np.allclose(days["score"], deviation / spread)


@pytest.mark.parametrize("name", models.__all__)
def test_models_return_no_rows_for_empty_input(spark, empty, name):
    assert getattr(models, name)(spark, empty).count() == 0


@pytest.mark.parametrize("name", sorted(set(models.__all__) - {"unusual_airport_days"}))
def test_models_return_valid_scores_for_edge_cases(spark, awkward, name):
    scores = [row[-1] for row in getattr(models, name)(spark, awkward).collect()]
    assert scores and all(
        score is not None and 0 <= score < float("inf") for score in scores
    )


@pytest.mark.parametrize(
    "model",
    [models.late_departure_model, models.no_show_model, models.segment_price_model],
)
def test_models_return_scores_without_training_data(spark, awkward, model):
    scores = [
        row[-1]
        for row in model(spark, awkward, learn_before=date(2000, 1, 1)).collect()
    ]
    assert scores and all(score > 0 for score in scores)
