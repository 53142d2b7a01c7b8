"""Test that approximate aggregations stay within their documented error bounds."""

import pytest

from aeromart.plans import estimates
from tests.support import to_tuples, run_sql


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward", "empty"])
def folder(request, data_dir) -> str:
    if request.param.startswith("sf"):
        return str(data_dir / request.param)
    return request.getfixturevalue(request.param)


def assert_counts_close(actual, expected) -> None:
    """Assert that keys match and counts (the last column) are within 5% or 3, whichever is larger."""
    actual_counts, expected_counts = (
        {row[:-1]: row[-1] for row in to_tuples(rows)} for rows in (actual, expected)
    )
    assert actual_counts.keys() == expected_counts.keys()
    for key, count in expected_counts.items():
        assert abs(actual_counts[key] - count) <= max(3, 0.05 * count), key


def assert_ranks_close(values: list, quantiles: dict) -> None:
    rank_tolerance = 0.01 * len(values) + 1
    for probability, estimate in quantiles.items():
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= probability * len(values) + rank_tolerance
        )
        assert (
            sum(value <= estimate for value in values)
            >= probability * len(values) - rank_tolerance
        )
    assert list(quantiles.values()) == sorted(quantiles.values())


def test_distinct_passengers_per_airport(spark, folder):
    exact_sql = """SELECT
            departure_airport,
            date_trunc('month', scheduled_departure)::DATE AS month,
            count(DISTINCT passenger_id)
        FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights USING (flight_id)
        WHERE passenger_id IS NOT NULL AND scheduled_departure IS NOT NULL
        GROUP BY departure_airport, ROLLUP (month)"""
    result = estimates.approx_distinct_passengers_per_airport(spark, folder)
    assert_counts_close(result, run_sql(exact_sql, folder))


def test_active_passengers(spark, folder):
    exact_sql = """WITH sold AS (
            SELECT book_date::DATE AS day, passenger_id
            FROM tickets JOIN bookings USING (book_ref) WHERE passenger_id IS NOT NULL
        )
        SELECT date, count(*), count(DISTINCT passenger_id)
        FROM (SELECT DISTINCT day AS date FROM sold) JOIN sold ON day BETWEEN date - 29 AND date
        GROUP BY date"""
    result = estimates.approx_active_passengers_30_days(spark, folder)
    assert_counts_close(result, run_sql(exact_sql, folder))


def test_delay_quantiles(spark, folder):
    exact_sql = """SELECT departure_airport, arrival_airport,
            list(date_diff('second', scheduled_arrival, actual_arrival))
        FROM flights WHERE scheduled_arrival IS NOT NULL AND actual_arrival IS NOT NULL
        GROUP BY ALL"""
    delays_by_route = {row[:2]: row[2] for row in to_tuples(run_sql(exact_sql, folder))}
    result = to_tuples(estimates.approx_delay_quantiles_per_route(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(delays_by_route)
    for origin, destination, flight_count, *quantiles in result:
        assert flight_count == len(delays_by_route[origin, destination])
        assert_ranks_close(
            delays_by_route[origin, destination], dict(zip([0.5, 0.9, 0.99], quantiles))
        )


def test_price_quartiles(spark, folder):
    exact_sql = """SELECT fare_conditions, list(amount) FROM ticket_flights
        WHERE amount IS NOT NULL GROUP BY ALL"""
    prices_by_fare = dict(to_tuples(run_sql(exact_sql, folder)))
    result = to_tuples(estimates.approx_price_quartiles_per_fare(spark, folder))
    assert sorted(row[0] for row in result) == sorted(prices_by_fare)
    for fare, segment_count, min_price, *quartiles, max_price in result:
        prices = prices_by_fare[fare]
        assert (segment_count, min_price, max_price) == (
            len(prices),
            min(prices),
            max(prices),
        )
        assert_ranks_close(prices, dict(zip([0.25, 0.5, 0.75], quartiles)))
