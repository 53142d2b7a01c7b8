"""Test that sales limits are near-optimal and keep the exact binomial risk within the threshold."""

from math import comb

import pytest
from pyspark.sql import functions as F

from aeromart.models.overbooking import overbooking_limits, sales_limit
from tests.support import flight, segment, write_tables


def oversell_probability(tickets: int, seats: int, show_rate: float) -> float:
    return sum(
        comb(tickets, shows) * show_rate**shows * (1 - show_rate) ** (tickets - shows)
        for shows in range(seats + 1, tickets + 1)
    )


@pytest.mark.parametrize("risk", [0.001, 0.05, 0.15])
def test_sales_limits_respect_risk_threshold_and_are_near_optimal(spark, risk):
    cabins = [
        (seats, rate) for seats in (1, 12, 90, 400) for rate in (0.7, 0.9, 0.97, 1.0)
    ]
    limits = spark.createDataFrame(cabins, "seats long, rate double").withColumn(
        "limit", sales_limit(F.col("seats"), F.col("rate"), risk)
    )
    for seats, rate, limit in limits.collect():
        assert limit >= seats
        assert oversell_probability(limit, seats, rate) <= risk
        assert oversell_probability(limit + 3, seats, rate) > risk


def test_route_with_more_no_shows_has_higher_sales_limit(spark, tmp_path):
    boarded = {1: 800, 2: 1000}
    source = write_tables(
        tmp_path,
        seats=[("S04", f"{row}A", "Economy") for row in range(100)]
        + [("S04", "0B", "Business")],
        flights=[
            flight(1, "AAA-BBB", "2024-01-01 10:00"),
            flight(2, "AAA-CCC", "2024-01-01 10:00"),
            flight(3, "AAA-BBB", "2024-02-01 10:00", status="Scheduled"),
            flight(4, "AAA-CCC", "2024-02-01 10:00", status="On Time"),
            flight(5, "AAA-NEW", None, status="Delayed"),
            flight(
                6, "AAA-BBB", "2024-02-01 10:00", status="Scheduled", aircraft="XXX"
            ),
        ],
        ticket_flights=[
            segment(str(n), flight_id) for flight_id in boarded for n in range(1000)
        ]
        + [segment("1", 3), segment("1", 3)],
        boarding_passes=[
            (str(n), flight_id, n)
            for flight_id, count in boarded.items()
            for n in range(count)
        ],
    )
    limits = {row[:2]: row for row in overbooking_limits(spark, source).collect()}
    assert {flight_id for flight_id, _ in limits} == {3, 4, 5}
    low_show, high_show, new_route = (
        limits[flight_id, "Economy"] for flight_id in (3, 4, 5)
    )
    rates = [low_show.show_rate, high_show.show_rate, new_route.show_rate]
    assert rates == pytest.approx([9 / 11, 65 / 66, 10 / 11])
    assert low_show.sales_limit > new_route.sales_limit > high_show.sales_limit
    assert (low_show.sold, low_show.still_for_sale) == (1, low_show.sales_limit - 1)
    assert limits[3, "Business"].sales_limit == 1


@pytest.mark.parametrize("risk", [0, 0.5])
def test_rejects_out_of_range_risk(spark, empty, risk):
    with pytest.raises(ValueError, match="risk"):
        overbooking_limits(spark, empty, risk)
