"""Approximate counts and quantiles, for when exact results are too expensive to compute."""

from aeromart.plans.estimates.passengers import (
    approx_active_passengers_30_days,
    approx_distinct_passengers_per_airport,
)
from aeromart.plans.estimates.quantiles import (
    approx_delay_quantiles_per_route,
    approx_price_quartiles_per_fare,
)

__all__ = [
    "approx_active_passengers_30_days",
    "approx_delay_quantiles_per_route",
    "approx_distinct_passengers_per_airport",
    "approx_price_quartiles_per_fare",
]
