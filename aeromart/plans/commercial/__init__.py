"""Commercial analytics: sales, trips and passengers."""

from aeromart.plans.commercial.passengers import (
    passenger_profiles,
    returning_passengers_by_cohort,
    travel_companion_groups,
)
from aeromart.plans.commercial.sales import (
    booking_curve,
    distinct_bookings_per_airport_day,
    revenue_subtotals,
    unflown_revenue_per_day,
)
from aeromart.plans.commercial.trips import (
    origin_destination_demand,
    ticket_itineraries,
    transfers_per_airport_day,
    unserved_markets,
)

__all__ = [
    "booking_curve",
    "distinct_bookings_per_airport_day",
    "origin_destination_demand",
    "passenger_profiles",
    "returning_passengers_by_cohort",
    "revenue_subtotals",
    "ticket_itineraries",
    "transfers_per_airport_day",
    "travel_companion_groups",
    "unflown_revenue_per_day",
    "unserved_markets",
]
