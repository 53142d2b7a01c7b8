"""Route and flight network analytics."""

from aeromart.plans.network.connectivity import hub_connectivity_per_day
from aeromart.plans.network.reach import (
    airport_fewest_legs,
    airport_network_importance,
    earliest_arrival_from_hub,
)
from aeromart.plans.network.routes import (
    route_map_traffic,
    top_destinations_per_airport,
)
from aeromart.plans.network.timetable import (
    schedule_padding_per_route,
    weekly_timetable,
)

__all__ = [
    "airport_fewest_legs",
    "airport_network_importance",
    "earliest_arrival_from_hub",
    "hub_connectivity_per_day",
    "route_map_traffic",
    "schedule_padding_per_route",
    "top_destinations_per_airport",
    "weekly_timetable",
]
