"""Models that train on the source tables and score their rows."""

from aeromart.models.anomalies import unusual_airport_days
from aeromart.models.clusters import passenger_clusters
from aeromart.models.forecast import airport_passenger_forecast
from aeromart.models.overbooking import overbooking_limits
from aeromart.models.prices import segment_price_model
from aeromart.models.risks import late_departure_model, no_show_model

__all__ = [
    "airport_passenger_forecast",
    "late_departure_model",
    "no_show_model",
    "overbooking_limits",
    "passenger_clusters",
    "segment_price_model",
    "unusual_airport_days",
]
