"""Feature expressions shared across models."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def departs_before(cutoff_date: date) -> Column:
    """Return whether the flight is scheduled to depart before `cutoff_date`.

    The result is null for unscheduled flights, so both this filter and its negation exclude them.
    """
    return F.to_date("scheduled_departure") < F.lit(cutoff_date)


def fare_class() -> Column:
    """Trim and lowercase the fare class to normalize inconsistent case and whitespace."""
    return F.lower(F.trim("fare_conditions"))


def booking_lead_days(max_days: int) -> Column:
    """Return the days from the booking `date` to departure, capped at `max_days`.

    The result is null if either date is missing or the booking was made after departure.
    """
    lead_days = F.datediff(F.to_date("scheduled_departure"), "date")
    return F.when(lead_days >= 0, F.least(lead_days, F.lit(max_days)))
