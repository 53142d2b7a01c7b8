"""Data quality audits for constraints that the warehouse does not enforce."""

from aeromart.plans.quality.amounts import booking_amount_reconciliation
from aeromart.plans.quality.coverage import mart_coverage_audit
from aeromart.plans.quality.overlaps import double_booked_passengers
from aeromart.plans.quality.references import broken_reference_audit
from aeromart.plans.quality.restatements import mart_restatements
from aeromart.plans.quality.seating import boarding_pass_conflicts

__all__ = [
    "boarding_pass_conflicts",
    "booking_amount_reconciliation",
    "broken_reference_audit",
    "double_booked_passengers",
    "mart_coverage_audit",
    "mart_restatements",
]
