"""Batch jobs that write tables. Without a target they write to the shared scratch folder."""

from aeromart.jobs.backfill import backfill_mart, mart_backfill_with_restart
from aeromart.jobs.booking_export import booking_export_load, booking_export_merge
from aeromart.jobs.bucketing import bucketed_warehouse_load
from aeromart.jobs.cleaning import flight_validation, ticket_flights_without_repeats
from aeromart.jobs.dashboard import airport_month_rollup, flight_facts
from aeromart.jobs.flight_changes import flight_status_history, flights_upsert
from aeromart.jobs.identities import tickets_with_recovered_passengers
from aeromart.jobs.mart import daily_airport_mart
from aeromart.jobs.nightly import nightly_warehouse_run
from aeromart.jobs.refresh import mart_incremental_refresh
from aeromart.jobs.reload import mart_catalog_reload, reload_mart_days
from aeromart.jobs.report import exploration_report
from aeromart.jobs.retention import passenger_data_retention
from aeromart.jobs.warehouse import warehouse_load

__all__ = [
    "airport_month_rollup",
    "backfill_mart",
    "booking_export_load",
    "booking_export_merge",
    "bucketed_warehouse_load",
    "daily_airport_mart",
    "exploration_report",
    "flight_facts",
    "flight_status_history",
    "flight_validation",
    "flights_upsert",
    "mart_backfill_with_restart",
    "mart_catalog_reload",
    "mart_incremental_refresh",
    "nightly_warehouse_run",
    "passenger_data_retention",
    "reload_mart_days",
    "ticket_flights_without_repeats",
    "tickets_with_recovered_passengers",
    "warehouse_load",
]
