"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named for what it computes and runs over the stored tables
registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources

REFERENCE = {
    "shipment_ledger_upsert": "current_ledger.sql",
    "apply_changes": "ledger_from_change_log.sql",
    "ops_dashboard_daily": "daily_operations.sql",
    "reconcile_delivery": "delivery_reconciliation.sql",
    "daily_weather": "daily_weather_condition.sql",
    "hourly_profile": "grid_hourly_profile.sql",
    "carbon_rekey": "grid_by_hour_of_day.sql",
    "vehicle_dimension": "vehicle_table.sql",
    "age_baseline": "age_based_health.sql",
    "chronological_ledger": "ledger_positions.sql",
}


def load(file_name: str) -> str:
    return resources.files(__package__).joinpath(file_name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {name: load(file) for name, file in REFERENCE.items()}
