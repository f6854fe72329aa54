"""Physical-plan properties of every job: no Cartesian products, Python only where intended,
nested-loop joins only as range lookups against small broadcast configuration, pushdown and pruning."""

import inspect

import pytest

from voltlane.plans import battery, fleet, ingest, telemetry

PYTHON_ALLOWED = {"heartbeat_suppress", "cadence_downsample"}
# Range lookups (charger power <= limit, tier target <= customer target) against a handful of
# configuration rows.
NESTED_LOOP_ALLOWED = {"charger_selection", "charge_time_estimate", "sla_penalty"}


def _jobs():
    for module in (telemetry, battery, fleet, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                yield name, fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_plan_properties(spark, data_dir, name, fn):
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    if name not in PYTHON_ALLOWED:
        assert not any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))
    if name not in NESTED_LOOP_ALLOWED:
        assert "BroadcastNestedLoopJoin" not in plan


def test_silver_scan_pushes_filters_and_prunes(spark, data_dir):
    df = fleet.grid_rates_at_charging(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "work/silver" in line]
    assert scans
    for scan in scans:
        pushed = scan.split("PushedFilters: ")[1]
        assert "IsNotNull(is_charging)" in pushed and "is_legacy" in pushed
        schema = scan.split("ReadSchema: ")[1]
        assert "body" not in schema and schema.count(":") <= 6
