"""Unknown inputs give unknown results, and no landed line is lost or read twice. All lines here are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from voltlane.functions.timecols import format_iso_utc
from voltlane.operators import battery, dimensions, ledger, silver
from voltlane.operators.metrics import volume_completeness
from voltlane.plans import fleet, telemetry
from voltlane.session import shared_dir

UTC = dt.timezone.utc


def test_null_times_are_null_in_json(spark):
    row = spark.sql("select timestamp'2025-01-06 01:02:03Z' a, cast(null as timestamp) b").select(
        format_iso_utc(F.col("a")).alias("a"), format_iso_utc(F.col("b")).alias("b")).first()
    assert (row.a, row.b) == ("2025-01-06T01:02:03Z", None)


def test_exported_open_legs_have_json_nulls(spark, data_dir):
    for (line,) in ledger.current_ledger(*(spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("shipment_ledger", "shipment_changes"))) \
            .transform(ledger.ndjson_lines).select("line").collect():
        assert "null:" not in line and json.loads(line).keys() == set(ledger.LEDGER_COLUMNS)


def test_two_glued_lines_are_not_json(spark):
    texts = ['{"a":1}', '{"a":1} xx', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},null', "null", "3", '{"a":', "[1,2]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", silver.parse_line(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == {t: t in ('{"a":1}', "null", "3", "[1,2]") for t in texts}


def test_unknown_charge_and_age(spark):
    latest = spark.createDataFrame([("v", None, 100.0), ("w", 50.0, 100.0)], "vehicle_id string, soc_pct double, state_of_health_pct double")
    vehicles = spark.createDataFrame([("v", 100), ("w", 100)], "vehicle_id string, battery_capacity_kwh long")
    chargers = spark.createDataFrame([("v", 50.0), ("w", 50.0)], "vehicle_id string, power_kw double")
    got = {r.vehicle_id: r for r in battery.charge_time_estimate(latest, vehicles, chargers).collect()}
    assert got["v"].pack_kwh is None and got["v"].hours is None and got["w"].pack_kwh == 40.0
    registry = spark.createDataFrame([("v", "t", None, "trucks", 99.0), ("w", "t", dt.datetime(2025, 1, 1, tzinfo=UTC), "trucks", 99.0)],
                                     "vehicle_id string, vehicle_type string, in_service_at timestamp, registry string, initial_state_of_health_pct double")
    ages = {r.vehicle_id: (r.days_in_service, r.baseline_soh) for r in dimensions.age_baseline(registry).collect()}
    assert ages == {"v": (None, None), "w": (5, 99.975)}


def test_flat_health_below_the_limit_is_due_now(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    history = spark.createDataFrame([(v, d, h, 0.0) for v, h in (("low", 79.0), ("high", 95.0)) for d in days],
                                    "vehicle_id string, date date, state_of_health_pct double, cumulative_energy_kwh double")
    vehicles = spark.createDataFrame([("low", 100), ("high", 100)], "vehicle_id string, battery_capacity_kwh long")
    assert {r.vehicle_id: r.days_to_80 for r in battery.soh_trend(history, vehicles).collect()} == {"low": 0.0, "high": None}


def test_fleet_counts_from_the_first_ping_of_any_kind(spark):
    def ping(day, trigger):
        return ("human_driven", "v", dt.datetime(2025, 1, day, 5, tzinfo=UTC), dt.date(2025, 1, day), trigger)

    pings = spark.createDataFrame([ping(6, "IGNITION_ON"), ping(8, "TIMER"), ping(8, "TIMER")],
                                  "vehicle_type string, vehicle_id string, ts timestamp, event_date date, trigger_type string")
    vehicles = spark.createDataFrame([("human_driven", dt.datetime(2024, 5, 1, tzinfo=UTC)), ("human_driven", dt.datetime(2025, 1, 7, 9, tzinfo=UTC))],
                                     "vehicle_type string, in_service_at timestamp")
    types = spark.createDataFrame([("human_driven", 60)], "vehicle_type string, ping_interval_seconds long")
    got = {r.date.day: (r.fleet, r.expected, r.observed) for r in volume_completeness(pings, vehicles, types).collect()}
    assert got == {6: (1, 1440, 0), 7: (2, 2880, 0), 8: (2, 2880, 1)}


def _copy_tables(spark, source, target, names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_changed_lines_are_read_anew_and_past_a_configured_table(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/sf0.001", str(tmp_path)
    _copy_tables(spark, source, root, ["mapping_files"])
    raw = spark.read.parquet(f"{source}/telemetry_raw.parquet").persist()
    raw.write.parquet(f"{root}/telemetry_raw.parquet")
    before = telemetry.telemetry_silver(spark, root).count()
    assert before > 0
    raw.withColumn("body", F.when(F.col("source").startswith("event_hub"), F.lit("null")).otherwise(F.col("body"))) \
        .write.mode("overwrite").parquet(f"{root}/telemetry_raw.parquet")
    after = telemetry.telemetry_silver(spark, root)
    assert 0 < after.count() < before
    path = f"{shared_dir(spark)}/configured"
    after.limit(1).withColumn("event_date", F.to_date("ts")).write.parquet(path)
    spark.conf.set("voltlane.silver.path", path)
    try:
        assert telemetry.telemetry_silver(spark, root).count() == after.count()
    finally:
        spark.conf.unset("voltlane.silver.path")


def test_topped_up_registries_can_be_topped_up_again(spark, data_dir, tmp_path, monkeypatch):
    written = {}
    monkeypatch.setattr(fleet, "write_table", lambda df, name: written.setdefault(name, df))
    first = {tuple(r) for r in fleet.dimension_topup(spark, f"{data_dir}/sf0.001").drop("chemistry_filled", "payload_filled").collect()}
    _copy_tables(spark, f"{data_dir}/sf0.001", tmp_path, ["mapping_files"])
    for name in ("trucks", "pods"):
        written[f"{name}_topped_up"].write.parquet(f"{tmp_path}/{name}.parquet")
    again = fleet.dimension_topup(spark, str(tmp_path))
    assert {tuple(r) for r in again.drop("chemistry_filled", "payload_filled").collect()} == first
    assert again.where("chemistry_filled or payload_filled").count() == 0
