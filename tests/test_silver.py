"""Silver parsing and quarantine against a row-by-row Python version, plus dialect edge cases."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from voltlane.operators import silver
from voltlane.plans.inputs import Inputs


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_silver_matches_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    raw = pd.read_parquet(f"{root}/telemetry_raw.parquet")
    mp = pd.read_parquet(f"{root}/mapping_files.parquet")
    expected = brute.silver(raw, mp).set_index("event_id")
    got = Inputs(spark, root).silver(with_body=True).toPandas().set_index("event_id")
    assert sorted(expected.index) == sorted(got.index)
    got = got.loc[expected.index]
    for col in ["vehicle_id", "vehicle_type", "oem", "oem_known", "trigger_type", "route_id", "charge_session_id",
                "is_legacy", "source", "body"]:
        assert (expected[col].astype(str) == got[col].astype(str)).all(), col
    for col in ["soc_pct", "speed_kmh", "energy_kwh", "cumulative_distance_km", "state_of_health_pct"]:
        e, g = expected[col].astype(float), got[col].astype(float)
        assert ((e - g).abs().fillna(0) < 1e-9).all() and (e.isna() == g.isna()).all(), col
    assert [list(x) if x is not None else None for x in expected.alert_codes] == \
           [list(x) if x is not None else None for x in got.alert_codes]


def test_quarantine_reasons_match(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = pd.read_parquet(f"{root}/telemetry_raw.parquet")
    expected = brute.quarantine_reasons(raw)
    got = silver.quarantine(Inputs(spark, root).table("telemetry_raw")).groupBy("reason").count().toPandas()
    assert dict(zip(got.reason, got["count"])) == expected.to_dict()


# Lines below are made up for the test: invented makers, ids and readings.
MAPPING = [
    ("oem_config.json", "mapping", '[{"Acme": {"telemetry_fields": {"soc": "Charge", "speed": "Vehicle Speed", '
                                   '"energy": "kwh_used"}}, "Bolt": {"telemetry_fields": {"soc": "soc", '
                                   '"speed": "Vehicle speed", "energy": "e"}}}]'),
]
T0 = dt.datetime(2025, 1, 6, 12, 0, tzinfo=dt.timezone.utc)
LINES = [
    ('﻿  {"event_id":"a","timestamp":"2025-01-06T10:00:00Z","truck_id":"T1","oem":" acme ",'
     '"Charge":55.5,"Vehicle Speed":70,"Vehicle speed":1,"kwh_used":100.25}\n', "event_hub/telemetry", T0),
    ('{"event_id":"b","timestamp":"2025-01-06T10:00:05Z","truck_id":"T2","oem":"BOLT",'
     '"soc":40,"Vehicle Speed":9,"Vehicle speed":33.5,"e":7}', "event_hub/telemetry", T0),
    ('{"event_id":"c","timestamp":"2025-01-06T10:00:05Z","pod_id":"P1","oem":"Nobody","soc":1,'
     '"alerts":[{"code":"WARN_LOW_SOC","severity":"medium"},"x"]}', "legacy/autonomous_sample.ndjson", T0),
    ('{"event_id":"a","timestamp":"2025-01-06T10:00:00Z","truck_id":"T1","oem":"Acme","Charge":55.5}',
     "batch_archive/human_driven.ndjson", T0 + dt.timedelta(hours=1)),
    ("", "event_hub/telemetry", T0),
    ("null", "event_hub/telemetry", T0),
    ('{"event_id":', "event_hub/telemetry", T0),
    ('{"event_id":"d","timestamp":"2025-01-06 10:00:00","truck_id":"T1"}', "event_hub/telemetry", T0),
    ('{"event_id":"e","timestamp":"2025-01-06T10:00:00Z"}', "event_hub/telemetry", T0),
]


def test_dialects_and_reasons(spark):
    mp = spark.createDataFrame(MAPPING, "file_name string, folder string, content string")
    raw = spark.createDataFrame(LINES, "body string, source string, received_at timestamp").withColumn(
        "hub_key", F.lit(None).cast("string"))
    rows = {r.event_id: r for r in silver.silver_pings(raw, mp).collect()}
    assert set(rows) == {"a", "b", "c"}
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert (a.oem, a.oem_known, a.soc_pct, a.speed_kmh, a.energy_kwh) == ("Acme", True, 55.5, 70.0, 100.25)
    assert a.source == "event_hub/telemetry"
    assert (b.oem, b.speed_kmh, b.soc_pct) == ("Bolt", 33.5, 40.0)
    assert (c.oem, c.oem_known, c.soc_pct, c.is_legacy, c.vehicle_id) == ("Nobody", False, None, True, "P1")
    assert list(c.alert_codes) == ["WARN_LOW_SOC", "x"]
    reasons = sorted(r.reason for r in silver.quarantine(raw).collect())
    assert reasons == ["bad_timestamp", "empty", "missing_field", "not_json", "not_object"]


BROKEN = ["]", "] junk", '],{"event_id":"y"}', ",", ",1", ' {"event_id":"y"}', "}", ", 1]"]


def test_one_parse_gives_silver_and_quarantine(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/odd")
    expected = silver.quarantine(inp.table("telemetry_raw"))
    assert inp.rejected().exceptAll(expected).count() == 0 and inp.rejected().count() == expected.count() > 0


def test_configured_silver_table_gives_same_results(spark, data_dir, tmp_path):
    from voltlane.plans import telemetry

    root = f"{data_dir}/sf0.001"
    derived = telemetry.counter_deltas(spark, root)
    path = str(tmp_path / "silver")
    Inputs(spark, root).silver().write.partitionBy("event_date", "vehicle_type").parquet(path)
    spark.conf.set("voltlane.silver.path", path)
    try:
        stored = telemetry.counter_deltas(spark, root)
        assert derived.exceptAll(stored).count() == 0 and stored.exceptAll(derived).count() == 0
    finally:
        spark.conf.unset("voltlane.silver.path")
