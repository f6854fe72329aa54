"""The daily mart after each landing day against a full build, and payload fields of made-up lines."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from voltlane.functions.timecols import hour_floor, utc_date
from voltlane.operators import fields, mart, numbering, series

DAY = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def full_build(pings):
    steps = series.counter_deltas(pings)
    return steps.groupBy("vehicle_id", F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("pings"), F.sum("d_km").alias("km"), F.sum("d_kwh").alias("kwh"),
        F.count_distinct(utc_date(F.col("received_at"))).alias("landings"), F.max(utc_date(F.col("received_at"))).alias("last_landed"))


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*mart.MART_COLUMNS).collect()), key=lambda r: r[:2])


def test_mart_equals_full_build_after_each_landing_day(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        hour, vehicle = rng.randrange(0, 140), rng.choice("AAB")
        late = rng.choice([0, 0, 1, 20, 50, 60])
        rows.append((f"e{i}", vehicle, DAY + dt.timedelta(hours=hour), rng.choice([None, float(hour * 10), 5.0]), float(hour), DAY + dt.timedelta(hours=hour + late)))
    pings = spark.createDataFrame(rows, "event_id string, vehicle_id string, ts timestamp, cumulative_distance_km double, energy_kwh double, received_at timestamp")
    pings = pings.withColumns({"event_date": utc_date(F.col("ts")), "event_hour": hour_floor(F.col("ts"))}).persist()
    path = str(tmp_path / "mart")
    days = mart.landing_days(pings)
    written = []
    for day in days:
        mart.refresh_mart(pings, day, path)
        so_far = pings.where(utc_date(F.col("received_at")) <= F.lit(day))
        assert rows_of(mart.current_mart(spark, path)) == rows_of(full_build(so_far)), day
        written.append({p.name for p in (tmp_path / "mart").glob(f"date=*/landed={day}")} and len(list((tmp_path / "mart").glob(f"date=*/landed={day}"))))
    assert min(written) < len({r[2].date() for r in rows}) / 2  # only changed dates are written
    before = rows_of(mart.current_mart(spark, path))
    for day in (days[2], days[-1]):
        mart.refresh_mart(pings, day, path)
        assert rows_of(mart.current_mart(spark, path)) == before


def test_payload_fields(spark):
    lines = [("Acme", {"soc": 5, "Speed": 1.5, "x": None, "tags": [1]}), ("Acme", {"soc": "high", "speed": True, "o": {"a": 1}}),
             (None, {"soc": 1}), ("Other", {"z z": "1"})]
    pings = spark.createDataFrame([(oem, DAY + dt.timedelta(hours=i), " " + json.dumps(body)) for i, (oem, body) in enumerate(lines)],
                                  "oem string, ts timestamp, body string")
    aliases = spark.createDataFrame([("Acme", "soc", "Speed", "kwh"), ("Silent", "a", "b", "c")], "oem_name string, soc_key string, speed_key string, energy_key string")
    rows = fields.field_profile(pings, aliases).collect()
    assert {(r.oem, r.field, r.json_type): (r.events, r.share, r.role) for r in rows} == {
        ("Acme", "soc", "number"): (1, 0.5, "soc"), ("Acme", "soc", "string"): (1, 0.5, "soc"), ("Acme", "Speed", "number"): (1, 0.5, "speed"),
        ("Acme", "speed", "boolean"): (1, 0.5, None), ("Acme", "x", "null"): (1, 0.5, None), ("Acme", "tags", "array"): (1, 0.5, None),
        ("Acme", "o", "object"): (1, 0.5, None), ("Acme", "kwh", "absent"): (0, 0.0, "energy"),
        (None, "soc", "number"): (1, 1.0, None), ("Other", "z z", "string"): (1, 1.0, None)}
    assert len(rows) == 10 and all((r.first_ts is None) == (r.json_type == "absent") for r in rows)


def test_budget_holds_for_rows_without_a_group(spark):
    rows = [(family, DAY + dt.timedelta(hours=9 * i), f"e{i}", 10) for family in (None, "truck") for i in range(8)]
    df = spark.createDataFrame(rows, "family string, ts timestamp, event_id string, size long")
    kept = numbering.budget_prefix(df, "family", "size", 35)
    assert sorted((r.family or "", r.event_id, r.prefix_bytes) for r in kept.collect()) == [
        (f, f"e{i}", 10 * i + 10) for f in ("", "truck") for i in range(3)]
    assert numbering.budget_prefix(df, "family", "size", 80).count() == 16 and numbering.budget_prefix(df, "family", "size", 9).count() == 0
