"""Counter series, charging runs, driving runs and fault episodes against brute-force versions."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from voltlane.functions.timecols import hour_floor, utc_date
from voltlane.operators import alerts, series, sessions
from voltlane.operators.dimensions import vehicle_dimension
from voltlane.plans.inputs import Inputs

T0 = dt.datetime(2025, 1, 6, 23, 58, tzinfo=dt.timezone.utc)


def _pings(spark, values, col, extra=None):
    rows = [(f"e{i}", "V", T0 + dt.timedelta(minutes=i), None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"event_id string, vehicle_id string, ts timestamp, {col} double")
    df = df.withColumn("event_date", utc_date(F.col("ts"))).withColumn("event_hour", hour_floor(F.col("ts")))
    for name, value in (extra or {}).items():
        df = df.withColumn(name, value)
    return df


def test_counter_deltas_example(spark):
    df = _pings(spark, [100.0, 130.0, 90.0, 95.0], "cumulative_distance_km", {"energy_kwh": F.lit(None).cast("double")})
    got = [r.d_km for r in series.counter_deltas(df).orderBy("ts").collect()]
    assert got == [None, 30.0, None, 5.0]


def test_low_soc_latch_example(spark):
    df = _pings(spark, [30, 14.9, 17, 20, 20.1, 15, 14], "soc_pct")
    got = [r.low_soc for r in series.low_soc_latch(df).orderBy("ts").collect()]
    assert got == [False, True, True, True, False, False, True]


def test_distance_milestones_example(spark):
    df = _pings(spark, [0, 30, 60, 99, 100, 260], "cumulative_distance_km")
    got = [(r.event_id, r.milestone_km) for r in series.distance_milestones(df).orderBy("milestone_km").collect()]
    assert got == [("e2", 50.0), ("e4", 100.0), ("e5", 150.0), ("e5", 200.0), ("e5", 250.0)]


@pytest.fixture(scope="module")
def sf(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raw = pd.read_parquet(f"{root}/telemetry_raw.parquet")
    mp = pd.read_parquet(f"{root}/mapping_files.parquet")
    return root, brute.silver(raw, mp)


def test_counter_deltas_brute(spark, sf):
    root, p = sf
    exp = brute.counter_deltas(p).set_index("event_id")
    got = series.counter_deltas(Inputs(spark, root).pings()).toPandas().set_index("event_id").loc[exp.index]
    for c in ["d_km", "d_kwh", "elapsed_s"]:
        assert ((got[c].astype(float) - exp[c]).abs().fillna(0) < 1e-6).all() and (got[c].isna() == exp[c].isna()).all()


def test_charge_sessions_brute(spark, sf):
    root, p = sf
    inp = Inputs(spark, root)
    v = vehicle_dimension(inp.table("trucks"), inp.table("pods"))
    cap = {r.vehicle_id: r.battery_capacity_kwh for r in v.collect()}
    exp = brute.charge_sessions(p, cap).sort_values(["vehicle_id", "start_ts"]).reset_index(drop=True)
    got = sessions.charge_sessions(inp.pings(), v).toPandas().sort_values(["vehicle_id", "start_ts"]).reset_index(drop=True)
    assert len(exp) == len(got) > 0
    assert list(exp.session_id) == list(got.session_id)
    assert (exp.end_ts.dt.tz_localize(None) == got.end_ts).all()
    assert (exp.pack_kwh.isna() == got.pack_kwh.isna()).all()
    assert ((exp.pack_kwh.astype(float) - got.pack_kwh).abs().fillna(0) < 1e-6).all()


def test_trip_segments_brute(spark, sf):
    root, p = sf
    exp = brute.trip_segments(p).sort_values(["vehicle_id", "start_ts"]).reset_index(drop=True)
    got = sessions.trip_segments(Inputs(spark, root).pings()).toPandas().sort_values(
        ["vehicle_id", "start_ts"]).reset_index(drop=True)
    assert len(exp) == len(got) > 0
    assert list(exp.route_id) == list(got.route_id)
    assert (exp.end_ts.dt.tz_localize(None) == got.end_ts).all()
    assert ((exp.km.astype(float) - got.km).abs().fillna(0) < 1e-6).all()


def test_fault_episodes_and_heartbeats_brute(spark, sf):
    root, p = sf
    reports = brute.latching_reports(p)
    exp_ep, exp_hb = brute.episodes_and_heartbeats(reports)
    ev = alerts.alert_events(Inputs(spark, root).silver())
    got_ep = alerts.fault_episodes(ev).where(F.col("alert_class") == "latching").toPandas()
    got_hb = alerts.heartbeat_suppress(ev).toPandas()
    key = ["vehicle_id", "code", "onset_ts"]
    e = exp_ep.assign(onset_ts=exp_ep.onset_ts.dt.tz_localize(None)).sort_values(key).reset_index(drop=True)
    g = got_ep.sort_values(key).reset_index(drop=True)
    assert len(e) == len(g) > 0
    assert list(e.reports) == list(g.reports)
    assert len(exp_hb) == len(got_hb)


def test_hour_split_conserves_session_energy(spark, sf):
    from voltlane.operators import grid
    from voltlane.sources import mapping

    root, _ = sf
    inp = Inputs(spark, root)
    v = vehicle_dimension(inp.table("trucks"), inp.table("pods"))
    s = sessions.charge_sessions(inp.pings(), v)
    demand = grid.depot_energy_demand(s, v, mapping.depots(inp.mapping))
    total = demand.agg(F.sum("grid_kwh")).first()[0]
    expected = s.agg(F.sum("grid_kwh")).first()[0]
    assert abs(total - expected) < 1e-6 * max(1.0, expected)
    cost = grid.charging_cost(s, v, mapping.depots(inp.mapping), mapping.tariffs(inp.mapping), inp.table("grid_hourly"))
    assert cost.count() == s.count()
