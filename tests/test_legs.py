"""Legs and their pings on small made-up tables: attribution, route position and delay warnings."""

import datetime as dt
import math

import pytest

from voltlane.functions.timecols import hour_floor, utc_date
from voltlane.operators import delays, series, state
from voltlane.operators.ledger import LEDGER_COLUMNS
from pyspark.sql import functions as F

DAY = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
LEDGER_SCHEMA = ("dispatch_id string, shipment_id string, customer_id string, vehicle_id string, vehicle_type string, "
                 "route_id string, origin_depot_id string, dest_depot_id string, planned_distance_km long, cargo_weight_kg long, "
                 "dispatched_at timestamp, promised_arrival_at timestamp, actual_arrival_at timestamp, "
                 "delivered_on_time boolean, is_deadhead boolean")


def at(hours):
    return None if hours is None else DAY + dt.timedelta(hours=hours)


def leg(dispatch_id, start, end, promised=None, km=100, vehicle="T1", depots=("A", "B")):
    return (dispatch_id, f"S{dispatch_id}", "C1", vehicle, "human_driven", "R1", *depots, km, 1000, at(start), at(promised), at(end), None, False)


@pytest.fixture
def tables(spark):
    def build(legs, pings):
        ledger = spark.createDataFrame(legs, LEDGER_SCHEMA)
        assert tuple(ledger.columns) == LEDGER_COLUMNS
        rows = [(e, v, at(h), r, km, *pos) for e, v, h, r, km, *pos in pings]
        p = spark.createDataFrame(rows, "event_id string, vehicle_id string, ts timestamp, route_id string, cumulative_distance_km double, latitude double, longitude double")
        return p.withColumns({"event_date": utc_date(F.col("ts")), "event_hour": hour_floor(F.col("ts"))}), ledger
    return build


def test_pings_get_the_latest_leg_that_covers_them(tables):
    legs = [leg("a", 1, 5), leg("b", 3, 30), leg("c", 3, 4), leg("d", 40, None), leg("e", 41, 42), leg("f", 0, None, vehicle="T2"), leg("g", 9, 8)]
    hours = {"before": (0.5, None), "start": (1, "a"), "tie": (3, "c"), "end": (4, "c"), "long": (4.5, "b"), "next day": (29, "b"),
             "gap": (31, None), "open": (40, "d"), "inner": (41.5, "e"), "open again": (100, "d")}
    pings, ledger = tables(legs, [(e, "T1", h, None, None, None, None) for e, (h, _) in hours.items()] + [("other", "T2", 7, None, None, None, None), ("none", "T3", 7, None, None, None, None)])
    found = {r.event_id: r.dispatch_id for r in state.attach_leg(pings, ledger).collect()}
    assert found == {e: d for e, (_, d) in hours.items()} | {"other": "f", "none": None}


def test_route_position_counts_from_the_first_ping_after_dispatch(spark, tables):
    # Leg b starts inside leg a. The first ping after b's dispatch belongs to c, which is later still, yet b counts from it.
    legs = [leg("a", 1, 10), leg("b", 4, 9), leg("c", 4.5, 6)]
    pings, ledger = tables(legs, [("p1", "T1", 2, "R1", 1000.0, 1.0, 1.0), ("p2", "T1", 5, "R1", 1010.0, 1.0, 1.0),
                                  ("p3", "T1", 7, "R1", 1060.0, 0.0, 0.0), ("p4", "T1", 8, None, 1070.0, 1.0, 1.0)])
    depots = spark.createDataFrame([("A", 0.0, 10.0), ("B", 10.0, 30.0)], "depot_id string, latitude double, longitude double")
    found = {r.event_id: tuple(r)[1:] for r in state.route_position(pings, ledger, depots).drop("latitude", "longitude").collect()}
    assert found == {"p1": ("a", 0.0, 0.0, 10.0, 1.0, 1.0), "p2": ("c", 0.0, 0.0, 10.0, 1.0, 1.0), "p3": ("b", 0.5, 5.0, 20.0, 5.0, 20.0)}


def test_leg_actuals_leave_out_the_step_onto_the_leg(spark, tables):
    legs = [leg("a", 1, 10, km=50), leg("b", 11, None, km=0), leg("none", 1, 2, vehicle="T9")]
    pings, ledger = tables(legs, [(f"p{i}", "T1", h, "R1", km, None, None) for i, (h, km) in enumerate(
        [(0, 0.0), (2, 30.0), (3, 50.0), (4, 5.0), (5, 25.0), (12, 26.0)])])
    deltas = series.counter_deltas(pings.withColumn("energy_kwh", F.col("cumulative_distance_km") * 2))
    found = {r.dispatch_id: tuple(r)[1:] for r in state.leg_actuals(deltas, ledger.withColumn("expected_kwh", F.lit(100.0))).collect()}
    assert found == {"a": ("T1", 4, 50, 40.0, 100.0, 80.0, 0.8, 0.8, 2.0), "b": ("T1", 1, 0, None, 100.0, None, None, None, None),
                     "none": ("T9", 0, 100, None, 100.0, None, None, None, None)}


def test_detours_follow_a_road_that_bows_sideways(spark):
    def ping(leg, name, progress, north=0.0, east=0.0, fix=None):
        at = (50 + progress, 10.0)
        lat, lon = fix or (at[0] + north * math.sin(math.pi * progress), at[1] + east * math.sin(math.pi * progress))
        return leg, name, progress, *at, lat, lon
    rows = [ping("one", "a", 0.5, 0.02), *[ping("bow", f"b{i}", i / 10, 0.1, -0.2) for i in range(11)],
            ping("bow", "no fix", 0.5, fix=(0.0, 0.0)), ping("bow", "null", 0.5, fix=(None, 1.0)),
            ping("apart", "c1", 0.5, 0.01), ping("apart", "c2", 0.5, -0.03)]
    positions = spark.createDataFrame(rows, "dispatch_id string, event_id string, progress double, expected_lat double, expected_lon double, latitude double, longitude double")
    found = {r.dispatch_id: r for r in state.leg_detours(positions).collect()}
    assert found["one"][1:] == (1, pytest.approx(0.02), pytest.approx(0), 0.0, 0.0, "a")
    assert found["bow"][1:6] == (9, pytest.approx(0.1), pytest.approx(-0.2), 0.0, 0.0)
    assert found["apart"][1:6] == (2, pytest.approx(-0.01), pytest.approx(0), pytest.approx(0.02 * 111.195, rel=1e-4), pytest.approx(0.02 * 111.195, rel=1e-4))


def test_delay_warnings(tables):
    legs = [leg("late", 1, 9, promised=3), leg("fine", 10, 12, promised=14), leg("loop", 20, None, promised=22, km=84, depots=("A", "A")),
            leg("no promise", 40, 50), leg("no pings", 60, 70, promised=60)]
    pings, ledger = tables(legs, [
        ("p0", "T1", 1.5, None, 5.0, None, None),     # not driving yet
        ("p1", "T1", 1.5, "R1", 10.0, None, None),    # 100 km left, 77 minutes: arrives in time
        ("p2", "T1", 2.5, "R1", 32.0, None, None),    # 78 km left, an hour: too late
        ("p3", "T1", 2.9, "R1", 33.0, None, None),
        ("p4", "T1", 10.0, "R1", 50.0, None, None),
        ("p5", "T1", 20.0, "R1", 60.0, None, None),   # 84 km at 42 km/h: in time to the second
        ("p6", "T1", 20.5, "R1", 60.0, None, None), ("p7", "T1", 45.0, "R1", 60.0, None, None)])
    found = {r.dispatch_id: (r.warned_at, r.km_left, r.projected_arrival_at) for r in delays.delay_warnings(pings, ledger).collect()}
    assert {k: (a.hour + a.minute / 60, km, b.hour + b.minute / 60) for k, (a, km, b) in found.items()} == {
        "late": (2.5, 78.0, 3.5), "loop": (20.5, 84.0, 22.5)}
