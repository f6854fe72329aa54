"""Arrivals seen by GPS, energy bills and driver assignment, on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from test_legs import DAY, at, leg, tables
from voltlane.operators import arrivals, billing
from voltlane.operators.ledger import assign_driver

A, B, ROAD = (59.0, 18.0), (58.0, 16.0), (58.5, 17.0)


def test_arrivals_against_what_gps_shows(spark, tables):
    legs = [leg("agrees", 0, 4.05, 5), leg("loop", 6, 9, 8, depots=("B", "B")), leg("unlogged", 10, None, 11),
            leg("shared", 20, 22, 21), leg("shared back", 20, 23.05, 22, depots=("B", "A")), leg("open", 40, None), leg("unseen", 0, 3, vehicle="T3"),
            leg("no depot", 0, 3, vehicle="T2", depots=(None, "B")), leg("no dispatch", None, 3, vehicle="T2")]
    places = [(0, A), (0.5, (0.0, 0.0)), (1, ROAD), (4, B), (6, B), (7, ROAD), (8.5, B), (8.6, B), (10, A), (11, ROAD), (12, B), (13, B),
              (20, B), (21, ROAD), (23, A), (39, B), (41, A)]
    pings, ledger = tables(legs, [(f"e{i}", "T1", h, None, None, *p) for i, (h, p) in enumerate(places)]
                           + [("x", "T2", 1, None, None, *B), ("y", "T2", 2, None, None, None, None)])
    depots = spark.createDataFrame([("A", *A), ("B", *B)], "depot_id string, latitude double, longitude double")
    hour = [((F.unix_seconds(c) - int(DAY.timestamp())) / 3600).alias(c) for c in ("left_ts", "seen_ts")]
    found = arrivals.arrival_audit(pings, ledger, depots).select("dispatch_id", *hour, "gap_s", "seen_on_time", "finding").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {
        "agrees": (1, 4, 180, True, "agrees"), "loop": (7, 8.5, 1800, False, "differs"), "unlogged": (11, 12, None, False, "unlogged"),
        "shared": (20, 20, 7200, True, "differs"), "shared back": (21, 23, 180, False, "agrees"), "open": (None, None, None, None, "open"),
        **{d: (None, None, None, None, "unseen") for d in ("unseen", "no depot", "no dispatch")}}


def test_sessions_are_billed_to_those_whose_energy_they_replace(spark, tables):
    legs = [leg("a", 1, 3), leg("b", 4, 6)[:2] + ("C2",) + leg("b", 4, 6)[3:], leg("empty", 7, 8)[:2] + (None,) + leg("empty", 7, 8)[3:]]
    # Energy used since the ping before, by hour. The ping at 3.5 follows leg a, the one at 3.8 follows no leg.
    used = {1: None, 2: 6.0, 3.5: 2.0, 3.8: 1.0, 5: 3.0, 6: 0.0, 7.5: 4.0, 12: 9.0}
    pings, ledger = tables(legs, [(f"e{h}", "T1", h, None, None, None, None) for h in used])
    amounts = spark.createDataFrame([(f"e{h}", kwh) for h, kwh in used.items()], "event_id string, d_kwh double")
    costs = spark.createDataFrame(
        [("T1", "s1", at(3.8), 18.0, 9.0, None), ("T1", "s2", at(8), 14.0, 7.0, 70.0), ("T1", "s3", at(8), 5.0, 1.0, 1.0), ("T9", "s4", at(1), 2.0, None, 2.0)],
        "vehicle_id string, session_id string, start_ts timestamp, grid_kwh double, cost_sek double, co2_g double")
    found = billing.customer_energy_bill(costs, pings.join(amounts, "event_id"), ledger).collect()
    assert {r.customer_id: tuple(r)[1:] for r in found} == {
        "C1": (1, 8.0, pytest.approx(16), pytest.approx(8), None), "C2": (1, 3.0, pytest.approx(6), pytest.approx(3), pytest.approx(30)),
        None: (4, 5.0, pytest.approx(2 + 8 + 5 + 2), pytest.approx(1 + 4 + 1), pytest.approx(40 + 1 + 2))}


def test_drivers_come_from_the_depot_of_departure(spark, tables):
    legs = [leg(f"d{i}", i, None, depots=("A" if i % 2 else "C", "B")) for i in range(12)]
    pod = list(leg("pod", 1, None))
    pod[4] = "autonomous_pod"
    _, ledger = tables([*legs, tuple(pod)], [("x", "T1", 1, None, None, *A)])
    drivers = spark.createDataFrame([("p", "A", 0), ("q", "A", 1), ("r", "B", 2), (None, "A", 3), ("s", None, 4)], "driver_id string, home_depot_id string, _pos long")
    found = {r.dispatch_id: r for r in assign_driver(ledger, drivers).collect()}
    for i in range(12):
        pool = ["p", "q"] if i % 2 else ["p", "q", "r", "s"]
        assert found[f"d{i}"].driver_id in pool and found[f"d{i}"].from_depot_pool == (i % 2 == 1)
    assert len(found) == 13 and found["pod"].driver_id is None and found["pod"].from_depot_pool is None
    assert found == {r.dispatch_id: r for r in assign_driver(ledger.repartition(5), drivers.repartition(3)).collect()}
