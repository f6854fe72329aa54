"""Charging windows against trying every minute, and driver hours against counting every second; all rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from voltlane.operators import grid, sessions

START = dt.datetime(2025, 1, 10, 6, tzinfo=dt.timezone.utc)  # a Friday, so stays run into the weekend


def after(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_cheapest_window_equals_trying_every_minute(spark):
    rng = random.Random(4)
    prices = {(day, h): rng.choice([None, 0.5, 1.0, 1.0, 2.5, 4.0]) if h % 5 else 1.5 for day in ("weekday", "weekend") for h in range(24)}
    tariffs = spark.createDataFrame([("Z", day, h, p) for (day, h), p in prices.items() if p], "price_zone string, day_type string, hour_of_day int, price_sek_per_kwh double")
    vehicles = spark.createDataFrame([(f"T{i}", "D" if i else "nowhere") for i in range(40)], "vehicle_id string, home_depot_id string")
    depots = spark.createDataFrame([("D", "Z")], "depot_id string, region string")
    charged, trips, pings, expected, lengths = [], [], [], {}, {}

    def cost(begin, length):
        """Mean price of the minutes from ``begin`` on."""
        times = [after(m) for m in range(begin, begin + max(length, 1))]
        found = [prices["weekend" if t.weekday() > 4 else "weekday", t.hour] for t in times]
        return None if None in found else sum(found) / len(found)

    for i in range(40):
        low, length = rng.randrange(0, 300), rng.choice([0, 1, 30, 60, 90, 200])
        begin = low + rng.randrange(0, 400)
        high = begin + length + rng.choice([0, 10, 500, 12_000])
        vehicle, kwh = f"T{i}", None if i == 1 else 10.0
        lengths[vehicle] = length
        charged.append((vehicle, "S", after(begin), after(begin + length), kwh))
        pings += [(vehicle, after(low)), (vehicle, after(high))]
        if i % 2:  # parked between two trips; else between the first and the last ping
            trips += [(vehicle, after(low - 50), after(low)), (vehicle, after(high), after(high + 50)), (vehicle, after(low - 90), after(low - 60))]
            pings += [(vehicle, after(low - 90)), (vehicle, after(high + 50))]
        best = min((c for m in range(low, high - length + 1) if (c := cost(m, length)) is not None), default=None)
        own = cost(begin, length)
        expected[vehicle] = (after(low), after(high)) + (tuple(p and p * 10 for p in (own, best)) if i > 1 else (None, None))
    found = grid.charging_window_savings(
        spark.createDataFrame(charged, "vehicle_id string, session_id string, start_ts timestamp, end_ts timestamp, grid_kwh double"),
        spark.createDataFrame(trips, "vehicle_id string, start_ts timestamp, end_ts timestamp"),
        spark.createDataFrame(pings, "vehicle_id string, ts timestamp"), vehicles, depots, tariffs).collect()
    assert len(found) == 40

    def near(a, b):
        return a is b is None or abs(a - b) < 1e-6

    for r in found:
        low, high, own, best = expected[r.vehicle_id]
        assert (r.dwell_start_ts.replace(tzinfo=dt.timezone.utc), r.dwell_end_ts.replace(tzinfo=dt.timezone.utc)) == (low, high)
        assert near(r.cost_sek, own) and near(r.best_cost_sek, best), (r, own, best)
        assert near(r.saving_sek, None if own is None or best is None else own - best)
        if best is not None:
            begin = (r.best_start_ts.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 60
            assert begin == int(begin) and near(cost(int(begin), lengths[r.vehicle_id]) * 10, best)


def test_driver_hours_equal_counting_minutes(spark):
    rng = random.Random(9)
    rows = [("D1", "T1", 120, 240), ("D1", "T2", 210, 300), ("D2", "T1", 0, 0), ("D3", "T1", 10, 20), ("D3", "T2", 20, 30), (None, "T9", 0, 90)]
    rows += [(f"R{rng.randrange(3)}", f"T{rng.randrange(3)}", a := rng.randrange(0, 4000), a + rng.randrange(0, 400)) for _ in range(80)]
    covered = {}
    for driver, vehicle, a, b in rows:
        for minute in range(a, b):
            if driver:
                covered.setdefault((driver, after(minute).date()), {}).setdefault(minute, set()).add(vehicle)
    expected = {key: (60 * len(m), 60 * sum(len(v) > 1 for v in m.values()), len(set().union(*m.values()))) for key, m in covered.items()}
    trips = spark.createDataFrame([(d, v, after(a), after(b)) for d, v, a, b in rows], "driver_id string, vehicle_id string, start_ts timestamp, end_ts timestamp")
    found = {(r.driver_id, r.date): tuple(r)[2:] for r in sessions.driver_hours(trips).collect()}
    assert found == expected and found["D1", START.date()] == (10800, 1800, 2)
    assert sessions.driver_hours(trips.where(F.lit(False))).count() == 0
