"""Per-vehicle ordered helpers across day buckets, dense numbering and greedy thinning."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from voltlane.functions.timecols import hour_floor, utc_date
from voltlane.operators import sequence
from voltlane.operators.numbering import dense_position


def _series(spark, n=400, seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        vid = "HOT" if rnd.random() < 0.6 else rnd.choice(["A", "B", "C"])
        ts = t0 + dt.timedelta(seconds=rnd.randint(0, 9 * 86400))
        val = None if rnd.random() < 0.2 else float(rnd.randint(0, 50))
        rows.append((f"e{i:04d}", vid, ts, val))
    # Ties at one instant and gaps of several days are both present.
    rows.append(("e9998", "A", t0, 1.0))
    rows.append(("e9999", "A", t0, 2.0))
    df = spark.createDataFrame(rows, "event_id string, vehicle_id string, ts timestamp, v double")
    return df.withColumn("event_date", utc_date(F.col("ts"))).withColumn("event_hour", hour_floor(F.col("ts"))).repartition(3), pd.DataFrame(
        rows, columns=["event_id", "vehicle_id", "ts", "v"]).sort_values(["vehicle_id", "ts", "event_id"])


def test_previous_next_running_carry(spark):
    df, p = _series(spark)
    out = sequence.with_previous(df, ["v", "event_id"])
    out = sequence.with_next(out, ["v"])
    out = sequence.with_running_sum(out, F.col("v"), "run")
    out = sequence.with_carry_forward(out, F.col("v"), "carry")
    out = sequence.with_carry_forward(out, F.col("v"), "carry_before", include_current=False)
    got = out.toPandas().set_index("event_id")
    g = p.groupby("vehicle_id")
    p = p.assign(prev_v=g.v.shift(1), prev_event_id=g.event_id.shift(1), next_v=g.v.shift(-1),
                 run=g.v.transform(lambda s: s.fillna(0).cumsum()),
                 carry=g.v.transform(lambda s: s.ffill()),
                 carry_before=g.v.transform(lambda s: s.ffill().shift(1))).set_index("event_id")
    got = got.loc[p.index]
    for col in ["prev_v", "next_v", "run", "carry", "carry_before"]:
        assert ((got[col] - p[col]).abs().fillna(0) < 1e-9).all() and (got[col].isna() == p[col].isna()).all(), col
    assert (got.prev_event_id.fillna("") == p.prev_event_id.fillna("")).all()


def test_runs_label_consecutive_values(spark):
    t0 = dt.datetime(2025, 1, 1, 23, 0, tzinfo=dt.timezone.utc)
    vals = ["S1", "S1", None, "S1", "S2", "S2", None]
    rows = [(f"e{i}", "V", t0 + dt.timedelta(minutes=30 * i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "event_id string, vehicle_id string, ts timestamp, sid string") \
        .withColumn("event_date", utc_date(F.col("ts"))).withColumn("event_hour", hour_floor(F.col("ts")))
    got = sequence.with_runs(df, "sid").orderBy("ts").collect()
    keys = [r.run_key.event_id if r.run_key else None for r in got]
    assert keys == ["e0", "e0", None, "e3", "e4", "e4", None]


def test_dense_position_is_dense_and_ordered(spark):
    df, p = _series(spark, n=300)
    got = dense_position(df, ["ts", "event_id"], "pos").toPandas().sort_values("pos")
    assert list(got.pos) == list(range(1, len(p) + 1))
    assert list(got.event_id) == list(p.sort_values(["ts", "event_id"]).event_id)


def _thin_brute(times, every):
    kept, last = [], None
    for t in times:
        if last is None or t - last >= every:
            kept.append(t)
            last = t
    return kept


def test_greedy_thin_example_and_random(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    secs = [0, 600, 1000, 1850, 1950]
    rows = [(f"e{i}", "V", t0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    rnd = random.Random(3)
    cur = 0
    for i in range(300):
        cur += rnd.choice([1, 2, 3, 5, 7, 60, 4000])
        rows.append((f"r{i:04d}", "W", t0 + dt.timedelta(seconds=cur)))
    df = spark.createDataFrame(rows, "event_id string, vehicle_id string, ts timestamp") \
        .withColumn("event_date", utc_date(F.col("ts"))).withColumn("event_hour", hour_floor(F.col("ts")))
    kept = sequence.greedy_thin(df, ["vehicle_id"], "ts", "event_id", 900).toPandas()
    v = sorted((kept[kept.vehicle_id == "V"].ts - pd.Timestamp(t0.replace(tzinfo=None))).dt.total_seconds())
    assert v == [0, 1000, 1950]
    w_times = sorted(r[2] for r in rows if r[1] == "W")
    expected = _thin_brute([(t - t0).total_seconds() for t in w_times], 900)
    got = sorted((kept[kept.vehicle_id == "W"].ts - pd.Timestamp(t0.replace(tzinfo=None))).dt.total_seconds())
    assert got == expected
