"""Properties: results do not depend on partitioning; running totals undo increments."""

import pytest
from pyspark.sql import functions as F

from voltlane.operators import series
from voltlane.plans import battery, fleet, telemetry
from voltlane.plans.inputs import Inputs


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("job", [telemetry.counter_deltas, battery.charge_sessions, battery.trip_segments,
                                 telemetry.fault_episodes, fleet.ping_leg_attribution, fleet.chronological_ledger,
                                 battery.sequence_ids, telemetry.cadence_downsample])
def test_partition_count_does_not_change_results(spark, data_dir, job):
    root = f"{data_dir}/sf0.01"
    base = job(spark, root)
    cols = base.columns
    first = base.collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        other = job(spark, root).select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(first, key=_key) == sorted(other, key=_key)


def test_running_counters_undo_deltas(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.01")
    pings = inp.pings()
    deltas = series.counter_deltas(pings)
    empty = inp.table("daily_rollup").where(F.lit(False))
    run = series.running_counters(deltas, empty)
    # For vehicles whose odometer never falls, lifetime km = reading - first reading.
    first = pings.where(F.col("cumulative_distance_km").isNotNull()).groupBy("vehicle_id").agg(
        F.min_by("cumulative_distance_km", F.struct("ts", "event_id")).alias("km0"))
    falls = deltas.where(F.col("prev_cumulative_distance_km") > F.col("cumulative_distance_km")) \
        .select("vehicle_id").distinct()
    nulls = pings.where(F.col("cumulative_distance_km").isNull()).select("vehicle_id").distinct()
    j = run.join(pings.select("event_id", "cumulative_distance_km"), "event_id").join(first, "vehicle_id") \
        .join(falls, "vehicle_id", "left_anti").join(nulls, "vehicle_id", "left_anti")
    bad = j.where(F.abs(F.col("lifetime_km") - (F.col("cumulative_distance_km") - F.col("km0"))) > 1e-6)
    assert j.count() > 0 and bad.count() == 0
