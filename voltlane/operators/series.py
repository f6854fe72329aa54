"""Counter series per vehicle: increments, lifetime totals, milestones, continuity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.geo import haversine_km
from voltlane.functions.timecols import seconds_between, utc_date
from voltlane.operators.sequence import (
    with_carry_forward,
    with_first,
    with_previous,
    with_running_sum,
)


def rising_delta(cur: Column, prev: Column) -> Column:
    """cur - prev, null when either is null or the counter fell (a unit swap)."""
    return F.when(cur.isNotNull() & prev.isNotNull() & (cur >= prev), cur - prev)


def counter_deltas(pings: DataFrame) -> DataFrame:
    """Elapsed seconds, odometer and energy increments since the vehicle's previous ping.

    Null on the vehicle's first ping, when either reading is null, and when a
    counter falls. Keeps every input column and adds ``elapsed_s``, ``d_km``,
    ``d_kwh`` and the previous readings.
    """
    df = with_previous(pings, ["ts", "event_id", "cumulative_distance_km", "energy_kwh"])
    return df.select(
        "*",
        seconds_between(F.col("ts"), F.col("prev_ts")).alias("elapsed_s"),
        rising_delta(F.col("cumulative_distance_km"), F.col("prev_cumulative_distance_km")).alias("d_km"),
        rising_delta(F.col("energy_kwh"), F.col("prev_energy_kwh")).alias("d_kwh"),
    )


def running_counters(deltas: DataFrame, daily_rollup: DataFrame) -> DataFrame:
    """Lifetime km and kWh per ping: opening balance plus the running sum of increments.

    The opening balance is the vehicle's rollup row with the latest date before
    the date of its first ping (the greatest values when that date repeats), else 0.
    """
    df = with_first(deltas, F.col("event_date"), "_first_date")
    firsts = df.select("vehicle_id", "_first_date").distinct()
    per_date = (
        daily_rollup.join(firsts, "vehicle_id")
        .where(F.col("date") < F.col("_first_date"))
        .groupBy("vehicle_id", "date")
        .agg(F.max("cumulative_distance_km").alias("km"), F.max("cumulative_energy_kwh").alias("kwh"))
    )
    opening = per_date.groupBy("vehicle_id").agg(
        F.max_by(F.struct(F.coalesce("km", F.lit(0.0)).alias("km"), F.coalesce("kwh", F.lit(0.0)).alias("kwh")),
                 F.col("date")).alias("o"))
    df = with_running_sum(df, F.col("d_km"), "_run_km")
    df = with_running_sum(df, F.col("d_kwh"), "_run_kwh")
    df = df.join(opening, "vehicle_id", "left")
    return df.select(
        "event_id", "vehicle_id", "ts",
        (F.coalesce(F.col("o.km"), F.lit(0.0)) + F.col("_run_km")).alias("lifetime_km"),
        (F.coalesce(F.col("o.kwh"), F.lit(0.0)) + F.col("_run_kwh")).alias("lifetime_kwh"),
    )


def distance_milestones(pings: DataFrame, every_km: float = P.DISTANCE_EVENT_KM) -> DataFrame:
    """One row per ``every_km`` threshold crossed since the vehicle's first odometer reading.

    Milestone ``m = first_km + every_km * k`` is emitted at the ping where
    ``previous < m <= current``; several in one gap give several rows.
    """
    df = pings.where(F.col("cumulative_distance_km").isNotNull())
    df = with_first(df, F.col("cumulative_distance_km"), "_first_km")
    df = with_previous(df, ["cumulative_distance_km"])
    cur, prev, first = F.col("cumulative_distance_km"), F.col("prev_cumulative_distance_km"), F.col("_first_km")
    k_hi = F.floor((cur - first) / every_km)
    k_lo = F.floor((prev - first) / every_km) + 1
    df = df.where(prev.isNotNull() & (prev <= cur)).withColumn("_lo", F.greatest(k_lo, F.lit(1))).withColumn("_hi", k_hi)
    df = df.where(F.col("_hi") >= F.col("_lo"))
    return df.select(
        "vehicle_id", "event_id", "ts",
        F.explode(F.sequence(F.col("_lo").cast("long"), F.col("_hi").cast("long"))).alias("_k"),
        "_first_km",
    ).select(
        "vehicle_id", "event_id", "ts",
        (F.col("_first_km") + F.col("_k") * F.lit(every_km)).alias("milestone_km"),
    )


def continuity_violations(pings: DataFrame, soc_jump: float = P.SOC_JUMP_PCT,
                          gps_kmh: float = P.GPS_SPEED_LIMIT_KMH) -> DataFrame:
    """Impossible steps between consecutive pings, one row per (event_id, kind)."""
    cols = ["event_id", "ts", "cumulative_distance_km", "energy_kwh", "state_of_health_pct",
            "soc_pct", "latitude", "longitude"]
    df = with_previous(pings, cols)
    def p(c):
        return F.col("prev_" + c)
    c = F.col
    hours = seconds_between(c("ts"), p("ts")) / 3600.0
    dist = haversine_km(p("latitude"), p("longitude"), c("latitude"), c("longitude"))
    kinds = F.array(
        F.when(c("cumulative_distance_km") < p("cumulative_distance_km"), F.lit("odometer_fall")),
        F.when(c("energy_kwh") < p("energy_kwh"), F.lit("energy_fall")),
        F.when(c("state_of_health_pct") > p("state_of_health_pct"), F.lit("soh_rise")),
        F.when(F.abs(c("soc_pct") - p("soc_pct")) > soc_jump, F.lit("soc_jump")),
        F.when((hours > 0) & (dist / hours > gps_kmh), F.lit("gps_speed")),
    )
    return df.where(p("event_id").isNotNull()).select(
        "event_id", F.explode(F.array_compact(kinds)).alias("kind"), "vehicle_id", "ts",
        p("event_id").alias("previous_event_id"),
    )


def low_soc_latch(pings: DataFrame, on_below: float = P.LOW_SOC_ON_BELOW,
                  off_above: float = P.LOW_SOC_OFF_ABOVE) -> DataFrame:
    """Low-charge state with hysteresis; ``onset`` where it turns on."""
    soc = F.col("soc_pct")
    decision = F.when(soc < on_below, F.lit(True)).when(soc > off_above, F.lit(False))
    df = with_carry_forward(pings, decision, "_now", include_current=True)
    df = with_carry_forward(df, decision, "_before", include_current=False)
    low = F.coalesce(F.col("_now"), F.lit(False))
    before = F.coalesce(F.col("_before"), F.lit(False))
    return df.select("event_id", "vehicle_id", "ts", "soc_pct", low.alias("low_soc"),
                     (low & ~before).alias("onset"))


def efficiency(df: DataFrame, by: list[str]) -> DataFrame:
    """kWh per km as the ratio of summed increments, over rows with both increments."""
    counted = F.col("d_km").isNotNull() & F.col("d_kwh").isNotNull()
    out = df.groupBy(*by).agg(
        F.count_distinct(F.when(counted, F.col("vehicle_id"))).alias("vehicles"),
        F.coalesce(F.sum(F.when(counted, F.col("d_km"))), F.lit(0.0)).alias("km"),
        F.coalesce(F.sum(F.when(counted, F.col("d_kwh"))), F.lit(0.0)).alias("kwh"),
    )
    return out.withColumn("kwh_per_km", F.when(F.col("km") != 0, F.col("kwh") / F.col("km")))


def energy_efficiency_by_oem(deltas: DataFrame) -> DataFrame:
    """Each maker's kWh per km over consecutive-ping increments; makers with none keep zero sums."""
    return efficiency(deltas, ["oem"]).select("oem", "vehicles", "km", "kwh", "kwh_per_km")


