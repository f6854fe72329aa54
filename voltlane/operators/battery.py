"""Battery: daily rollup, daily history, wear model, charge and temperature residuals, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.nulls import greatest_known, least_known
from voltlane.functions.timecols import utc_date
from voltlane.operators.dimensions import with_chemistry
from voltlane.operators.sequence import with_previous

def _order():
    return F.struct("ts", "event_id")


def daily_vehicle_rollup(pings: DataFrame, vehicles: DataFrame, fast_kw: float = P.FAST_CHARGE_KW) -> DataFrame:
    """Per vehicle and UTC date: last readings, full-cycle equivalents and session counts."""
    last = pings.groupBy("vehicle_id", "event_date").agg(
        F.max_by(F.struct("soc_pct", "state_of_health_pct", "energy_kwh", "cumulative_distance_km"),
                 _order()).alias("r"))
    sess = pings.where(F.col("charge_session_id").isNotNull()).groupBy("vehicle_id", "charge_session_id").agg(
        F.min("event_date").alias("event_date"), F.max(F.col("charge_power_kw") >= fast_kw).alias("_fast"))
    per_day = sess.groupBy("vehicle_id", "event_date").agg(
        F.count(F.lit(1)).alias("sessions_day"), F.count_if(F.col("_fast")).alias("fast_sessions_day"))
    df = last.join(per_day, ["vehicle_id", "event_date"], "left").join(
        vehicles.select("vehicle_id", "battery_capacity_kwh"), "vehicle_id", "left")
    w = Window.partitionBy("vehicle_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    s_day = F.coalesce("sessions_day", F.lit(0))
    f_day = F.coalesce("fast_sessions_day", F.lit(0))
    return df.select(
        "vehicle_id", F.col("event_date").alias("date"),
        F.col("r.soc_pct").alias("end_of_day_soc_pct"), F.col("r.state_of_health_pct").alias("state_of_health_pct"),
        F.col("r.energy_kwh").alias("cumulative_energy_kwh"),
        F.col("r.cumulative_distance_km").alias("cumulative_distance_km"),
        F.when(F.col("battery_capacity_kwh") != 0, F.col("r.energy_kwh") / F.col("battery_capacity_kwh"))
        .alias("full_cycle_equivalents"),
        s_day.cast("long").alias("sessions_day"), f_day.cast("long").alias("fast_sessions_day"),
        F.sum(s_day).over(w).cast("long").alias("charge_sessions_total"),
        F.sum(f_day).over(w).cast("long").alias("fast_charge_sessions_total"),
    )


def daily_history(rollup: DataFrame, pings: DataFrame) -> DataFrame:
    """Daily history from the stored rollup and the pings; ping days win, seams flagged.

    The per-vehicle window runs over daily rows (one per vehicle and day),
    which are bounded by the number of days, not by ping volume.
    """
    from_pings = pings.groupBy("vehicle_id", F.col("event_date").alias("date")).agg(
        F.max_by(F.struct("soc_pct", "state_of_health_pct", "energy_kwh", "cumulative_distance_km"),
                 _order()).alias("r")).select(
        "vehicle_id", "date", F.lit("pings").alias("origin"),
        F.col("r.soc_pct").alias("end_of_day_soc_pct"), F.col("r.state_of_health_pct").alias("state_of_health_pct"),
        F.col("r.energy_kwh").alias("cumulative_energy_kwh"), F.col("r.cumulative_distance_km").alias("cumulative_distance_km"))
    from_rollup = rollup.groupBy("vehicle_id", "date").agg(
        F.max_by(F.struct("end_of_day_soc_pct", "state_of_health_pct", "cumulative_energy_kwh", "cumulative_distance_km"),
                 F.struct(F.coalesce("cumulative_distance_km", F.lit(float("-inf"))),
                          F.coalesce("state_of_health_pct", F.lit(float("-inf"))),
                          F.coalesce("cumulative_energy_kwh", F.lit(float("-inf"))),
                          F.coalesce("end_of_day_soc_pct", F.lit(float("-inf"))))).alias("r")).select(
        "vehicle_id", "date", F.lit("rollup").alias("origin"), "r.*")
    both = from_pings.unionByName(from_rollup)
    pick = both.groupBy("vehicle_id", "date").agg(
        F.min_by(F.struct("origin", "end_of_day_soc_pct", "state_of_health_pct", "cumulative_energy_kwh",
                          "cumulative_distance_km"), F.col("origin") != "pings").alias("r")).select(
        "vehicle_id", "date", "r.*")
    w = Window.partitionBy("vehicle_id").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev_km = F.lag("cumulative_distance_km").over(w)
    prev_kwh = F.lag("cumulative_energy_kwh").over(w)
    def fall(c, p):
        return F.coalesce(F.col(c) < p, F.lit(False))
    return pick.select(
        "vehicle_id", "date", "origin", "end_of_day_soc_pct", "state_of_health_pct", "cumulative_energy_kwh",
        "cumulative_distance_km",
        F.coalesce(prev_date.isNotNull() & (F.date_add(prev_date, 1) != F.col("date")), F.lit(False)).alias("gap_before"),
        (fall("cumulative_distance_km", prev_km) | fall("cumulative_energy_kwh", prev_kwh)).alias("counter_fall"),
    )


def ols_slope(y: str, x):
    """Least-squares slope of y on x (null with fewer than two distinct x)."""
    return F.when(F.count_distinct(x) >= 2, F.regr_slope(F.col(y), x))


def soh_trend(history: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Health slope per day and per full cycle, and days until 80 % health."""
    h = history.where(F.col("state_of_health_pct").isNotNull()).join(
        vehicles.select("vehicle_id", "battery_capacity_kwh"), "vehicle_id", "left")
    day = F.unix_date("date").cast("double")
    cycles = F.when(F.col("battery_capacity_kwh") != 0, F.col("cumulative_energy_kwh") / F.col("battery_capacity_kwh"))
    h = h.withColumn("_x", day).withColumn("_c", cycles)
    out = h.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        ols_slope("state_of_health_pct", F.col("_x")).alias("slope_per_day"),
        F.regr_intercept(F.col("state_of_health_pct"), F.col("_x")).alias("_icpt"),
        F.when(F.count_distinct(F.when(F.col("_c").isNotNull(), F.col("_c"))) >= 2,
               F.regr_slope(F.when(F.col("_c").isNotNull(), F.col("state_of_health_pct")), F.col("_c")))
        .alias("slope_per_cycle"),
        F.max("_x").alias("_last_x"),
    )
    fitted = F.col("_icpt") + F.col("slope_per_day") * F.col("_last_x")
    days = F.when(fitted <= 80, F.lit(0.0)).when(F.col("slope_per_day") < 0, (80 - fitted) / F.col("slope_per_day"))
    return out.select("vehicle_id", "n_days", "slope_per_day", "slope_per_cycle", days.alias("days_to_80"))


def battery_wear(rollup: DataFrame, deltas: DataFrame, vehicles: DataFrame, specs: DataFrame,
                 loss=P.SOH_LOSS_OVER_CYCLE_LIFE, fast_factor=P.FAST_CHARGE_WEAR, floor=P.SOH_FLOOR_PCT) -> DataFrame:
    """Daily fade from throughput, cycle life, fast charging and calendar ageing; floored health."""
    tp = deltas.groupBy("vehicle_id", F.col("event_date").alias("date")).agg(
        F.coalesce(F.sum("d_kwh"), F.lit(0.0)).alias("throughput_kwh"))
    v = with_chemistry(vehicles, specs).select("vehicle_id", "battery_capacity_kwh", "cycle_life",
                                                 "degradation_rate", "initial_state_of_health_pct")
    df = rollup.select("vehicle_id", "date", "fast_sessions_day").join(tp, ["vehicle_id", "date"], "left") \
               .join(v, "vehicle_id", "left")
    fast = F.col("fast_sessions_day") > 0
    cap = F.col("battery_capacity_kwh")
    fade = F.when(cap.isNotNull() & (cap != 0),
                  F.col("throughput_kwh") / cap * loss / F.col("cycle_life")
                  * F.when(fast, F.lit(fast_factor)).otherwise(F.lit(1.0)) + F.col("degradation_rate"))
    df = df.withColumn("fade", fade)
    w = Window.partitionBy("vehicle_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    soh = F.greatest(F.lit(floor), F.col("initial_state_of_health_pct") - F.sum("fade").over(w))
    return df.select("vehicle_id", "date", "throughput_kwh", fast.alias("fast_day"), "fade",
                     F.when(F.col("fade").isNotNull(), soh).alias("soh_model"))


def _prev_readings(df: DataFrame) -> DataFrame:
    return with_previous(df, ["soc_pct", "state_of_health_pct", "battery_temp_c"], prefix="p_")


def soc_balance(states_deltas: DataFrame, vehicles: DataFrame, efficiency=P.CHARGE_EFFICIENCY,
                taper_above=P.TAPER_ABOVE_PCT, taper=P.TAPER_FACTOR) -> DataFrame:
    """Observed minus expected charge from the previous ping and the activity since."""
    df = _prev_readings(states_deltas).where(F.col("prev_ts").isNotNull())
    df = df.join(vehicles.select("vehicle_id", "battery_capacity_kwh"), "vehicle_id", "left")
    usable = F.col("battery_capacity_kwh") * F.col("p_state_of_health_pct") / 100.0
    hours = F.col("elapsed_s") / 3600.0
    tp = F.when(F.col("p_soc_pct") >= taper_above, F.lit(taper)).otherwise(F.lit(1.0))
    prev = F.col("p_soc_pct")
    expected = (
        F.when(F.col("activity") == "en_route",
               F.when(usable != 0, greatest_known(F.lit(0.0), prev - 100.0 * F.col("d_kwh") / usable)))
        .when(F.col("activity") == "charging",
              F.when(usable != 0, least_known(F.lit(100.0), prev + 100.0 * F.col("charge_power_kw") * hours * tp
                                          * efficiency / usable)))
        .otherwise(prev)
    )
    return df.select("event_id", "vehicle_id", "ts", "activity", expected.alias("expected_soc"),
                     (F.col("soc_pct") - expected).alias("residual"))


def thermal_residual(states_deltas: DataFrame, taper_above=P.TAPER_ABOVE_PCT, taper=P.TAPER_FACTOR) -> DataFrame:
    """Observed minus expected battery temperature from the previous ping and the activity since."""
    df = _prev_readings(states_deltas).where(F.col("prev_ts").isNotNull())
    t = F.col("p_battery_temp_c")
    hours = F.col("elapsed_s") / 3600.0
    tp = F.when(F.col("p_soc_pct") >= taper_above, F.lit(taper)).when(F.col("p_soc_pct").isNotNull(), F.lit(1.0))
    expected = (
        F.when(F.col("activity") == "charging", least_known(F.lit(P.CHARGE_TEMP_CAP_C), t + P.CHARGE_HEAT_C_PER_H * hours * tp))
        .when(F.col("activity") == "idle", t + (P.IDLE_TARGET_C - t) * least_known(hours, F.lit(1.0)) * P.IDLE_RELAX_PER_H)
        .otherwise(least_known(F.lit(P.DRIVE_TEMP_CAP_C), t + P.DRIVE_HEAT_C_PER_KWH * F.col("d_kwh")))
    )
    return df.select("event_id", "vehicle_id", "ts", "activity", expected.alias("expected_temp_c"),
                     (F.col("battery_temp_c") - expected).alias("residual"))


def charge_time_estimate(latest: DataFrame, vehicles: DataFrame, chargers: DataFrame,
                         target=P.CHARGE_TARGET_PCT, taper_above=P.TAPER_ABOVE_PCT, taper=P.TAPER_FACTOR,
                         efficiency=P.CHARGE_EFFICIENCY) -> DataFrame:
    """Hours and pack energy to charge to the target on the selected charger, slower above the taper."""
    df = latest.select("vehicle_id", "soc_pct", "state_of_health_pct").join(
        vehicles.select("vehicle_id", "battery_capacity_kwh"), "vehicle_id", "left").join(
        chargers.select("vehicle_id", "power_kw"), "vehicle_id", "left")
    s = F.col("soc_pct")
    usable = F.col("battery_capacity_kwh") * F.col("state_of_health_pct") / 100.0
    p = F.col("power_kw")
    pack = usable * greatest_known(target - s, F.lit(0.0)) / 100.0
    hours = F.when(s < target,
                   usable * greatest_known(taper_above - s, F.lit(0.0)) / 100.0 / (p * efficiency)
                   + usable * (target - greatest_known(s, F.lit(taper_above))) / 100.0 / (p * efficiency * taper)
                   ).when(s.isNotNull(), F.lit(0.0))
    return df.select("vehicle_id", "soc_pct", "power_kw", pack.alias("pack_kwh"),
                     F.when(usable.isNotNull() & p.isNotNull(), hours).alias("hours"))


