"""Jobs over charging, driving runs and battery health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane import params as P

from voltlane.operators import activity, battery, billing, grid, metrics, series, sessions, state, weather
from voltlane.operators.dimensions import charger_selection as select_charger
from voltlane.operators.dimensions import vehicle_dimension
from voltlane.operators.ledger import current_ledger
from voltlane.plans.inputs import Inputs
from voltlane.sources import mapping
from voltlane.sources.sinks import write_table


def _vehicles(inp: Inputs) -> DataFrame:
    return vehicle_dimension(inp.table("trucks"), inp.table("pods"))


def charge_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per charging run rebuilt from the pings."""
    inp = Inputs(spark, root)
    return sessions.charge_sessions(inp.pings(), _vehicles(inp))


def trip_segments(spark: SparkSession, root: str) -> DataFrame:
    """One row per driving run rebuilt from the pings."""
    return sessions.trip_segments(Inputs(spark, root).pings()).drop("first_event_id", "arrival_soc_pct")


def sequence_ids(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    """Dense time-ordered CHG- identifiers for charging sessions, continuing after ``start``."""
    inp = Inputs(spark, root)
    return sessions.sequence_ids(sessions.charge_sessions(inp.pings(), _vehicles(inp)), start)


def fast_charge_share(spark: SparkSession, root: str) -> DataFrame:
    """Fast-charging share by count and energy per family and maker."""
    inp = Inputs(spark, root)
    pings = inp.pings()
    s = sessions.charge_sessions(pings, _vehicles(inp))
    return metrics.fast_charge_share(s, metrics.vehicle_profile(pings))


def charging_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost and CO2 per charging session, energy spread over the clock hours spanned."""
    inp = Inputs(spark, root)
    v = _vehicles(inp)
    s = sessions.charge_sessions(inp.pings(), v)
    return grid.charging_cost(s, v, mapping.depots(inp.mapping), mapping.tariffs(inp.mapping), inp.table("grid_hourly"))


def customer_energy_bill(spark: SparkSession, root: str) -> DataFrame:
    """What the electricity behind each customer's freight cost: every charging session split over the legs whose energy it replaced."""
    inp = Inputs(spark, root)
    legs = current_ledger(inp.table("shipment_ledger"), inp.table("shipment_changes"))
    return billing.customer_energy_bill(charging_cost(spark, root), series.counter_deltas(inp.pings()), legs)


def depot_charging_peak(spark: SparkSession, root: str) -> DataFrame:
    """Peak simultaneous charging sessions per home depot and day."""
    inp = Inputs(spark, root)
    v = _vehicles(inp)
    return metrics.depot_charging_peak(sessions.charge_sessions(inp.pings(), v), v, mapping.depots(inp.mapping))


def daily_vehicle_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day: last readings, full cycles and charging-session counts."""
    inp = Inputs(spark, root)
    return battery.daily_vehicle_rollup(inp.pings(), _vehicles(inp))


def _history(inp: Inputs) -> DataFrame:
    return battery.daily_history(inp.table("daily_rollup"), inp.pings())


def daily_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Daily history from the stored rollup and the pings, written partitioned by date."""
    out = write_table(_history(Inputs(spark, root)), "daily_history", ["date"])
    return out.select("vehicle_id", "date", "origin", "end_of_day_soc_pct", "state_of_health_pct",
                      "cumulative_energy_kwh", "cumulative_distance_km", "gap_before", "counter_fall")


def soh_trend(spark: SparkSession, root: str) -> DataFrame:
    """Health trend per day and per cycle, and days until 80 % health."""
    inp = Inputs(spark, root)
    return battery.soh_trend(_history(inp), _vehicles(inp))


def battery_wear(spark: SparkSession, root: str) -> DataFrame:
    """Modelled daily fade and floored health."""
    inp = Inputs(spark, root)
    pings = inp.pings()
    v = _vehicles(inp)
    rollup = battery.daily_vehicle_rollup(pings, v)
    return battery.battery_wear(rollup, series.counter_deltas(pings), v, mapping.battery_specs(inp.mapping))


def asset_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: latest health, its daily trend, charging habits and latching fault reports."""
    inp = Inputs(spark, root)
    pings = inp.pings()
    last = state.last_ping(pings, ["state_of_health_pct"]).select(
        "vehicle_id", F.col("ts").alias("last_ts"), F.col("state_of_health_pct").alias("last_soh_pct"))
    trend = battery.soh_trend(_history(inp), _vehicles(inp)).select(
        "vehicle_id", F.col("slope_per_day").alias("soh_slope_per_day"))
    sess = pings.where(F.col("charge_session_id").isNotNull()).groupBy("vehicle_id", "charge_session_id").agg(
        F.max(F.col("charge_power_kw") >= P.FAST_CHARGE_KW).alias("_fast"))
    habits = sess.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("charge_sessions"),
                                            F.count_if(F.col("_fast")).alias("fast_sessions"))
    latch = pings.select("vehicle_id", "ts", F.explode("alert_codes").alias("code")).where(
        F.col("code").isin(*P.LATCHING_CODES)).distinct().groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("latch_reports"))
    out = last.join(trend, "vehicle_id", "left").join(habits, "vehicle_id", "left").join(latch, "vehicle_id", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select("vehicle_id", "last_ts", "last_soh_pct", "soh_slope_per_day", z("charge_sessions"),
                      z("fast_sessions"), z("latch_reports"))


def _states_deltas(inp: Inputs) -> DataFrame:
    return series.counter_deltas(activity.activity_states(inp.pings()))


def soc_balance(spark: SparkSession, root: str) -> DataFrame:
    """Observed minus expected charge per ping."""
    inp = Inputs(spark, root)
    return battery.soc_balance(_states_deltas(inp), _vehicles(inp))


def thermal_residual(spark: SparkSession, root: str) -> DataFrame:
    """Observed minus expected battery temperature per ping."""
    return battery.thermal_residual(_states_deltas(Inputs(spark, root)))


def charger_selection(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's charger type at its home depot."""
    inp = Inputs(spark, root)
    m = inp.mapping
    return select_charger(_vehicles(inp), mapping.depots(m), mapping.battery_specs(m), mapping.charger_types(m))


def charge_time_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Hours and energy to charge each vehicle's latest state to 90 % on its charger."""
    inp = Inputs(spark, root)
    m = inp.mapping
    v = _vehicles(inp)
    chargers = select_charger(v, mapping.depots(m), mapping.battery_specs(m), mapping.charger_types(m))
    latest = state.last_ping(inp.pings(), ["soc_pct", "state_of_health_pct"])
    return battery.charge_time_estimate(latest, v, chargers)


def trips_with_weather(inp: Inputs, trips: DataFrame) -> DataFrame:
    """Driving runs with the weather at departure, joined to the runs themselves rather than to every ping."""
    m = inp.mapping
    return weather.with_weather(trips, mapping.routes(m), mapping.depots(m), _vehicles(inp), inp.table("weather_hourly"),
                                mapping.weather_factors(m), at="start_ts")


def route_weather_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Energy per km of driving runs by route and departure weather."""
    inp = Inputs(spark, root)
    return metrics.route_weather_efficiency(trips_with_weather(inp, sessions.trip_segments(inp.pings())))



def charging_window_savings(spark: SparkSession, root: str) -> DataFrame:
    """What each charging session would have saved in the cheapest equally long window of its stay."""
    inp = Inputs(spark, root)
    pings, v = inp.pings(), _vehicles(inp)
    return grid.charging_window_savings(sessions.charge_sessions(pings, v), sessions.trip_segments(pings), pings, v,
                                        mapping.depots(inp.mapping), mapping.tariffs(inp.mapping))


def driver_hours(spark: SparkSession, root: str) -> DataFrame:
    """Driving time per driver and day, and time booked on several vehicles at once."""
    return sessions.driver_hours(sessions.trip_segments(Inputs(spark, root).pings()))


def depot_energy_demand(spark: SparkSession, root: str) -> DataFrame:
    """Hourly grid energy drawn per home depot by charging, against installed charger power."""
    inp = Inputs(spark, root)
    v = _vehicles(inp)
    return grid.depot_energy_demand(sessions.charge_sessions(inp.pings(), v), v, mapping.depots(inp.mapping))


def arrival_soc_margin(spark: SparkSession, root: str) -> DataFrame:
    """Charge left on arrival of driving runs per route and departure weather, against the charge floor."""
    inp = Inputs(spark, root)
    return metrics.arrival_soc_margin(trips_with_weather(inp, sessions.trip_segments(inp.pings())))
