"""Charging sessions and driving runs rebuilt from pings (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.nulls import greatest_known
from voltlane.functions.timecols import seconds_between, utc_date
from voltlane.operators.numbering import dense_position
from voltlane.operators.sequence import with_next, with_previous, with_runs

def _order():
    return F.struct("ts", "event_id")


def charge_sessions(pings: DataFrame, vehicles: DataFrame, efficiency: float = P.CHARGE_EFFICIENCY,
                    fast_kw: float = P.FAST_CHARGE_KW) -> DataFrame:
    """One row per run of consecutive pings with one non-null ``charge_session_id``.

    The run ends at the first ping after it (the stop message carries no
    session id), else at its last ping.
    """
    df = pings.select("vehicle_id", "event_hour", "ts", "event_id", "charge_session_id", "charge_power_kw",
                      "soc_pct", "state_of_health_pct")
    df = with_next(df, ["ts", "soc_pct"])
    df = with_runs(df, "charge_session_id").where(F.col("run_key").isNotNull())
    runs = df.groupBy("vehicle_id", "run_key").agg(
        F.first("charge_session_id").alias("session_id"),
        F.min("ts").alias("start_ts"),
        F.max("charge_power_kw").alias("power_kw"),
        F.min_by(F.struct("soc_pct", "state_of_health_pct"), _order()).alias("_first"),
        F.max_by(F.struct("ts", "soc_pct", "next_ts", "next_soc_pct"), _order()).alias("_last"),
    )
    has_next = F.col("_last.next_ts").isNotNull()
    runs = runs.select(
        "vehicle_id", "session_id", "start_ts",
        F.when(has_next, F.col("_last.next_ts")).otherwise(F.col("_last.ts")).alias("end_ts"),
        "power_kw",
        (F.when(has_next, F.col("_last.next_soc_pct")).otherwise(F.col("_last.soc_pct"))
         - F.col("_first.soc_pct")).alias("soc_gain"),
        F.col("_first.state_of_health_pct").alias("_soh"),
    )
    cap = vehicles.select("vehicle_id", "battery_capacity_kwh")
    runs = runs.join(cap, "vehicle_id", "left")
    usable = F.col("battery_capacity_kwh") * F.col("_soh") / 100.0
    pack = greatest_known(F.col("soc_gain"), F.lit(0.0)) * usable / 100.0
    return runs.select(
        "vehicle_id", "session_id", "start_ts", "end_ts", "power_kw", "soc_gain",
        pack.alias("pack_kwh"), (pack / efficiency).alias("grid_kwh"),
        (F.col("power_kw") >= fast_kw).alias("is_fast"),
    )


def trip_segments(pings: DataFrame) -> DataFrame:
    """One row per run of consecutive pings with one non-null ``route_id``.

    The run ends at the first ping after it (arrival messages carry no route),
    else at its last ping. ``first_event_id`` names the run's first ping and
    ``arrival_soc_pct`` is the charge at the run's end ping.
    """
    df = pings.select("vehicle_id", "event_hour", "ts", "event_id", "route_id", "driver_id",
                      "cargo_weight_kg", "cumulative_distance_km", "energy_kwh", "soc_pct")
    df = with_next(df, ["ts", "cumulative_distance_km", "energy_kwh", "soc_pct"])
    df = with_runs(df, "route_id").where(F.col("run_key").isNotNull())
    trips = df.groupBy("vehicle_id", "run_key").agg(
        F.first("route_id").alias("route_id"),
        F.min("ts").alias("start_ts"),
        F.min_by(F.struct("event_id", "driver_id", "cumulative_distance_km", "energy_kwh"), _order()).alias("_first"),
        F.max_by(F.struct("ts", "cumulative_distance_km", "energy_kwh", "soc_pct", "next_ts",
                          "next_cumulative_distance_km", "next_energy_kwh", "next_soc_pct"), _order()).alias("_last"),
        F.max("cargo_weight_kg").alias("cargo_kg"),
    )
    has_next = F.col("_last.next_ts").isNotNull()
    def end(c):
        return F.when(has_next, F.col("_last.next_" + c)).otherwise(F.col("_last." + c))
    def diff(c):
        return F.when(end(c) - F.col("_first." + c) >= 0, end(c) - F.col("_first." + c))
    trips = trips.select(
        "vehicle_id", "start_ts",
        F.when(has_next, F.col("_last.next_ts")).otherwise(F.col("_last.ts")).alias("end_ts"),
        "route_id", F.col("_first.driver_id").alias("driver_id"), "cargo_kg",
        (F.col("cargo_kg") == 0).alias("is_empty"),
        diff("cumulative_distance_km").alias("km"), diff("energy_kwh").alias("kwh"),
        F.col("_first.event_id").alias("first_event_id"), end("soc_pct").alias("arrival_soc_pct"),
    )
    trips = trips.withColumn("_day", utc_date(F.col("start_ts"))).withColumn("_id", F.lit(0))
    trips = with_previous(trips, ["end_ts"], bucket="_day", order=("start_ts", "_id"))
    return trips.select(
        "vehicle_id", "start_ts", "end_ts", "route_id", "driver_id", "cargo_kg", "is_empty", "km", "kwh",
        seconds_between(F.col("start_ts"), F.col("prev_end_ts")).alias("dwell_before_s"), "first_event_id",
        "arrival_soc_pct",
    )


def driver_hours(trips: DataFrame) -> DataFrame:
    """Per driver and UTC day, the seconds covered by trips, and by trips of two or more vehicles at once.

    Trips are split at midnight and turned into marks where driving begins (+1) and ends (-1). A first sweep joins the
    overlapping trips of one vehicle, a second counts the vehicles driven at each time. Both run over one driver's day.
    """
    t = trips.where("driver_id is not null and end_ts > start_ts").select(
        "driver_id", "vehicle_id", F.unix_seconds("start_ts").alias("_from"), F.unix_seconds("end_ts").alias("_to"))
    t = t.where("_to > _from").withColumn("_day", F.explode(F.sequence(F.floor(F.col("_from") / 86400), F.floor((F.col("_to") - 1) / 86400))))
    marks = t.select("driver_id", "vehicle_id", "_day", F.explode(F.array(
        F.struct(F.greatest("_from", F.col("_day") * 86400).alias("_at"), F.lit(1).alias("_step")),
        F.struct(F.least("_to", (F.col("_day") + 1) * 86400).alias("_at"), F.lit(-1).alias("_step")))).alias("_m")).select("*", "_m.*")
    day = ["driver_id", "_day"]
    by_vehicle = Window.partitionBy(*day, "vehicle_id").orderBy("_at")
    driven = marks.groupBy(*day, "vehicle_id", "_at").agg(F.sum("_step").alias("_step")).withColumn(
        "_on", (F.sum("_step").over(by_vehicle) > 0).cast("int"))
    turns = driven.withColumn("_turn", F.col("_on") - F.coalesce(F.lag("_on").over(by_vehicle), F.lit(0)))
    by_day = Window.partitionBy(*day).orderBy("_at")
    spans = turns.groupBy(*day, "_at").agg(F.sum("_turn").alias("_turn"), F.collect_set("vehicle_id").alias("_seen")).select(
        *day, "_seen", F.sum("_turn").over(by_day).alias("_vehicles"), (F.lead("_at").over(by_day) - F.col("_at")).alias("_s"))

    def seconds(least):
        return F.sum(F.when(F.col("_vehicles") >= least, F.col("_s")).otherwise(0)).cast("long")
    return spans.groupBy(*day).agg(seconds(1).alias("driving_s"), seconds(2).alias("double_booked_s"),
                                   F.size(F.array_distinct(F.flatten(F.collect_list("_seen")))).cast("long").alias("vehicles")).select(
        "driver_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("date"), "driving_s", "double_booked_s", "vehicles")


def sequence_ids(sessions: DataFrame, start: int = 0, prefix: str = "CHG-") -> DataFrame:
    """Dense ids in (start_ts, vehicle_id, session_id) order, continuing after ``start``."""
    s = sessions.select("vehicle_id", "session_id", "start_ts")
    numbered = dense_position(s, ["start_ts", "vehicle_id", "session_id"], "_n")
    return numbered.select("vehicle_id", "session_id", "start_ts",
                           F.concat(F.lit(prefix), F.format_string("%07d", F.col("_n") + F.lit(start))).alias("new_id"))
