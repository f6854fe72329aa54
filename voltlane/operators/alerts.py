"""Alerts: normalised alert rows, threshold alerts, fault episodes and heartbeat suppression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.timecols import hour_floor
from voltlane.operators.sequence import greedy_thin, with_carry_forward, with_previous


def alert_class(code):
    return (F.when(code.isin(*P.MOMENTARY_CODES), "momentary")
            .when(code.isin(*P.LATCHING_CODES), "latching")
            .when(code.isin(*P.THRESHOLD_CODES), "threshold").otherwise("unknown"))


def alert_events(pings: DataFrame) -> DataFrame:
    """One row per distinct (vehicle_id, ts, code) with its class; null codes skipped."""
    df = pings.select("vehicle_id", "ts", F.explode("alert_codes").alias("code")).where(F.col("code").isNotNull())
    return df.distinct().withColumn("alert_class", alert_class(F.col("code")))


def threshold_alerts(pings: DataFrame, rules=P.THRESHOLD_RULES) -> DataFrame:
    """Low-charge and cold-battery alerts, one row per (event_id, code) whose rule holds."""
    hits = F.array(*[
        F.when(F.col(col) < bound, F.struct(F.lit(code).alias("code"), F.lit(sev).alias("severity")))
        for code, col, bound, sev in rules
    ])
    return pings.select("event_id", "vehicle_id", "ts", F.inline(F.array_compact(hits))).select(
        "event_id", "code", "vehicle_id", "ts", "severity")


def fault_episodes(events: DataFrame, gap_s: int = P.EPISODE_GAP_S) -> DataFrame:
    """Episodes of latching codes (a repeat within ``gap_s`` joins); each momentary alert is one."""
    key = ("vehicle_id", "code")
    lat = events.where(F.col("alert_class") == "latching").withColumn("event_hour", hour_floor(F.col("ts")))
    lat = with_previous(lat, ["ts"], key=key, order=("ts",))
    start = F.col("prev_ts").isNull() | ((F.unix_seconds("ts") - F.unix_seconds("prev_ts")) > gap_s)
    lat = with_carry_forward(lat, F.when(start, F.col("ts")), "onset_ts", key=key, order=("ts",))
    ep = lat.groupBy("vehicle_id", "code", "onset_ts").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("reports"), F.lit("latching").alias("alert_class"))
    mom = events.where(F.col("alert_class") == "momentary").select(
        "vehicle_id", "code", F.col("ts").alias("onset_ts"), F.col("ts").alias("last_ts"),
        F.lit(1).cast("long").alias("reports"), F.lit("momentary").alias("alert_class"))
    return ep.unionByName(mom)


def latching_with_onset(events: DataFrame, gap_s: int = P.EPISODE_GAP_S) -> DataFrame:
    """Latching reports with the onset of the episode they belong to."""
    key = ("vehicle_id", "code")
    lat = events.where(F.col("alert_class") == "latching").withColumn("event_hour", hour_floor(F.col("ts")))
    lat = with_previous(lat, ["ts"], key=key, order=("ts",))
    start = F.col("prev_ts").isNull() | ((F.unix_seconds("ts") - F.unix_seconds("prev_ts")) > gap_s)
    lat = with_carry_forward(lat, F.when(start, F.col("ts")), "episode_onset_ts", key=key, order=("ts",))
    return lat.select("vehicle_id", "code", "ts", "episode_onset_ts", "event_hour")


def heartbeat_suppress(events: DataFrame, every_s: int = P.HEARTBEAT_EVERY_S,
                       gap_s: int = P.EPISODE_GAP_S) -> DataFrame:
    """Keep each episode's first report, then reports at least ``every_s`` after the last kept one."""
    rep = latching_with_onset(events, gap_s).withColumn("_tb", F.unix_micros("ts"))
    kept = greedy_thin(rep, ["vehicle_id", "code", "episode_onset_ts"], "ts", "_tb", every_s)
    return kept.select("vehicle_id", "code", "ts", "episode_onset_ts")
