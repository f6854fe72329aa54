"""Legs that will miss their promised arrival, judged from distance left and nominal speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.operators.state import attach_leg

WARNING_COLUMNS = ("dispatch_id", "vehicle_id", "warned_at", "km_left", "projected_arrival_at", "promised_arrival_at")


def delay_warnings(pings: DataFrame, ledger: DataFrame, highway_kmh: float = P.HIGHWAY_KMH,
                   loop_kmh: float = P.URBAN_LOOP_KMH) -> DataFrame:
    """One row per leg at risk, from its first driving ping whose projected arrival is after the promise.

    The distance done on a leg counts from its first driving ping; what is left of the planned distance is driven at
    ``highway_kmh``, or at ``loop_kmh`` on legs that end where they began. Legs without a promise or pings give no row.
    """
    driving = attach_leg(pings, ledger, ["route_id", "cumulative_distance_km"]).where(
        "dispatch_id is not null and route_id is not null and cumulative_distance_km is not null")
    legs = ledger.where("promised_arrival_at is not null").select(
        "dispatch_id", "planned_distance_km", "promised_arrival_at",
        F.when(F.col("origin_depot_id") == F.col("dest_depot_id"), loop_kmh).otherwise(highway_kmh).alias("_kmh"))
    order = F.struct("ts", "event_id")
    start = driving.groupBy("dispatch_id").agg(F.min_by("cumulative_distance_km", order).alias("_start_km")).join(legs, "dispatch_id")
    planned = F.col("planned_distance_km").cast("double")
    left = F.greatest(F.lit(0.0), F.least(planned, planned - (F.col("cumulative_distance_km") - F.col("_start_km"))))
    at_risk = driving.join(start, "dispatch_id").withColumn("km_left", left).withColumn(
        "projected_arrival_at", F.timestamp_seconds(F.unix_seconds("ts") + F.round(F.col("km_left") / F.col("_kmh") * 3600).cast("long")))
    first = at_risk.where("projected_arrival_at > promised_arrival_at").groupBy("dispatch_id", "promised_arrival_at").agg(
        F.min_by(F.struct("vehicle_id", F.col("ts").alias("warned_at"), "km_left", "projected_arrival_at"), order).alias("_w"))
    return first.select("dispatch_id", "promised_arrival_at", "_w.*").select(*WARNING_COLUMNS)
