"""Logged arrivals against what GPS shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlane.functions.geo import haversine_km
from voltlane.functions.timecols import hour_floor
from voltlane.operators.sequence import with_carry_forward


def _near(depot: str, radius_km: float) -> Column:
    """Whether a ping is at the depot; unknown if the depot's place is."""
    lat, lon = F.col(f"{depot}.latitude"), F.col(f"{depot}.longitude")
    return F.when(lat.isNotNull() & lon.isNotNull(), haversine_km(F.col("latitude"), F.col("longitude"), lat, lon) <= radius_km)


def sightings(pings: DataFrame, legs: DataFrame, depots: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """When each leg's vehicle was first seen away from its origin (``left_ts``) and, from then on, at its destination (``seen_ts``).

    A leg's pings run from its dispatch until just before the vehicle's next later dispatch; legs dispatched together share
    them. Pings without a position, or at (0, 0), are passed over. Legs never seen to leave, or from a depot without a known place, have no row.
    """
    places = F.broadcast(depots.select("depot_id", F.struct("latitude", "longitude").alias("place")))
    routes = legs.where("dispatched_at is not null")
    for end in ("origin", "dest"):
        routes = routes.join(places.select(F.col("depot_id").alias(f"{end}_depot_id"), F.col("place").alias(end)), f"{end}_depot_id", "left")
    started = routes.groupBy("vehicle_id", F.col("dispatched_at").alias("ts")).agg(
        F.collect_list(F.struct("dispatch_id", "origin", "dest")).alias("_legs")).withColumns({"event_hour": hour_floor(F.col("ts")), "_kind": F.lit(0)})
    fixes = pings.where("latitude is not null and longitude is not null and (latitude != 0 or longitude != 0)").select(
        "vehicle_id", "event_hour", "ts", "event_id", "latitude", "longitude", F.lit(1).alias("_kind"))
    both = with_carry_forward(fixes.unionByName(started, allowMissingColumns=True), F.col("_legs"), "_on", order=("ts", "_kind", "event_id"))
    seen = both.where("_kind = 1").select("ts", "event_id", "latitude", "longitude", F.explode("_on").alias("leg")).select(
        "leg.dispatch_id", F.struct("ts", "event_id").alias("at"), (~_near("leg.origin", radius_km)).alias("away"), _near("leg.dest", radius_km).alias("there"))
    firsts = seen.where("away").groupBy("dispatch_id").agg(F.min("at").alias("left"), F.min(F.when(F.col("there"), F.col("at"))).alias("seen"))
    # Only where both depots are one place, or close together, can a ping be at the destination without being away.
    back = seen.where("there and not away").join(firsts.select("dispatch_id", "left"), "dispatch_id").where("at > left").groupBy("dispatch_id").agg(
        F.min("at").alias("back"))
    return firsts.join(back, "dispatch_id", "left").select("dispatch_id", F.col("left.ts").alias("left_ts"), F.least("seen", "back")["ts"].alias("seen_ts"))


def arrival_audit(pings: DataFrame, legs: DataFrame, depots: DataFrame, radius_km: float = 1.0, tolerance_s: int = 300) -> DataFrame:
    """Each leg's logged arrival against its :func:`sightings`, with a ``finding``.

    ``open``: neither logged nor seen; ``unlogged``: only seen; ``unseen``: only logged; ``differs``: more than ``tolerance_s``
    apart; else ``agrees``.
    """
    logged, seen = F.col("actual_arrival_at"), F.col("seen_ts")
    gap = F.unix_seconds(logged) - F.unix_seconds(seen)
    finding = (F.when(logged.isNull() & seen.isNull(), "open").when(logged.isNull(), "unlogged").when(seen.isNull(), "unseen")
               .when(F.abs(gap) > tolerance_s, "differs").otherwise("agrees"))
    return legs.join(sightings(pings, legs, depots, radius_km), "dispatch_id", "left").select(
        "dispatch_id", "vehicle_id", "left_ts", "seen_ts", "actual_arrival_at", gap.alias("gap_s"), "delivered_on_time",
        (seen <= F.col("promised_arrival_at")).alias("seen_on_time"), finding.alias("finding"))
