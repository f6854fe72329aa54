"""Charging costs passed on to the customers whose freight used the energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlane.operators.sequence import with_carry_forward, with_previous
from voltlane.operators.state import attach_leg

AMOUNTS = ("grid_kwh", "cost_sek", "co2_g")


def energy_use(deltas: DataFrame, legs: DataFrame) -> DataFrame:
    """Pings that used energy (``d_kwh`` above 0), with the customer of their leg.

    A ping outside any leg counts for the leg of the vehicle's ping before, during which the energy was used.
    """
    on_leg = attach_leg(deltas, legs, ["d_kwh"]).withColumn("_leg", F.when(F.col("dispatch_id").isNotNull(), F.struct("customer_id")))
    return with_previous(on_leg, ["_leg"]).where("d_kwh > 0").select(
        "vehicle_id", "ts", "event_id", "d_kwh", F.coalesce("_leg", "prev__leg")["customer_id"].alias("customer_id"))


def replaced_by(use: DataFrame, sessions: DataFrame) -> DataFrame:
    """Energy ``driven_kwh`` that each charging session replaced, per customer.

    That is what the vehicle used since the start of its session before. Of sessions that start together, the first by
    ``session_id`` replaces all. Both tables are walked back in time, hour by hour, so the session last seen is the next one.
    """
    at = -F.unix_micros("ts")
    starts = sessions.where("start_ts is not null").groupBy("vehicle_id", (-F.unix_micros("start_ts")).alias("_at")).agg(
        F.min("session_id").alias("session_id")).withColumn("_kind", F.lit(0))
    used = use.select("vehicle_id", at.alias("_at"), "event_id", "customer_id", "d_kwh", F.lit(1).alias("_kind"))
    both = used.unionByName(starts, allowMissingColumns=True).withColumn("_hour", F.floor(F.col("_at") / 3_600_000_000))
    both = with_carry_forward(both, F.col("session_id"), "_next", bucket="_hour", order=("_at", "_kind", "event_id"))
    return both.where("_kind = 1 and _next is not null").groupBy("vehicle_id", F.col("_next").alias("session_id"), "customer_id").agg(
        F.sum("d_kwh").alias("driven_kwh"))


def customer_energy_bill(costs: DataFrame, deltas: DataFrame, legs: DataFrame) -> DataFrame:
    """Grid energy, cost and CO2 of all charging sessions (``costs``), split over customers by the energy replaced.

    Sessions that replace nothing, and energy of empty legs or of none, go to the row without ``customer_id``. Unknown
    amounts are left out of the sums.
    """
    replaced = replaced_by(energy_use(deltas, legs), costs)
    share = F.col("driven_kwh") / F.sum("driven_kwh").over(Window.partitionBy("vehicle_id", "session_id"))
    shares = costs.join(replaced.withColumn("_share", share), ["vehicle_id", "session_id"], "left")
    return shares.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("driven_kwh"), F.lit(0.0)).alias("driven_kwh"),
        *[F.sum(F.col(c) * F.coalesce("_share", F.lit(1.0))).alias(c) for c in AMOUNTS])
