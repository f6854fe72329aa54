"""Shipment ledger: current state from snapshot and change log, and ledger metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.hashing import md5_bucket
from voltlane.functions.timecols import format_iso_utc, utc_date
from voltlane.operators.numbering import dense_position

LEDGER_COLUMNS = (
    "dispatch_id", "shipment_id", "customer_id", "vehicle_id", "vehicle_type", "route_id",
    "origin_depot_id", "dest_depot_id", "planned_distance_km", "cargo_weight_kg",
    "dispatched_at", "promised_arrival_at", "actual_arrival_at", "delivered_on_time",
    "is_deadhead",
)


def current_ledger(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per dispatch_id from the snapshot and the change log.

    Candidates are ordered: arrival known first, change images before
    snapshot rows, higher ``change_seq``, later ``changed_at``. A replayed or
    late DISPATCHED image therefore never reopens an arrived leg, and repeated
    rows count once. Grouped with ``min_by`` so it aggregates partially before
    its shuffle.
    """
    snap = snapshot.select(
        *LEDGER_COLUMNS, F.lit(1).alias("_src"), F.lit(None).cast("long").alias("change_seq"),
        F.lit(None).cast("timestamp").alias("changed_at"),
    )
    chg = changes.select(*LEDGER_COLUMNS, F.lit(0).alias("_src"), "change_seq", "changed_at")
    cand = snap.unionByName(chg)
    # Candidates still tied after the rule are ordered by their values, so the
    # pick does not depend on partitioning.
    rank = F.struct(
        F.when(F.col("actual_arrival_at").isNotNull(), 0).otherwise(1),
        F.col("_src"),
        -F.coalesce(F.col("change_seq"), F.lit(0)),
        -F.coalesce(F.unix_micros("changed_at"), F.lit(0)),
        *[F.col(c) for c in LEDGER_COLUMNS[1:]],
    )
    return (
        cand.groupBy("dispatch_id")
        .agg(F.min_by(F.struct(*LEDGER_COLUMNS[1:]), rank).alias("r"))
        .select("dispatch_id", "r.*")
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Current ledger from the change log alone: the highest ``change_seq`` per leg.

    Ties on ``change_seq`` go to the later ``changed_at``, then ARRIVED.
    """
    rank = F.struct(
        F.col("change_seq"), F.col("changed_at"), (F.col("change_type") == "ARRIVED")
    )
    return (
        changes.groupBy("dispatch_id")
        .agg(F.max_by(F.struct(*LEDGER_COLUMNS[1:], "change_seq", "change_type"), rank).alias("r"))
        .select("dispatch_id", "r.*")
    )


def ledger_to_changes(ledger: DataFrame) -> DataFrame:
    """A DISPATCHED image per leg and an ARRIVED image per finished leg, numbered in time order."""
    base = [c for c in LEDGER_COLUMNS if c not in ("actual_arrival_at", "delivered_on_time")]
    dispatched = F.struct(
        *[F.col(c) for c in base],
        F.lit(None).cast("timestamp").alias("actual_arrival_at"),
        F.lit(None).cast("boolean").alias("delivered_on_time"),
        F.lit("DISPATCHED").alias("change_type"),
        F.col("dispatched_at").alias("changed_at"),
        F.lit(0).alias("_type_rank"),
    )
    arrived = F.struct(
        *[F.col(c) for c in base],
        F.col("actual_arrival_at"),
        F.col("delivered_on_time"),
        F.lit("ARRIVED").alias("change_type"),
        F.col("actual_arrival_at").alias("changed_at"),
        F.lit(1).alias("_type_rank"),
    )
    images = ledger.select(
        F.inline(F.array_compact(F.array(dispatched, F.when(F.col("actual_arrival_at").isNotNull(), arrived))))
    ).withColumn("message_type", F.lit("shipment"))
    numbered = dense_position(images, ["changed_at", "_type_rank", "dispatch_id"], "change_seq")
    return numbered.drop("_type_rank")


def chronological_ledger(*ledgers: DataFrame) -> DataFrame:
    """Concatenate ledgers and number rows by (dispatched_at, dispatch_id), repeats kept."""
    rows = ledgers[0]
    for other in ledgers[1:]:
        rows = rows.unionByName(other, allowMissingColumns=True)
    out = dense_position(rows.select("dispatch_id", "dispatched_at", "vehicle_id"),
                         ["dispatched_at", "dispatch_id"], "position")
    return out.select("position", "dispatch_id", "dispatched_at", "vehicle_id")


def ops_daily(ledger: DataFrame) -> DataFrame:
    """Legs, empty running share and on-time share per UTC dispatch date."""
    loaded = ~F.col("is_deadhead")
    finished = loaded & F.col("delivered_on_time").isNotNull()
    out = ledger.groupBy(utc_date(F.col("dispatched_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(loaded).alias("loaded_legs"),
        F.coalesce(F.sum("planned_distance_km"), F.lit(0)).cast("long").alias("total_km"),
        F.coalesce(F.sum(F.when(F.col("is_deadhead"), F.col("planned_distance_km"))), F.lit(0)).cast("long").alias("empty_km"),
        F.count_if(finished).alias("finished_loaded"),
        F.count_if(finished & F.col("delivered_on_time")).alias("on_time"),
    )
    return out.select(
        "date", "legs", "loaded_legs", "total_km", "empty_km",
        F.when(F.col("total_km") != 0, F.col("empty_km") / F.col("total_km")).alias("deadhead_share"),
        "finished_loaded", "on_time",
        F.when(F.col("finished_loaded") != 0, 100.0 * F.col("on_time") / F.col("finished_loaded")).alias("otif_pct"),
    )


def deadhead_ratio(ledger: DataFrame) -> DataFrame:
    """Empty planned km over all planned km per route, plus a row 'ALL' (a rollup total)."""
    out = ledger.rollup("route_id").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("legs"),
        F.coalesce(F.sum("planned_distance_km"), F.lit(0)).cast("long").alias("total_km"),
        F.coalesce(F.sum(F.when(F.col("is_deadhead"), F.col("planned_distance_km"))), F.lit(0)).cast("long").alias("empty_km"),
    )
    return out.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("route_id")).alias("route_id"),
        "legs", "total_km", "empty_km",
        F.when(F.col("total_km") != 0, F.col("empty_km") / F.col("total_km")).alias("deadhead_ratio"),
    )


def fill_rate(ledger: DataFrame, vehicles: DataFrame, default_payload: int = P.DEFAULT_PAYLOAD_KG) -> DataFrame:
    """Cargo over offered payload per vehicle, over its loaded legs."""
    legs = ledger.where(~F.col("is_deadhead")).join(
        vehicles.select("vehicle_id", "payload_capacity_kg"), "vehicle_id", "left"
    )
    out = legs.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("loaded_legs"),
        F.coalesce(F.sum("cargo_weight_kg"), F.lit(0)).cast("long").alias("cargo_kg"),
        F.sum(F.coalesce("payload_capacity_kg", F.lit(default_payload))).cast("long").alias("capacity_kg"),
    )
    return out.withColumn(
        "fill_rate", F.when(F.col("capacity_kg") != 0, F.col("cargo_kg") / F.col("capacity_kg"))
    )


def otif_by_customer(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """On-time share per customer of finished loaded legs, against the contracted target."""
    legs = ledger.where(~F.col("is_deadhead"))
    finished = F.col("delivered_on_time").isNotNull()
    per = legs.groupBy("customer_id").agg(
        F.count_if(finished).alias("finished"),
        F.count_if(finished & F.col("delivered_on_time")).alias("on_time"),
    )
    cust = customers.select("customer_id", F.col("sla_otif_target_pct").alias("target_pct"))
    out = per.join(cust, "customer_id", "full")
    out = out.select(
        "customer_id",
        F.coalesce("finished", F.lit(0)).alias("finished"),
        F.coalesce("on_time", F.lit(0)).alias("on_time"),
        "target_pct",
    )
    otif = F.when(F.col("finished") != 0, 100.0 * F.col("on_time") / F.col("finished"))
    return out.select(
        "customer_id", "finished", "on_time", otif.alias("otif_pct"), "target_pct",
        F.when(otif.isNotNull() & F.col("target_pct").isNotNull(), otif < F.col("target_pct")).alias("breach"),
    )


def sla_penalty(otif: DataFrame, tiers: DataFrame) -> DataFrame:
    """Tier with the highest target not above the customer's target; its penalty rate on breach."""
    t = F.broadcast(tiers.select("tier", "otif_target", "penalty_rate"))
    cand = otif.join(t, otif["target_pct"] >= t["otif_target"], "left")
    best = cand.groupBy("customer_id", "target_pct", "otif_pct", "breach").agg(
        F.max_by(F.struct("tier", "penalty_rate"), F.struct("otif_target", "tier")).alias("t")
    )
    return best.select(
        "customer_id", "target_pct", "otif_pct", "breach",
        F.col("t.tier").alias("tier"),
        F.when(F.col("breach").isNull() | F.col("t.tier").isNull(), F.lit(None).cast("double"))
        .when(F.col("breach"), F.col("t.penalty_rate"))
        .otherwise(F.lit(0.0)).alias("penalty_rate"),
    )


def assign_driver(ledger: DataFrame, drivers: DataFrame) -> DataFrame:
    """A repeatable driver per truck leg from its departure depot's pool, else from all drivers.

    Drivers are numbered inside each pool (the depot pools and one pool ``*``
    of all drivers); a leg picks number ``md5(dispatch_id) mod pool size``.
    Pods get no driver. The pick table has one row per (pool, driver) and is
    joined on (pool, number), so no leg-by-driver product is formed. Only the
    pool sizes, a row for each depot, are broadcast.
    """
    d = drivers.where(F.col("driver_id").isNotNull())
    depot_pool = d.where(F.col("home_depot_id").isNotNull()).select(
        F.col("home_depot_id").alias("pool"), "driver_id", "_pos"
    )
    pools = depot_pool.unionByName(d.select(F.lit("*").alias("pool"), "driver_id", "_pos"))
    pools = pools.select(
        "pool", "driver_id",
        (F.row_number().over(Window.partitionBy("pool").orderBy("driver_id", "_pos")) - 1).alias("slot"),
    )
    sizes = F.broadcast(pools.groupBy("pool").agg(F.count(F.lit(1)).alias("size")))
    legs = ledger.select("dispatch_id", "vehicle_type", "origin_depot_id")
    is_pod = F.col("vehicle_type") == "autonomous_pod"
    legs = legs.join(sizes.select(F.col("pool").alias("origin_depot_id"), F.lit(True).alias("_own")),
                     "origin_depot_id", "left")
    legs = legs.withColumn("_pool", F.when(~is_pod & F.col("_own").isNotNull(), F.col("origin_depot_id"))
                           .when(~is_pod, F.lit("*")))
    legs = legs.join(sizes.select(F.col("pool").alias("_pool"), "size"), "_pool", "left")
    legs = legs.select(
        "dispatch_id", "vehicle_type", "origin_depot_id", "_pool",
        F.when(~is_pod, F.col("_own").isNotNull()).alias("from_depot_pool"),
        F.pmod(md5_bucket(F.col("dispatch_id")), F.col("size")).alias("_slot"),
    )
    picks = pools.select(F.col("pool").alias("_pool"), F.col("slot").alias("_slot"), "driver_id")
    out = legs.join(picks, ["_pool", "_slot"], "left")
    return out.select("dispatch_id", "vehicle_type", "origin_depot_id", "driver_id", "from_depot_pool")


def ndjson_lines(ledger: DataFrame) -> DataFrame:
    """Compact JSON line per leg with all fifteen keys in order, explicit nulls, ISO UTC times."""
    ts_cols = ("dispatched_at", "promised_arrival_at", "actual_arrival_at")
    fields = [format_iso_utc(F.col(c)).alias(c) if c in ts_cols else F.col(c) for c in LEDGER_COLUMNS]
    line = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return ledger.select("dispatch_id", line.alias("line"))
