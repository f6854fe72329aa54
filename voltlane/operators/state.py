"""Vehicle state: latest snapshot, leg attribution, reachability, dispatch decisions, resume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.geo import haversine_km
from voltlane.functions.nulls import greatest_known, least_known
from voltlane.functions.timecols import hour_floor, utc_hour
from voltlane.operators.sequence import with_carry_forward

#: What a ping takes over from its ledger leg.
LEG_FIELDS = ("dispatch_id", "shipment_id", "customer_id", "leg_dispatched_at")


def _order():
    return F.struct("ts", "event_id")


def last_ping(pings: DataFrame, cols) -> DataFrame:
    """Each vehicle's last ping by (ts, event_id), as a grouped max_by (partially aggregated)."""
    return pings.groupBy("vehicle_id").agg(F.max_by(F.struct("ts", "event_id", *cols), _order()).alias("r")) \
                .select("vehicle_id", "r.*")


def latest_state(pings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Last counters, charge, position and the open leg (latest dispatched, not arrived)."""
    last = last_ping(pings, ["soc_pct", "state_of_health_pct", "energy_kwh", "cumulative_distance_km",
                             "latitude", "longitude"])
    open_leg = ledger.where(F.col("actual_arrival_at").isNull()).groupBy("vehicle_id").agg(
        F.max_by("dispatch_id", F.struct("dispatched_at", "dispatch_id")).alias("open_dispatch_id"))
    return last.join(open_leg, "vehicle_id", "left").select(
        "vehicle_id", "ts", "soc_pct", "state_of_health_pct", "energy_kwh", "cumulative_distance_km",
        "latitude", "longitude", "open_dispatch_id")


def vehicle_position_state(pings: DataFrame, ledger: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Last ping readings with the current depot (last leg's destination, else home) and usable kWh."""
    last = last_ping(pings, ["soc_pct", "state_of_health_pct", "is_charging", "route_id"])
    last_leg = ledger.groupBy("vehicle_id").agg(
        F.max_by("dest_depot_id", F.struct("dispatched_at", "dispatch_id")).alias("_dest"))
    df = last.join(last_leg, "vehicle_id", "left").join(
        vehicles.select("vehicle_id", "home_depot_id", "battery_capacity_kwh"), "vehicle_id", "left")
    return df.select(
        "vehicle_id", "ts", "soc_pct", "state_of_health_pct", "is_charging", "route_id",
        F.coalesce("_dest", "home_depot_id").alias("current_depot"),
        (F.col("battery_capacity_kwh") * F.col("state_of_health_pct") / 100.0).alias("usable_kwh"),
    )


def reachable_routes(state: DataFrame, edges: DataFrame, kwh_per_km=P.PLANNING_KWH_PER_KM) -> DataFrame:
    """Edges from the current depot whose planned energy fits the usable charge."""
    avail = F.col("usable_kwh") * F.col("soc_pct") / 100.0
    s = state.select("vehicle_id", F.col("current_depot").alias("from_depot"), avail.alias("_avail"),
                     (avail / kwh_per_km).alias("range_km"))
    e = F.broadcast(edges.select("from_depot", "route_id", "to_depot", "distance_km"))
    df = s.join(e, "from_depot").where(F.col("distance_km") * kwh_per_km <= F.col("_avail"))
    return df.select("vehicle_id", "from_depot", "route_id", "to_depot", "distance_km", "range_km")


def dispatch_readiness(state: DataFrame, reachable: DataFrame, edges: DataFrame,
                       floor=P.CHARGE_FLOOR_PCT, target=P.CHARGE_TARGET_PCT,
                       start_hour=P.DISPATCH_START_HOUR, end_hour=P.DISPATCH_END_HOUR) -> DataFrame:
    """Charge, wait, dispatch or stranded for parked vehicles at their latest ping."""
    parked = state.where(~F.coalesce(F.col("is_charging"), F.lit(False)) & F.col("route_id").isNull())
    n = reachable.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_n"))
    has_edges = F.broadcast(edges.select(F.col("from_depot").alias("current_depot")).distinct()
                            .withColumn("_has_edges", F.lit(True)))
    df = parked.join(n, "vehicle_id", "left").join(has_edges, "current_depot", "left")
    soc = F.col("soc_pct")
    hour = utc_hour(F.col("ts"))
    reach = F.coalesce("_n", F.lit(0))
    decision = (F.when(soc.isNull(), F.lit(None).cast("string"))
                .when(soc < floor, "charge")
                .when((hour < start_hour) | (hour >= end_hour), "wait")
                .when(reach > 0, "dispatch")
                .when(F.coalesce("_has_edges", F.lit(False)) & (soc < target), "charge")
                .otherwise("stranded"))
    return df.select("vehicle_id", F.col("ts").alias("as_of"), "current_depot", "soc_pct",
                     reach.cast("long").alias("reachable"), decision.alias("decision"))


def merge_saved_state(vehicles: DataFrame, saved: DataFrame, default_soc: float = 90.0,
                      default_km: float = 0.0) -> DataFrame:
    """Saved fields override defaults (nulls included); new vehicles keep defaults; unregistered dropped."""
    s = saved.select("vehicle_id", F.lit(True).alias("_saved"), F.col("ts").alias("_ts"),
                     F.col("soc_pct").alias("_soc"), F.col("cumulative_distance_km").alias("_km"))
    df = vehicles.select("vehicle_id").join(s, "vehicle_id", "left")
    hit = F.coalesce("_saved", F.lit(False))
    return df.select(
        "vehicle_id", hit.alias("from_saved"),
        F.when(hit, F.col("_ts")).alias("ts"),
        F.when(hit, F.col("_soc")).otherwise(F.lit(default_soc)).alias("soc_pct"),
        F.when(hit, F.col("_km")).otherwise(F.lit(default_km)).alias("cumulative_distance_km"),
    )


def attach_leg(pings: DataFrame, ledger: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Give each ping the leg with dispatched_at <= ts <= actual_arrival_at (open legs unbounded).

    The latest dispatched_at, then the greatest dispatch_id, wins. Finished legs are listed under each UTC hour they span, a
    few per vehicle and hour, and open legs are carried forward along the vehicle's series (legs before pings at equal
    times). Both steps use (vehicle, hour), so the pings are shuffled once. ``keep`` names further columns to return.
    """
    leg = F.struct(F.col("dispatched_at").alias("leg_dispatched_at"), "dispatch_id", "shipment_id", "customer_id")
    hours = [F.floor(F.unix_seconds(c) / 3600) for c in ("dispatched_at", "actual_arrival_at")]
    finished = ledger.where(F.col("actual_arrival_at") >= F.col("dispatched_at")).select(
        "vehicle_id", F.struct(leg.alias("leg"), F.col("actual_arrival_at").alias("until")).alias("leg"), F.explode(F.sequence(*hours)).alias("_hour"))
    finished = finished.groupBy("vehicle_id", F.timestamp_seconds(F.col("_hour") * 3600).alias("event_hour")).agg(F.collect_list("leg").alias("_finished"))
    columns = list(dict.fromkeys(["event_id", "vehicle_id", "event_date", "event_hour", "ts", *keep]))
    p = pings.select(*columns).join(finished, ["vehicle_id", "event_hour"], "left").withColumn("_finished", F.array_max(F.transform(
        F.filter("_finished", lambda f: (f.leg.leg_dispatched_at <= F.col("ts")) & (F.col("ts") <= f.until)), lambda f: f.leg)))
    started = ledger.where(F.col("actual_arrival_at").isNull()).select(
        "vehicle_id", hour_floor(F.col("dispatched_at")).alias("event_hour"), F.col("dispatched_at").alias("ts"),
        F.lit(0).alias("_kind"), F.col("dispatch_id").alias("_tie"), leg.alias("_started"))
    both = p.withColumns({"_kind": F.lit(1), "_tie": F.col("event_id")}).unionByName(started, allowMissingColumns=True)
    both = with_carry_forward(both, F.col("_started"), "_open", order=("ts", "_kind", "_tie")).where("_kind = 1")
    both = both.withColumn("_leg", F.greatest("_finished", "_open"))
    return both.select(*columns, *[F.col(f"_leg.{c}").alias(c) for c in LEG_FIELDS])


def leg_actuals(deltas: DataFrame, legs: DataFrame) -> DataFrame:
    """Distance and energy measured on each leg, against its plan (``expected_kwh`` on ``legs``).

    ``deltas`` are pings with their increments ``d_km`` and ``d_kwh``. The first ping's step began before the leg and is left
    out; a swapped counter costs one step. Legs without pings have null measures, and ratios with an unknown or zero part are null.
    """
    on_leg = attach_leg(deltas, legs, ["d_km", "d_kwh"]).where("dispatch_id is not null")
    measured = on_leg.groupBy("dispatch_id").agg(
        F.count(F.lit(1)).alias("pings"), F.min_by(F.struct("d_km", "d_kwh"), _order()).alias("_first"),
        *[F.sum(c).alias(c) for c in ("d_km", "d_kwh")], *[F.count(c).alias(f"_n_{c}") for c in ("d_km", "d_kwh")])

    def without_first(c):
        first = F.col(f"_first.{c}")
        return F.when(F.col(f"_n_{c}") > first.isNotNull().cast("int"), F.col(c) - F.coalesce(first, F.lit(0.0)))
    out = legs.join(measured, "dispatch_id", "left").select(
        "dispatch_id", "vehicle_id", F.coalesce("pings", F.lit(0)).cast("long").alias("pings"), "planned_distance_km",
        without_first("d_km").alias("measured_km"), "expected_kwh", without_first("d_kwh").alias("measured_kwh"))
    ratios = {"km_ratio": ("measured_km", "planned_distance_km"), "kwh_ratio": ("measured_kwh", "expected_kwh"), "kwh_per_km": ("measured_kwh", "measured_km")}
    return out.withColumns({name: F.when(F.col(b) != 0, F.col(a) / F.col(b)) for name, (a, b) in ratios.items()})


def odometer_at_dispatch(pings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per leg (``dispatch_id``), the odometer ``start_km`` of its vehicle's first ping at or after the dispatch.

    Pings and legs are walked back in time, hour by hour, so that the value last seen is the next one in time.
    """
    at = -F.unix_micros("ts")
    seen = pings.groupBy("vehicle_id", at.alias("_at")).agg(F.min_by(F.struct("cumulative_distance_km"), "event_id").alias("_seen"))
    legs = ledger.select("vehicle_id", (-F.unix_micros("dispatched_at")).alias("_at"), "dispatch_id", F.lit(1).alias("_kind"))
    both = seen.withColumn("_kind", F.lit(0)).unionByName(legs, allowMissingColumns=True)
    both = both.withColumn("_hour", F.floor(F.col("_at") / 3_600_000_000))
    both = with_carry_forward(both, F.col("_seen"), "_next", bucket="_hour", order=("_at", "_kind"))
    return both.where("_kind = 1").select("dispatch_id", F.col("_next.cumulative_distance_km").alias("start_km"))


def route_position(pings: DataFrame, ledger: DataFrame, depots: DataFrame) -> DataFrame:
    """Straight-line position between the leg's depots by distance done; repairs (0, 0) fixes."""
    a = attach_leg(pings, ledger, ["route_id", "cumulative_distance_km", "latitude", "longitude"]).where("dispatch_id is not null")
    start_km = odometer_at_dispatch(pings, ledger)
    legs = ledger.select("dispatch_id", "planned_distance_km", "origin_depot_id", "dest_depot_id")
    d = depots.select("depot_id", "latitude", "longitude")
    o = F.broadcast(d.select(F.col("depot_id").alias("origin_depot_id"), F.col("latitude").alias("_olat"),
                             F.col("longitude").alias("_olon")))
    t = F.broadcast(d.select(F.col("depot_id").alias("dest_depot_id"), F.col("latitude").alias("_dlat"),
                             F.col("longitude").alias("_dlon")))
    df = a.where(F.col("route_id").isNotNull()).join(start_km, "dispatch_id", "left").join(legs, "dispatch_id", "left") \
          .join(o, "origin_depot_id", "left").join(t, "dest_depot_id", "left")
    done = F.col("cumulative_distance_km") - F.col("start_km")
    planned = F.col("planned_distance_km")
    progress = F.when(planned != 0, least_known(greatest_known(done / planned, F.lit(0.0)), F.lit(1.0)))
    elat = F.col("_olat") + (F.col("_dlat") - F.col("_olat")) * progress
    elon = F.col("_olon") + (F.col("_dlon") - F.col("_olon")) * progress
    zero = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    return df.select("event_id", "dispatch_id", progress.alias("progress"), elat.alias("expected_lat"),
                     elon.alias("expected_lon"),
                     F.when(zero, elat).otherwise(F.col("latitude")).alias("repaired_lat"),
                     F.when(zero, elon).otherwise(F.col("longitude")).alias("repaired_lon"), "latitude", "longitude")


def leg_detours(positions: DataFrame) -> DataFrame:
    """How far each leg's road bows sideways from the straight line between its depots, and how far pings strayed from it.

    ``positions`` come from :func:`route_position`. The path is the straight line plus an offset that swells and fades like half
    a sine wave; least squares give the offset of each leg from sums alone. Pings at an end of the leg or without a fix are left out.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    p = positions.where("progress > 0 and progress < 1 and expected_lat + expected_lon is not null").where(
        lat.isNotNull() & lon.isNotNull() & ((lat != 0) | (lon != 0))).withColumn("_bow", F.sin(F.pi() * F.col("progress")))

    def offset(reported, expected):
        return F.sum(F.col("_bow") * (reported - F.col(expected))) / F.sum(F.col("_bow") * F.col("_bow"))
    offsets = p.groupBy("dispatch_id").agg(offset(lat, "expected_lat").alias("lat_offset"), offset(lon, "expected_lon").alias("lon_offset"))
    off = haversine_km(lat, lon, *[F.col(f"expected_{c}") + F.col(f"{c}_offset") * F.col("_bow") for c in ("lat", "lon")])
    p = p.join(offsets, "dispatch_id").withColumn("_off", F.when(off < 0.001, 0.0).otherwise(off))
    return p.groupBy("dispatch_id", "lat_offset", "lon_offset").agg(
        F.count(F.lit(1)).alias("pings"), F.avg("_off").alias("mean_off_km"), F.max("_off").alias("max_off_km"),
        F.max_by("event_id", F.struct("_off", "event_id")).alias("farthest_event_id")).select(
        "dispatch_id", "pings", "lat_offset", "lon_offset", "mean_off_km", "max_off_km", "farthest_event_id")
