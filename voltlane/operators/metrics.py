"""Fleet metrics: consumption model, ETA, sustainability, shares, ranks, cubes and peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.timecols import hour_floor, seconds_between, utc_date
from voltlane.operators.grid import grid_by_hour
from voltlane.operators.series import efficiency


def expected_consumption(legs: DataFrame, vehicles: DataFrame, base=P.BASE_KWH_PER_KM,
                         penalty=P.FULL_LOAD_PENALTY, default_payload=P.DEFAULT_PAYLOAD_KG) -> DataFrame:
    """kWh = km x base x (1 + penalty x load ratio) x weather factor; ``legs`` carry ``weather_factor``."""
    df = legs.join(vehicles.select("vehicle_id", "payload_capacity_kg"), "vehicle_id", "left")
    payload = F.coalesce("payload_capacity_kg", F.lit(default_payload))
    ratio = F.col("cargo_weight_kg") / F.greatest(payload, F.lit(1))
    return df.select("*", ratio.alias("load_ratio")).withColumn(
        "expected_kwh", F.col("planned_distance_km") * base * (1 + penalty * F.col("load_ratio")) * F.col("weather_factor"))


def leg_eta(legs: DataFrame, highway=P.HIGHWAY_KMH, urban=P.URBAN_LOOP_KMH) -> DataFrame:
    """Nominal transit, promise buffer and a rolling-resistance-adjusted ETA; ``legs`` carry ``rolling_resistance``."""
    kmh = F.when(F.col("origin_depot_id") == F.col("dest_depot_id"), F.lit(urban)).otherwise(F.lit(highway))
    transit = F.col("planned_distance_km") / kmh
    promised_h = seconds_between(F.col("promised_arrival_at"), F.col("dispatched_at")) / 3600.0
    eta = F.timestamp_seconds(F.unix_seconds("dispatched_at")
                              + F.round(transit * F.col("rolling_resistance") * 3600).cast("long"))
    return legs.select(
        "dispatch_id", kmh.alias("nominal_kmh"), transit.alias("transit_h"),
        F.when(transit != 0, promised_h / transit).alias("promise_buffer"), "rolling_resistance",
        eta.alias("eta"), seconds_between(eta, F.col("promised_arrival_at")).alias("eta_minus_promise_s"))


def sustainability(legs: DataFrame, customers: DataFrame, depots: DataFrame, grid: DataFrame) -> DataFrame:
    """Per customer: tonne-km, diesel baseline, grid CO2 of expected energy, and carbon avoided.

    ``legs`` are finished loaded legs with ``expected_kwh``.
    """
    dep = F.broadcast(depots.select(F.col("depot_id").alias("origin_depot_id"), F.col("region").alias("price_zone")))
    g = grid_by_hour(grid).select("price_zone", "hour_ts", "carbon_intensity")
    df = legs.join(dep, "origin_depot_id", "left").withColumn("hour_ts", hour_floor(F.col("dispatched_at"))) \
             .join(g, ["price_zone", "hour_ts"], "left")
    has = F.col("carbon_intensity").isNotNull()
    per = df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.col("cargo_weight_kg") / 1000.0 * F.col("planned_distance_km")).alias("tonne_km"),
        F.sum("expected_kwh").alias("expected_kwh"),
        F.sum(F.when(has, F.col("expected_kwh") * F.col("carbon_intensity") / 1000.0)).alias("grid_kg"),
        F.count_if(~has).alias("legs_without_intensity"))
    c = customers.select("customer_id", "sustainability_reporting_required", "diesel_baseline_gco2_per_tonkm")
    out = c.join(per, "customer_id", "left")
    def z(col):
        return F.coalesce(F.col(col), F.lit(0.0))
    baseline = z("tonne_km") * F.col("diesel_baseline_gco2_per_tonkm") / 1000.0
    return out.select(
        "customer_id", "sustainability_reporting_required", F.coalesce("legs", F.lit(0)).cast("long").alias("legs"),
        z("tonne_km").alias("tonne_km"), baseline.alias("baseline_kg"), z("expected_kwh").alias("expected_kwh"),
        z("grid_kg").alias("grid_kg"), (baseline - z("grid_kg")).alias("avoided_kg"),
        F.coalesce("legs_without_intensity", F.lit(0)).cast("long").alias("legs_without_intensity"))


def vehicle_profile(pings: DataFrame) -> DataFrame:
    """Each vehicle's maker and family as on its last ping."""
    return pings.groupBy("vehicle_id").agg(
        F.max_by(F.struct("oem", "vehicle_type"), F.struct("ts", "event_id")).alias("r")
    ).select("vehicle_id", "r.oem", "r.vehicle_type")


def fast_charge_share(sessions: DataFrame, profile: DataFrame) -> DataFrame:
    """Sessions and grid energy on fast chargers, per family and maker."""
    df = sessions.join(profile, "vehicle_id", "left")
    fast = F.coalesce(F.col("is_fast"), F.lit(False))
    out = df.groupBy("vehicle_type", "oem").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(fast).alias("fast_sessions"),
        F.coalesce(F.sum("grid_kwh"), F.lit(0.0)).alias("grid_kwh"),
        F.coalesce(F.sum(F.when(fast, F.col("grid_kwh"))), F.lit(0.0)).alias("fast_grid_kwh"))
    return out.select("vehicle_type", "oem", "sessions", "fast_sessions", "grid_kwh", "fast_grid_kwh",
                      (F.col("fast_sessions") / F.col("sessions")).alias("count_share"),
                      F.when(F.col("grid_kwh") != 0, F.col("fast_grid_kwh") / F.col("grid_kwh")).alias("energy_share"))


def driver_behaviour(deltas: DataFrame) -> DataFrame:
    """Harsh braking, harsh acceleration and over-speed per driver, per 100 km driven."""
    d = deltas.where(F.col("driver_id").isNotNull())
    ev = d.select("driver_id", "vehicle_id", "ts", F.explode("alert_codes").alias("code")) \
          .where(F.col("code").isin(*P.MOMENTARY_CODES)).distinct()
    counts = ev.groupBy("driver_id").agg(*[F.count_if(F.col("code") == c).alias(c) for c in P.MOMENTARY_CODES])
    km = d.groupBy("driver_id").agg(
        F.coalesce(F.sum(F.when(F.col("route_id").isNotNull(), F.col("d_km"))), F.lit(0.0)).alias("km"))
    out = km.join(counts, "driver_id", "left")
    n = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in P.MOMENTARY_CODES]
    out = out.select("driver_id", *n, "km")
    total = sum((F.col(c) for c in P.MOMENTARY_CODES), F.lit(0))
    return out.withColumn("rate_per_100km", F.when(F.col("km") != 0, total * 100.0 / F.col("km")))


POD_FIELDS = (
    ("objects_detected", "$.perception.objects_detected", "long"),
    ("closest_object_distance_m", "$.perception.closest_object_distance_m", "double"),
    ("planned_steering_angle_deg", "$.path_planning.planned_steering_angle_deg", "double"),
    ("planned_acceleration_ms2", "$.path_planning.planned_acceleration_ms2", "double"),
    ("system_health", "$.safety.system_health", "string"),
    ("fallback_mode_active", "$.safety.fallback_mode_active", "boolean"),
    ("emergency_stop_triggered", "$.safety.emergency_stop_triggered", "boolean"),
    ("disengagement_count", "$.safety.disengagement_count", "long"),
    ("teleoperation_active", "$.safety.teleoperation_active", "boolean"),
    ("mission_status", "$.mission_status", "string"),
    ("remote_monitor_id", "$.remote_monitor_id", "string"),
    ("safety_confidence_score", "$.safety_confidence_score", "double"),
)


def pod_flat(pings_with_body: DataFrame) -> DataFrame:
    """Nested perception, path-planning and safety objects of pod lines as plain columns."""
    from voltlane.operators.silver import clean_line
    pods = pings_with_body.where(F.col("vehicle_type") == "autonomous_pod")
    v = F.try_parse_json(clean_line(F.col("body")))
    df = pods.select("event_id", "vehicle_id", "ts", v.alias("_v"))
    return df.select("event_id", "vehicle_id", "ts",
                     *[F.try_variant_get("_v", path, t).alias(n) for n, path, t in POD_FIELDS])


def pod_safety_summary(flat: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per pod: disengagements per 1,000 km, stops, fallback/teleop/degraded shares, closest object."""
    km = deltas.groupBy("vehicle_id").agg(F.coalesce(F.sum("d_km"), F.lit(0.0)).alias("km"))
    def share(c):
        return F.count_if(F.col(c)) / F.count(F.col(c))
    per = flat.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("disengagement_count"), F.lit(0)).cast("long").alias("disengagements"),
        F.count_if(F.col("emergency_stop_triggered")).alias("emergency_stops"),
        F.when(F.count("fallback_mode_active") > 0, share("fallback_mode_active")).alias("fallback_share"),
        F.when(F.count("teleoperation_active") > 0, share("teleoperation_active")).alias("teleop_share"),
        F.when(F.count("system_health") > 0,
               F.count_if(F.col("system_health") == "degraded") / F.count("system_health")).alias("degraded_share"),
        F.min("closest_object_distance_m").alias("min_closest_m"),
        F.avg("safety_confidence_score").alias("mean_confidence"))
    df = per.join(km, "vehicle_id", "left").withColumn("km", F.coalesce("km", F.lit(0.0)))
    return df.select("vehicle_id", "messages", "disengagements", "km",
                     F.when(F.col("km") != 0, F.col("disengagements") * 1000.0 / F.col("km")).alias("per_1000km"),
                     "emergency_stops", "fallback_share", "teleop_share", "degraded_share", "min_closest_m",
                     "mean_confidence")


def volume_completeness(pings: DataFrame, vehicles: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Expected against observed timer messages per family and day."""
    observed = pings.where(F.col("trigger_type") == "TIMER").select("vehicle_type", "vehicle_id", "ts", "event_date") \
                    .distinct().groupBy("vehicle_type", F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("observed"))
    # The range of days comes from all pings, also on days without a timer message. It is one row beside those of the
    # families (configuration), and a window over this small table spreads it to every family.
    days = pings.agg(F.min("event_date").alias("_lo"), F.max("event_date").alias("_hi"))
    families = vehicle_types.select("vehicle_type", "ping_interval_seconds", F.lit(True).alias("_family"))
    everyone = Window.partitionBy(F.lit(1))
    grid = families.unionByName(days, allowMissingColumns=True).withColumns(
        {c: F.max(c).over(everyone) for c in ("_lo", "_hi")}).where("_family").select(
        "vehicle_type", "ping_interval_seconds", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    # Fleet size is a running total over the days on which vehicles entered service.
    entered = vehicles.groupBy("vehicle_type", utc_date(F.col("in_service_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("_new")).where(F.col("date").isNotNull())
    so_far = Window.partitionBy("vehicle_type").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fleet = entered.withColumn("_day", F.lit(False)).unionByName(
        grid.select("vehicle_type", "date", F.lit(0).cast("long").alias("_new"), F.lit(True).alias("_day"))).select(
        "vehicle_type", "date", "_day", F.sum("_new").over(so_far).alias("fleet")).where("_day").drop("_day")
    df = grid.join(fleet, ["vehicle_type", "date"], "left").join(observed, ["vehicle_type", "date"], "left")
    fleet_n = F.coalesce("fleet", F.lit(0)).cast("long")
    expected = F.when(F.col("ping_interval_seconds") > 0,
                      (fleet_n * 86400 / F.col("ping_interval_seconds")).cast("long"))
    obs = F.coalesce("observed", F.lit(0)).cast("long")
    return df.select("vehicle_type", "date", fleet_n.alias("fleet"), expected.alias("expected"), obs.alias("observed"),
                     F.when(expected != 0, obs / expected).alias("completeness"))


def efficiency_cube(deltas: DataFrame) -> DataFrame:
    """km, kWh and kWh/km by family, maker and day with maker, family and overall subtotals."""
    counted = deltas.where(F.col("d_km").isNotNull() & F.col("d_kwh").isNotNull()) \
                    .withColumn("date", F.col("event_date"))
    out = counted.rollup("vehicle_type", "oem", "date").agg(
        F.grouping_id().alias("_g"), F.sum("d_km").alias("km"), F.sum("d_kwh").alias("kwh"))
    level = (F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "maker")
             .when(F.col("_g") == 3, "family").otherwise("total"))
    return out.select(level.alias("level"), "vehicle_type", "oem", "date", "km", "kwh",
                      F.when(F.col("km") != 0, F.col("kwh") / F.col("km")).alias("kwh_per_km"))


def top_fault_codes(episodes: DataFrame, profile: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` latching codes with the most episodes per maker."""
    df = episodes.where(F.col("alert_class") == "latching").join(profile.select("vehicle_id", "oem"), "vehicle_id", "left")
    counts = df.groupBy("oem", "code").agg(F.count(F.lit(1)).alias("episodes"))
    rank = F.row_number().over(Window.partitionBy("oem").orderBy(F.col("episodes").desc(), F.col("code")))
    return counts.select("oem", rank.cast("int").alias("rank"), "code", "episodes").where(F.col("rank") <= k)


def vehicle_efficiency_rank(deltas: DataFrame, profile: DataFrame, min_km: float = 100.0, k: int = 5) -> DataFrame:
    """The ``k`` lowest-kWh/km vehicles per maker among those with at least ``min_km``."""
    per = efficiency(deltas, ["vehicle_id"]).where(F.col("km") >= min_km)
    df = per.join(profile.select("vehicle_id", "oem"), "vehicle_id", "left")
    rank = F.row_number().over(Window.partitionBy("oem").orderBy("kwh_per_km", "vehicle_id"))
    return df.select("oem", rank.cast("int").alias("rank"), "vehicle_id", "km", "kwh_per_km").where(F.col("rank") <= k)


def depot_charging_peak(sessions: DataFrame, vehicles: DataFrame, depots: DataFrame) -> DataFrame:
    """Peak simultaneous sessions per home depot and UTC day, against the depot's charger count.

    Sessions are cut at midnight into day pieces; a sweep over start (+1) and
    end (-1) events per depot and day gives the concurrency. Work per sweep
    is bounded by the sessions of one depot in one day.
    """
    s = sessions.join(vehicles.select("vehicle_id", F.col("home_depot_id").alias("depot_id")), "vehicle_id", "left")
    start, end = F.unix_seconds("start_ts"), F.unix_seconds("end_ts")
    zero = end <= start
    s = s.select("depot_id", "start_ts", start.alias("_s"), end.alias("_e"), zero.alias("_zero"))
    days = F.sequence(F.floor(F.col("_s") / 86400), F.when(F.col("_zero"), F.floor(F.col("_s") / 86400))
                      .otherwise(F.floor((F.col("_e") - 1) / 86400)))
    p = s.withColumn("_day", F.explode(days))
    lo = F.greatest(F.col("_s"), F.col("_day") * 86400)
    hi = F.least(F.col("_e"), (F.col("_day") + 1) * 86400)
    p = p.select("depot_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("date"),
                 (lo == F.col("_s")).alias("_started_here"), "_zero", lo.alias("_lo"), hi.alias("_hi"))
    # Sweep events: ends (-1) sort before starts (+1) at one instant; a zero-length session ends just after it starts.
    ev = p.select("depot_id", "date", "_started_here", F.inline(F.array(
        F.struct(F.col("_lo").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
        F.struct(F.col("_hi").alias("t"), F.when(F.col("_zero"), F.lit(2)).otherwise(F.lit(0)).alias("kind"),
                 F.lit(-1).alias("delta")))))
    w = Window.partitionBy("depot_id", "date").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("_active", F.sum("delta").over(w))
    per = ev.groupBy("depot_id", "date").agg(
        F.max("_active").alias("peak_concurrent"),
        F.count_if((F.col("kind") == 1) & F.col("_started_here")).alias("sessions_started"))
    dep = F.broadcast(depots.select("depot_id", "charger_count"))
    out = per.join(dep, "depot_id", "left")
    return out.select("depot_id", "date", "sessions_started", F.col("peak_concurrent").cast("long").alias("peak_concurrent"),
                      "charger_count", F.when(F.col("charger_count").isNotNull(),
                                              F.col("peak_concurrent") > F.col("charger_count")).alias("over_capacity"))


def approx_distinct_vehicles(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Pings and HyperLogLog++ distinct vehicles per day and family."""
    out = pings.groupBy(F.col("event_date").alias("date"), "vehicle_type").agg(
        F.count(F.lit(1)).alias("pings"), F.approx_count_distinct("vehicle_id", rsd).alias("_n"))
    return out.select("date", "vehicle_type", "pings", F.greatest(F.col("_n"), F.lit(1)).cast("long").alias("approx_vehicles"))


def approx_speed_percentiles(states: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile driving speed per maker."""
    d = states.where((F.col("activity") == "en_route") & F.col("speed_clean_kmh").isNotNull())
    out = d.groupBy("oem").agg(F.count(F.lit(1)).alias("n"),
                               F.percentile_approx("speed_clean_kmh", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return out.select("oem", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def route_weather_efficiency(trips: DataFrame, kwh_per_km=P.PLANNING_KWH_PER_KM) -> DataFrame:
    """kWh per km of driving runs by route and departure condition, against the planning rate."""
    t = trips.where(F.col("km").isNotNull() & F.col("kwh").isNotNull())
    out = t.groupBy("route_id", "condition").agg(F.count(F.lit(1)).alias("trips"), F.sum("km").alias("km"),
                                                  F.sum("kwh").alias("kwh"))
    ratio = F.when(F.col("km") != 0, F.col("kwh") / F.col("km"))
    return out.select("route_id", "condition", "trips", "km", "kwh", ratio.alias("kwh_per_km"),
                      (ratio / kwh_per_km).alias("vs_plan"))




def arrival_soc_margin(trips: DataFrame, floor: float = P.CHARGE_FLOOR_PCT) -> DataFrame:
    """Charge left on arrival per route and departure condition, against the charge floor.

    ``trips`` carry ``arrival_soc_pct`` and ``condition``. A trip arriving below
    the floor would have had to charge before its next dispatch.
    """
    t = trips.where(F.col("arrival_soc_pct").isNotNull())
    out = t.groupBy("route_id", "condition").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("arrival_soc_pct").alias("mean_arrival_soc_pct"),
        F.min("arrival_soc_pct").alias("min_arrival_soc_pct"),
        F.percentile_approx("arrival_soc_pct", 0.1, 10000).alias("p10_arrival_soc_pct"),
        F.count_if(F.col("arrival_soc_pct") < floor).alias("below_floor"))
    return out.withColumn("below_floor_share", F.col("below_floor") / F.col("trips"))
