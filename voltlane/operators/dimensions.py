"""Vehicle, depot, route, driver and lookup dimensions, and joins of pings to them.

Lookups parsed from mapping files are configuration bounded by the size of a
file and are broadcast. Registries (trucks, pods) grow with the fleet; their
joins carry no hint, so Spark broadcasts them only when its size estimate is
under the broadcast threshold and otherwise shuffles (with adaptive skew
handling for hot vehicles).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlane import params as P
from voltlane.functions.geo import haversine_km
from voltlane.functions.hashing import md5_bucket
from voltlane.functions.nulls import greatest_known, least_known
from voltlane.functions.timecols import utc_date
from voltlane.operators.silver import keyed_field
from voltlane.sources import mapping

STR_MAP = T.MapType(T.StringType(), T.StringType())

VEHICLE_COLUMNS = (
    "vehicle_id", "vehicle_type", "oem", "home_depot_id", "battery_capacity_kwh", "in_service_at",
    "battery_chemistry", "payload_capacity_kg", "vin", "model", "autonomy_level", "max_range_km",
)


def vehicle_dimension(trucks: DataFrame, pods: DataFrame) -> DataFrame:
    """One vehicle table from both registries, with ``registry`` ('trucks' or 'pods')."""
    t = trucks.select(
        F.col("truck_id").alias("vehicle_id"), "vehicle_type", "oem", "home_depot_id",
        "battery_capacity_kwh", F.col("purchase_date").alias("in_service_at"), "battery_chemistry",
        "payload_capacity_kg", "vin", "model", "initial_state_of_health_pct",
        F.lit("trucks").alias("registry"),
    )
    p = pods.select(
        F.col("pod_id").alias("vehicle_id"), "vehicle_type", "oem", "home_depot_id",
        "battery_capacity_kwh", F.col("deployment_date").alias("in_service_at"), "battery_chemistry",
        "payload_capacity_kg", "autonomy_level", "max_range_km", "initial_state_of_health_pct",
        F.lit("pods").alias("registry"),
    )
    return t.unionByName(p, allowMissingColumns=True).select(
        *VEHICLE_COLUMNS, "initial_state_of_health_pct", "registry"
    )


def _chemistry_pick(oem: Column, key: Column, options=P.CHEMISTRY_OPTIONS,
                    default: str = P.DEFAULT_CHEMISTRY) -> Column:
    """Weighted, repeatable chemistry choice per maker from md5 of the key."""
    expr = None
    for maker, choices in options.items():
        arr = F.array(*[F.lit(name) for name, weight in choices for _ in range(weight)])
        expr = (F.when(oem == maker, arr) if expr is None else expr.when(oem == maker, arr))
    arr = expr.otherwise(F.array(F.lit(default)))
    return F.element_at(arr, (F.pmod(md5_bucket(key), F.size(arr)) + 1).cast("int"))


def nearest_payload(capacity: Column, table=P.PAYLOAD_BY_CAPACITY,
                    default: int = P.DEFAULT_PAYLOAD_KG) -> Column:
    """Payload of the nearest listed battery capacity, a tie going to the smaller capacity."""
    arr = F.array(*[F.struct(F.lit(c).cast("long").alias("cap"), F.lit(p).cast("long").alias("pay"))
                    for c, p in table])
    best = F.array_min(F.transform(arr, lambda e: F.struct(
        F.abs(e["cap"] - capacity).alias("d"), e["cap"].alias("cap"), e["pay"].alias("pay"))))
    return F.when(capacity.isNull(), F.lit(default).cast("long")).otherwise(best["pay"])


def topup(vehicles: DataFrame) -> DataFrame:
    """Fill missing chemistry and payload without overwriting known values (idempotent)."""
    chem_missing = F.col("battery_chemistry").isNull()
    pay_missing = F.col("payload_capacity_kg").isNull()
    extra = ["registry"] if "registry" in vehicles.columns else []
    return vehicles.select(
        *extra, "vehicle_id", "vehicle_type", "battery_capacity_kwh",
        F.when(chem_missing, _chemistry_pick(F.col("oem"), F.col("vehicle_id")))
        .otherwise(F.col("battery_chemistry")).alias("battery_chemistry"),
        chem_missing.alias("chemistry_filled"),
        F.when(pay_missing, nearest_payload(F.col("battery_capacity_kwh")))
        .otherwise(F.col("payload_capacity_kg")).alias("payload_capacity_kg"),
        pay_missing.alias("payload_filled"),
    )


def drivers_dimension(mapping_files: DataFrame) -> DataFrame:
    """Typed driver table, repeats kept, with the size of each home depot's pool."""
    d = mapping.drivers_raw(mapping_files)
    pool = F.when(
        F.col("home_depot_id").isNotNull(),
        F.count(F.lit(1)).over(Window.partitionBy("home_depot_id")),
    )
    return d.select("driver_id", "driver_name", "home_depot_id", "license_class", "hire_date",
                    pool.cast("long").alias("pool_size"))


KEYED_FILES = ("battery_specs.json", "charger_types.json", "weather_mapping.json",
               "sla_tiers.json", "vehicle_types.json", "oem_config.json")
_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def keyed_lookups(mapping_files: DataFrame, files=KEYED_FILES) -> DataFrame:
    """Rows of (file, entry, field) with the numeric or textual value of each field."""
    parts = []
    for name in files:
        e = mapping.keyed_entries(mapping_files, name)
        f = e.select(
            F.lit(name).alias("file_name"), "entry_name",
            F.try_parse_json("entry_json").alias("_v"),
            F.explode(F.from_json("entry_json", STR_MAP)).alias("field", "_text"),
        )
        parts.append(f)
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    kind = F.schema_of_variant(keyed_field(F.col("_v"), F.col("field"), "variant"))
    numeric = kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")
    return df.select(
        "file_name", "entry_name", "field",
        F.when(numeric, keyed_field(F.col("_v"), F.col("field"), "double")).alias("num_value"),
        F.when(~numeric & (kind != "VOID"), F.col("_text")).alias("text_value"),
    )


def route_edges(routes: DataFrame) -> DataFrame:
    """Forward and reverse edge per route; a loop appears once."""
    fwd = routes.select("route_id", F.lit("forward").alias("direction"),
                        F.col("origin").alias("from_depot"), F.col("dest").alias("to_depot"), "distance_km")
    rev = routes.where(~F.col("origin").eqNullSafe(F.col("dest"))).select(
        "route_id", F.lit("reverse").alias("direction"),
        F.col("dest").alias("from_depot"), F.col("origin").alias("to_depot"), "distance_km")
    return fwd.unionByName(rev)


def route_distance_check(routes: DataFrame, depots: DataFrame) -> DataFrame:
    """Haversine distance between a route's end depots against its stated distance."""
    d = depots.select("depot_id", "latitude", "longitude")
    o = F.broadcast(d.select(F.col("depot_id").alias("origin"), F.col("latitude").alias("olat"),
                             F.col("longitude").alias("olon")))
    t = F.broadcast(d.select(F.col("depot_id").alias("dest"), F.col("latitude").alias("dlat"),
                             F.col("longitude").alias("dlon")))
    df = routes.join(o, "origin", "left").join(t, "dest", "left")
    gc = haversine_km(F.col("olat"), F.col("olon"), F.col("dlat"), F.col("dlon"))
    loop = F.col("origin") == F.col("dest")
    return df.select(
        "route_id", F.col("distance_km").alias("stated_km"), gc.alias("great_circle_km"),
        F.when(~loop & gc.isNotNull() & (gc != 0), F.col("distance_km") / gc).alias("ratio"),
        loop.alias("is_loop"),
    )


def with_chemistry(vehicles: DataFrame, specs: DataFrame,
                   default: str = P.DEFAULT_CHEMISTRY) -> DataFrame:
    """Resolve a vehicle's chemistry against the spec table (unknown or null -> default)
    and attach ``cycle_life``, ``degradation_rate`` and ``max_charge_rate_c``."""
    s = F.broadcast(specs.select(F.col("chemistry").alias("_chem"), "cycle_life",
                                 "degradation_rate", "max_charge_rate_c"))
    known = F.broadcast(specs.select(F.col("chemistry").alias("_known")))
    df = vehicles.join(known, F.col("battery_chemistry") == F.col("_known"), "left")
    df = df.withColumn("_chem", F.coalesce(F.col("_known"), F.lit(default))).drop("_known")
    return df.join(s, "_chem", "left").withColumn("resolved_chemistry", F.col("_chem")).drop("_chem")


def charger_selection(vehicles: DataFrame, depots: DataFrame, specs: DataFrame,
                      chargers: DataFrame, fast_kw: float = P.FAST_CHARGE_KW) -> DataFrame:
    """Strongest charger type within min(depot limit, C-rate x capacity), else the weakest."""
    v = with_chemistry(vehicles, specs)
    dep = F.broadcast(depots.select(F.col("depot_id").alias("home_depot_id"), "max_charger_power_kw"))
    v = v.join(dep, "home_depot_id", "left").withColumn(
        "limit_kw", F.least(F.col("max_charger_power_kw"),
                            F.col("max_charge_rate_c") * F.col("battery_capacity_kwh")))
    c = chargers.select("charger_type", "power_kw").withColumn(
        "_weakest", F.col("power_kw") == F.min("power_kw").over(Window.partitionBy(F.lit(1))))
    c = F.broadcast(c)
    cand = v.join(c, (c["power_kw"] <= v["limit_kw"]) | c["_weakest"], "left")
    fits = F.col("power_kw") <= F.col("limit_kw")
    best = cand.groupBy("vehicle_id", "home_depot_id", "limit_kw").agg(
        F.max_by(F.struct("charger_type", "power_kw"),
                 F.struct(F.coalesce(fits, F.lit(False)),
                          F.when(fits, F.col("power_kw")).otherwise(-F.col("power_kw")),
                          F.col("charger_type"))).alias("c"))
    return best.select(
        "vehicle_id", "home_depot_id", F.col("limit_kw").cast("double").alias("limit_kw"),
        F.col("c.charger_type").alias("charger_type"), F.col("c.power_kw").alias("power_kw"),
        (F.col("c.power_kw") >= fast_kw).alias("is_fast"),
    )


def age_baseline(vehicles: DataFrame, as_of: str = "2025-01-06") -> DataFrame:
    """Days in service at ``as_of`` and the age-based baseline health."""
    days = greatest_known(F.lit(0), F.datediff(F.lit(as_of).cast("date"), utc_date(F.col("in_service_at"))))
    truck = least_known(F.lit(100.0), greatest_known(F.lit(85.0), 100.0 - 0.005 * days))
    pod = least_known(F.lit(100.0), greatest_known(F.lit(92.0), 100.0 - 0.003 * days))
    base = F.when(F.col("registry") == "pods", pod).otherwise(truck)
    return vehicles.select(
        "vehicle_id", "vehicle_type", days.cast("long").alias("days_in_service"),
        base.alias("baseline_soh"), "initial_state_of_health_pct",
        (F.col("initial_state_of_health_pct") - base).alias("gap"),
    )


def enrich_pings(pings: DataFrame, vehicles: DataFrame, depots: DataFrame, specs: DataFrame,
                 routes: DataFrame, customers: DataFrame, drivers: DataFrame,
                 default_payload: int = P.DEFAULT_PAYLOAD_KG) -> DataFrame:
    """Attach vehicle, depot, chemistry, route, customer and driver attributes to pings."""
    v = vehicles.select("vehicle_id", F.lit(True).alias("vehicle_known"), "home_depot_id", "battery_capacity_kwh",
                        "battery_chemistry", F.col("payload_capacity_kg").alias("_payload"))
    df = pings.select("event_id", "vehicle_id", "route_id", "customer_id", "driver_id").join(v, "vehicle_id", "left")
    # A chemistry missing from the spec table (or a vehicle missing from the
    # registry) resolves to the default chemistry, then takes its cycle life.
    known = F.broadcast(specs.select(F.col("chemistry").alias("battery_chemistry"), F.lit(True).alias("_chem_known")))
    df = df.join(known, "battery_chemistry", "left").withColumn(
        "_chem", F.when(F.col("_chem_known"), F.col("battery_chemistry")).otherwise(F.lit(P.DEFAULT_CHEMISTRY)))
    life = F.broadcast(specs.select(F.col("chemistry").alias("_chem"), "cycle_life"))
    df = df.join(life, "_chem", "left").withColumn("battery_chemistry", F.col("_chem"))
    dep = F.broadcast(depots.select(F.col("depot_id").alias("home_depot_id"), F.col("region").alias("depot_region")))
    rt = F.broadcast(routes.select("route_id", F.col("distance_km").alias("route_distance_km"),
                                   F.lit(True).alias("_rk")))
    # Customers and drivers grow with the business, so their measured size decides how they are joined.
    cu = customers.select("customer_id", F.col("sla_otif_target_pct").alias("customer_sla_target_pct"), F.lit(True).alias("_ck"))
    dr = drivers.select("driver_id", F.col("license_class").alias("driver_license_class"), F.lit(True).alias("_dk"))
    df = df.join(dep, "home_depot_id", "left").join(rt, "route_id", "left").join(cu, "customer_id", "left") \
           .join(dr, "driver_id", "left")
    def known(idc, flag):
        return F.when(F.col(idc).isNotNull(), F.coalesce(F.col(flag), F.lit(False)))
    return df.select(
        "event_id", "vehicle_id", F.coalesce("vehicle_known", F.lit(False)).alias("vehicle_known"),
        "home_depot_id", "depot_region", "battery_capacity_kwh",
        "battery_chemistry", "cycle_life",
        F.coalesce("_payload", F.lit(default_payload)).cast("long").alias("payload_capacity_kg"),
        "route_distance_km", known("route_id", "_rk").alias("route_known"),
        "customer_sla_target_pct", known("customer_id", "_ck").alias("customer_known"),
        "driver_license_class", known("driver_id", "_dk").alias("driver_known"),
    )
