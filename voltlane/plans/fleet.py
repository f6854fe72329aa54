"""Jobs over the shipment ledger, the registries, mapping lookups, weather and grid series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.operators import arrivals, dimensions, grid, ledger, metrics, series, state, weather
from voltlane.operators.dimensions import vehicle_dimension
from voltlane.plans.inputs import Inputs
from voltlane.sources import mapping
from voltlane.sources.sinks import write_lines, write_table


def _ledger(inp: Inputs) -> DataFrame:
    return ledger.current_ledger(inp.table("shipment_ledger"), inp.table("shipment_changes"))


def _vehicles(inp: Inputs) -> DataFrame:
    return vehicle_dimension(inp.table("trucks"), inp.table("pods"))


# ------------------------------------------------------------------ ledger

def shipment_ledger_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger from the snapshot and change log, written as a new table version."""
    return write_table(_ledger(Inputs(spark, root)), "shipment_ledger_current").select(*ledger.LEDGER_COLUMNS)


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger from the change log alone."""
    return ledger.apply_changes(Inputs(spark, root).table("shipment_changes"))


def ledger_to_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger as a numbered change log."""
    out = ledger.ledger_to_changes(_ledger(Inputs(spark, root)))
    return out.select("dispatch_id", "change_type", "change_seq", "changed_at", "message_type",
                      "actual_arrival_at", "delivered_on_time")


def chronological_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows numbered by dispatch time (ties by dispatch id)."""
    return ledger.chronological_ledger(Inputs(spark, root).table("shipment_ledger"))


def ops_dashboard_daily(spark: SparkSession, root: str) -> DataFrame:
    """Legs, empty running share and on-time share per dispatch day."""
    return ledger.ops_daily(_ledger(Inputs(spark, root)))


def deadhead_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Empty running share per route and overall."""
    return ledger.deadhead_ratio(_ledger(Inputs(spark, root)))


def fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Cargo over offered payload per vehicle on loaded legs."""
    inp = Inputs(spark, root)
    return ledger.fill_rate(_ledger(inp), _vehicles(inp))


def _otif(inp: Inputs) -> DataFrame:
    return ledger.otif_by_customer(_ledger(inp), mapping.customers(inp.mapping))


def otif_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """On-time share per customer against its target."""
    return _otif(Inputs(spark, root))


def sla_penalty(spark: SparkSession, root: str) -> DataFrame:
    """SLA tier and penalty rate per customer."""
    inp = Inputs(spark, root)
    return ledger.sla_penalty(_otif(inp), mapping.sla_tiers(inp.mapping))


def driver_assignment(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable driver per truck leg from the departure depot's pool."""
    inp = Inputs(spark, root)
    return ledger.assign_driver(_ledger(inp), mapping.drivers_raw(inp.mapping))


def ledger_ndjson_export(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger written as compact NDJSON with explicit nulls."""
    lines = ledger.ndjson_lines(_ledger(Inputs(spark, root)))
    write_lines(lines, "shipment_ledger_ndjson")
    return lines


def _legs_with_weather(inp: Inputs) -> DataFrame:
    m = inp.mapping
    return weather.dispatch_weather(_ledger(inp), mapping.depots(m), inp.table("weather_hourly"),
                                    mapping.weather_factors(m))


def expected_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Expected energy per leg from distance, load share and dispatch weather."""
    inp = Inputs(spark, root)
    return metrics.expected_consumption(_legs_with_weather(inp), _vehicles(inp)).select(
        "dispatch_id", "load_ratio", "weather_factor", "expected_kwh")


def leg_eta(spark: SparkSession, root: str) -> DataFrame:
    """Nominal transit, promise buffer and weather-adjusted ETA per leg."""
    return metrics.leg_eta(_legs_with_weather(Inputs(spark, root)))


def sustainability_report(spark: SparkSession, root: str) -> DataFrame:
    """Freight work and carbon avoided per customer."""
    inp = Inputs(spark, root)
    m = inp.mapping
    legs = metrics.expected_consumption(_legs_with_weather(inp), _vehicles(inp)).where(
        ~F.col("is_deadhead") & F.col("actual_arrival_at").isNotNull())
    return metrics.sustainability(legs, mapping.customers(m), mapping.depots(m), inp.table("grid_hourly"))


def ping_leg_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each ping's ledger leg by time interval."""
    inp = Inputs(spark, root)
    return state.attach_leg(inp.pings(), _ledger(inp)).select(
        "event_id", "vehicle_id", "ts", "dispatch_id", "shipment_id", "customer_id")


def leg_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Measured distance and energy of each leg against plan and expectation."""
    inp = Inputs(spark, root)
    return state.leg_actuals(series.counter_deltas(inp.pings()), metrics.expected_consumption(_legs_with_weather(inp), _vehicles(inp)))


def arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged arrivals, which decide on-time shares and penalties, against when GPS first shows the vehicle at its destination."""
    inp = Inputs(spark, root)
    return arrivals.arrival_audit(inp.pings(), _ledger(inp), mapping.depots(inp.mapping))


def _positions(inp: Inputs) -> DataFrame:
    return state.route_position(inp.pings(), _ledger(inp), mapping.depots(inp.mapping))


def route_position(spark: SparkSession, root: str) -> DataFrame:
    """Expected straight-line position of driving pings; (0, 0) fixes repaired."""
    return _positions(Inputs(spark, root)).drop("latitude", "longitude")


def leg_detours(spark: SparkSession, root: str) -> DataFrame:
    """Sideways bow of each leg's road, and how far its pings strayed from it."""
    return state.leg_detours(_positions(Inputs(spark, root)))


def latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's last known state and open leg."""
    inp = Inputs(spark, root)
    return state.latest_state(inp.pings(), _ledger(inp))


def _position_state(inp: Inputs) -> DataFrame:
    return state.vehicle_position_state(inp.pings(), _ledger(inp), _vehicles(inp))


def reachable_routes(spark: SparkSession, root: str) -> DataFrame:
    """Route edges each vehicle can cover from its current depot."""
    inp = Inputs(spark, root)
    return state.reachable_routes(_position_state(inp), dimensions.route_edges(mapping.routes(inp.mapping)))


def dispatch_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Charge, wait, dispatch or stranded for each parked vehicle."""
    inp = Inputs(spark, root)
    st = _position_state(inp)
    edges = dimensions.route_edges(mapping.routes(inp.mapping))
    return state.dispatch_readiness(st, state.reachable_routes(st, edges), edges)


def merge_saved_state(spark: SparkSession, root: str, saved_before: str = "2025-02-10T00:00:00Z") -> DataFrame:
    """Resume state: saved fields from the last ping before ``saved_before`` override defaults."""
    inp = Inputs(spark, root)
    cutoff = F.to_timestamp(F.lit(saved_before), "yyyy-MM-dd'T'HH:mm:ssX")
    saved = state.last_ping(inp.pings().where(F.col("ts") < cutoff), ["soc_pct", "cumulative_distance_km"])
    return state.merge_saved_state(_vehicles(inp), saved)


# ------------------------------------------------------------------ dimensions

def vehicle_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """One vehicle table from the truck and pod registries."""
    inp = Inputs(spark, root)
    return _vehicles(inp).select(*dimensions.VEHICLE_COLUMNS)


def dimension_topup(spark: SparkSession, root: str) -> DataFrame:
    """Registries with missing chemistry and payload filled, written as new tables."""
    inp = Inputs(spark, root)
    cols = ["vehicle_id", "vehicle_type", "battery_capacity_kwh", "battery_chemistry", "chemistry_filled",
            "payload_capacity_kg", "payload_filled"]
    filled = dimensions.topup(_vehicles(inp))
    for name, key in (("trucks", "truck_id"), ("pods", "pod_id")):
        registry = inp.table(name)
        values = filled.where(F.col("registry") == name).select(
            F.col("vehicle_id").alias(key), F.col("battery_chemistry").alias("_chemistry"), F.col("payload_capacity_kg").alias("_payload"))
        # The written registry has the columns of the one read, so the job can run on its own output.
        full = registry.join(values, key).withColumns({"battery_chemistry": F.col("_chemistry"), "payload_capacity_kg": F.col("_payload")})
        write_table(full.select(*registry.columns), f"{name}_topped_up")
    return filled.select(*cols)


def drivers_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Typed driver table with pool sizes."""
    return dimensions.drivers_dimension(Inputs(spark, root).mapping)


def keyed_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Every name-keyed mapping object as (file, entry, field, value) rows."""
    return dimensions.keyed_lookups(Inputs(spark, root).mapping)


def route_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed route edges."""
    return dimensions.route_edges(mapping.routes(Inputs(spark, root).mapping, keep_repeats=True))


def route_distance_check(spark: SparkSession, root: str) -> DataFrame:
    """Stated route distance against the great-circle distance of its depots."""
    m = Inputs(spark, root).mapping
    return dimensions.route_distance_check(mapping.routes(m, keep_repeats=True), mapping.depots(m))


def age_baseline(spark: SparkSession, root: str, as_of: str = "2025-01-06") -> DataFrame:
    """Days in service and age-based baseline health per vehicle."""
    return dimensions.age_baseline(_vehicles(Inputs(spark, root)), as_of)


def enriched_pings(spark: SparkSession, root: str) -> DataFrame:
    """Pings with vehicle, depot, chemistry, route, customer and driver attributes."""
    inp = Inputs(spark, root)
    m = inp.mapping
    return dimensions.enrich_pings(inp.pings(), _vehicles(inp), mapping.depots(m), mapping.battery_specs(m),
                                   mapping.routes(m), mapping.customers(m), mapping.drivers(m))


# ------------------------------------------------------------------ weather and grid

def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent condition per region and day."""
    return weather.daily_weather(Inputs(spark, root).table("weather_hourly"))


def weather_features(spark: SparkSession, root: str) -> DataFrame:
    """Road state, factor and temperature departure per hourly weather row."""
    inp = Inputs(spark, root)
    return weather.weather_features(inp.table("weather_hourly"), mapping.weather_factors(inp.mapping))


def hourly_spine(spark: SparkSession, root: str) -> DataFrame:
    """Complete region-by-hour weather grid."""
    return weather.hourly_spine(Inputs(spark, root).table("weather_hourly"))


def pings_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Region weather and consumption factors per ping."""
    inp = Inputs(spark, root)
    m = inp.mapping
    return weather.pings_with_weather(inp.pings(), mapping.routes(m), mapping.depots(m), _vehicles(inp),
                                      inp.table("weather_hourly"), mapping.weather_factors(m))


def carbon_rekey(spark: SparkSession, root: str) -> DataFrame:
    """Grid series re-keyed to hour of day, written to a new path."""
    return write_table(grid.carbon_rekey(Inputs(spark, root).table("grid_hourly")), "grid_by_hour_of_day")


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and carbon profile per zone, day type and hour."""
    return grid.hourly_profile(Inputs(spark, root).table("grid_hourly"))


def grid_rates_at_charging(spark: SparkSession, root: str) -> DataFrame:
    """Tariff, spot price and carbon intensity per charging ping."""
    inp = Inputs(spark, root)
    m = inp.mapping
    return grid.grid_rates_at_charging(inp.pings(), _vehicles(inp), mapping.depots(m), mapping.tariffs(m),
                                       inp.table("grid_hourly"))
