"""Jobs over landed telemetry: silver, quarantine, per-vehicle series, alerts and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.timecols import utc_date
from voltlane.operators import activity, alerts, fields, mart, metrics, quality, series, silver
from voltlane.operators.dimensions import vehicle_dimension
from voltlane.operators.numbering import budget_prefix
from voltlane.operators.render import render_payload
from voltlane.plans.inputs import Inputs
from voltlane.session import new_version_path
from voltlane.sources import mapping
from voltlane.sources.sinks import write_lines, write_table


def telemetry_silver(spark: SparkSession, root: str) -> DataFrame:
    """Land raw lines in bronze, quarantine invalid lines, and write deduplicated silver pings
    partitioned by event date and vehicle family."""
    inp = Inputs(spark, root)
    raw = inp.table("telemetry_raw")
    write_table(raw.withColumn("landed_date", utc_date(F.col("received_at"))), "telemetry_bronze", ["landed_date"])
    write_table(inp.rejected(), "telemetry_quarantine")
    out = write_table(inp.silver(from_landed=True).select(*silver.SILVER_COLUMNS, "event_date"), "telemetry_silver",
                      ["event_date", "vehicle_type"])
    # Point later jobs at this table with the session setting voltlane.silver.path.
    return silver.silver_columns(out)


def telemetry_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row that cannot become a ping, with the first reason, as its own table."""
    return write_table(silver.quarantine(Inputs(spark, root).table("telemetry_raw")), "telemetry_quarantine")


def counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed seconds and odometer/energy increments per ping."""
    d = series.counter_deltas(Inputs(spark, root).pings())
    return d.select("event_id", "vehicle_id", "oem", "ts", "elapsed_s", "d_km", "d_kwh")


def energy_efficiency_by_oem(spark: SparkSession, root: str) -> DataFrame:
    """Each maker's kWh per km from consecutive-ping increments."""
    return series.energy_efficiency_by_oem(series.counter_deltas(Inputs(spark, root).pings()))


def running_counters(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime km and kWh per ping from increments and the rollup's opening balance."""
    inp = Inputs(spark, root)
    return series.running_counters(series.counter_deltas(inp.pings()), inp.table("daily_rollup"))


def continuity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Falling counters, rising health, charge jumps and impossible GPS speed between pings."""
    return series.continuity_violations(Inputs(spark, root).pings())


def low_soc_latch(spark: SparkSession, root: str) -> DataFrame:
    """Low-charge state with hysteresis per ping."""
    return series.low_soc_latch(Inputs(spark, root).pings())


def distance_milestones(spark: SparkSession, root: str) -> DataFrame:
    """One event per 50 km covered since the vehicle's first odometer reading."""
    return series.distance_milestones(Inputs(spark, root).pings())


def derive_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Ignition, login, charging and tell-tale events derived from timer pings."""
    return activity.derive_triggers(Inputs(spark, root).pings())


def cadence_downsample(spark: SparkSession, root: str) -> DataFrame:
    """Timer pings thinned to each family's reporting interval; event pings pass."""
    inp = Inputs(spark, root)
    return activity.cadence_downsample(inp.pings(), mapping.vehicle_types(inp.mapping))


def activity_states(spark: SparkSession, root: str) -> DataFrame:
    """Charging, en route or idle per ping, with stale speed zeroed and the dispatch window flagged."""
    return activity.activity_states(Inputs(spark, root).pings()).select(
        "event_id", "vehicle_id", "ts", "activity", "speed_clean_kmh", "in_dispatch_window")


def utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Seconds driving, charging, idle and unknown per vehicle and day."""
    return activity.utilisation(activity.activity_states(Inputs(spark, root).pings()))


def alert_events(spark: SparkSession, root: str) -> DataFrame:
    """One classed alert row per (vehicle, instant, code) from either alert shape."""
    return alerts.alert_events(Inputs(spark, root).silver())


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Low-charge and cold-battery alerts raised on every ping."""
    return alerts.threshold_alerts(Inputs(spark, root).silver())


def fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Latching faults collapsed into episodes; each momentary alert is its own episode."""
    return alerts.fault_episodes(alerts.alert_events(Inputs(spark, root).silver()))


def heartbeat_suppress(spark: SparkSession, root: str) -> DataFrame:
    """Fault reports kept at most once per 15 minutes within each episode."""
    return alerts.heartbeat_suppress(alerts.alert_events(Inputs(spark, root).silver()))


def sensor_defect_flags(spark: SparkSession, root: str) -> DataFrame:
    """Planted-defect flags per ping; flagged pings and clean pings are written to separate tables."""
    flagged = quality.sensor_defect_flags(Inputs(spark, root).silver()).select(
        *silver.SILVER_COLUMNS, "soc_extreme", "cargo_missing", "position_zero", "any_defect")
    out = write_table(flagged, "pings_defect_flags")
    write_table(out.where(F.col("any_defect")), "pings_defect_quarantine")
    write_table(out.where(~F.col("any_defect")).select(*silver.SILVER_COLUMNS), "pings_clean")
    return out.select("event_id", "vehicle_id", "soc_extreme", "cargo_missing", "position_zero", "any_defect")


def inject_defects(spark: SparkSession, root: str) -> DataFrame:
    """A repeatably corrupted copy of the pings at the planted-defect rates."""
    return quality.inject_defects(Inputs(spark, root).pings()).drop("vehicle_type")


def pod_flat(spark: SparkSession, root: str) -> DataFrame:
    """Pod perception, path-planning and safety fields as plain columns."""
    return metrics.pod_flat(Inputs(spark, root).silver(with_body=True))


def pod_safety_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-pod safety figures over its messages and distance."""
    inp = Inputs(spark, root)
    flat = metrics.pod_flat(inp.silver(with_body=True))
    return metrics.pod_safety_summary(flat, series.counter_deltas(inp.pings()))


def driver_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Harsh events per driver and their rate per 100 km driven."""
    return metrics.driver_behaviour(series.counter_deltas(Inputs(spark, root).pings()))


def volume_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Expected against observed timer messages per family and day."""
    inp = Inputs(spark, root)
    vehicles = vehicle_dimension(inp.table("trucks"), inp.table("pods"))
    return metrics.volume_completeness(inp.pings(), vehicles, mapping.vehicle_types(inp.mapping))


def landing_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Invalid, redelivered and late lines per landing source."""
    landed = silver.parse_landed(Inputs(spark, root).table("telemetry_raw"))
    return quality.landing_quality_audit(landed.select(
        "source", "received_at", "reason", F.col("_ts").alias("ts"), silver.field(F.col("_v"), "event_id").alias("event_id")))


def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Pings and approximate distinct vehicles per day and family."""
    return metrics.approx_distinct_vehicles(Inputs(spark, root).pings())


def approx_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate driving-speed percentiles per maker."""
    return metrics.approx_speed_percentiles(activity.activity_states(Inputs(spark, root).pings()))


def efficiency_rollup_cube(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency by family, maker and day with subtotals."""
    return metrics.efficiency_cube(series.counter_deltas(Inputs(spark, root).pings()))


def vehicle_efficiency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Five most efficient vehicles per maker (at least 100 km)."""
    inp = Inputs(spark, root)
    pings = inp.pings()
    return metrics.vehicle_efficiency_rank(series.counter_deltas(pings), metrics.vehicle_profile(pings))


def top_fault_codes(spark: SparkSession, root: str) -> DataFrame:
    """Three latching codes with the most episodes per maker."""
    inp = Inputs(spark, root)
    s = inp.silver()
    return metrics.top_fault_codes(alerts.fault_episodes(alerts.alert_events(s)), metrics.vehicle_profile(s))


def render_oem_payload(spark: SparkSession, root: str) -> DataFrame:
    """Silver pings rendered back into each maker's wire message."""
    inp = Inputs(spark, root)
    pings = inp.pings(with_body=True).where(F.col("oem_known"))
    return render_payload(pings, mapping.oem_aliases(inp.mapping))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON field that each maker sends, with type and frequency, and mapped fields that never come."""
    inp = Inputs(spark, root)
    return fields.field_profile(inp.silver(with_body=True), mapping.oem_aliases(inp.mapping))


def daily_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily distance and energy per vehicle, kept current landing day by landing day."""
    inp = Inputs(spark, root)
    pings = inp.pings()
    path = new_version_path(spark, "daily_mart")
    by_landing = write_table(pings.select("vehicle_id", *mart.LAST_PING, "event_date", utc_date(F.col("received_at")).alias("landed")),
                             "daily_mart_pings", ["landed", "event_date"])
    for day in mart.landing_days(pings):
        mart.refresh_mart(by_landing, day, path)
    return mart.current_mart(spark, path).select(*mart.MART_COLUMNS)


def archive_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Silver pings written as one dataset per vehicle family, with what each holds."""
    inp = Inputs(spark, root)
    written = write_table(inp.silver().select(*silver.SILVER_COLUMNS), "telemetry_archive", ["vehicle_type"], few=True)
    return written.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def byte_budget_export(spark: SparkSession, root: str, budget: int = P.FILE_BYTE_BUDGET) -> DataFrame:
    """Per family, the longest chronological prefix of raw lines within the file budget, written as NDJSON."""
    inp = Inputs(spark, root)
    pings = inp.pings(with_body=True).select(
        "vehicle_type", "ts", "event_id", "body", (F.octet_length("body") + 1).alias("_bytes"))
    kept = budget_prefix(pings, "vehicle_type", "_bytes", budget)
    in_order = kept.repartition("vehicle_type").sortWithinPartitions("vehicle_type", "ts", "event_id")
    write_lines(in_order.select(F.col("body").alias("line"), "vehicle_type"),
                "byte_budget_export", partition_by=["vehicle_type"])
    totals = pings.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("rows_total"))
    k = kept.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("rows_kept"), F.sum("_bytes").alias("bytes_kept"),
                                          F.max("ts").alias("last_ts_kept"))
    out = totals.join(k, totals["vehicle_type"].eqNullSafe(k["vehicle_type"]), "left")
    return out.select(totals["vehicle_type"], F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"),
                      F.coalesce("bytes_kept", F.lit(0)).cast("long").alias("bytes_kept"), "rows_total",
                      "last_ts_kept")
