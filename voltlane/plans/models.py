"""Jobs that fit and apply the learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane import params as P
from voltlane.functions.timecols import utc_date, utc_hour
from voltlane.operators import metrics, models, sessions, weather
from voltlane.operators.dimensions import vehicle_dimension
from voltlane.operators.ledger import current_ledger
from voltlane.plans.battery import trips_with_weather
from voltlane.plans.inputs import Inputs
from voltlane.session import new_version_path
from voltlane.sources import mapping

CUTOFF = "2025-02-17"


def consumption_model(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Fit trip energy on trips before ``cutoff``; predict later trips (km >= 10, known energy)."""
    inp = Inputs(spark, root)
    pings = inp.pings()
    v = vehicle_dimension(inp.table("trucks"), inp.table("pods"))
    t = trips_with_weather(inp, sessions.trip_segments(pings).where((F.col("km") >= 10) & F.col("kwh").isNotNull()))
    t = t.join(metrics.vehicle_profile(pings).select("vehicle_id", "oem"), "vehicle_id", "left") \
         .join(v.select("vehicle_id", "payload_capacity_kg"), "vehicle_id", "left")
    t = models.consumption_features(t).persist()
    cut = F.to_timestamp(F.concat(F.lit(cutoff), F.lit("T00:00:00Z")), "yyyy-MM-dd'T'HH:mm:ssX")
    coef = models.fit_consumption(t.where(F.col("start_ts") < cut))
    models.save_coefficients(spark, coef, models.CONSUMPTION_NUMERIC, new_version_path(spark, "models/consumption"))
    out = models.predict_consumption(coef, t.where(F.col("start_ts") >= cut))
    return out.select("vehicle_id", "start_ts", "km", "kwh", "predicted_kwh")


def late_delivery_model(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Fit late-arrival risk on loaded legs dispatched before ``cutoff``; score later legs."""
    inp = Inputs(spark, root)
    m = inp.mapping
    legs = current_ledger(inp.table("shipment_ledger"), inp.table("shipment_changes")).where(
        ~F.col("is_deadhead") & F.col("delivered_on_time").isNotNull())
    legs = weather.dispatch_weather(legs, mapping.depots(m), inp.table("weather_hourly"), mapping.weather_factors(m))
    v = vehicle_dimension(inp.table("trucks"), inp.table("pods"))
    legs = legs.join(v.select("vehicle_id", "payload_capacity_kg"), "vehicle_id", "left")
    kmh = F.when(F.col("origin_depot_id") == F.col("dest_depot_id"), F.lit(P.URBAN_LOOP_KMH)).otherwise(F.lit(P.HIGHWAY_KMH))
    transit = F.col("planned_distance_km") / kmh
    feats = legs.select(
        "dispatch_id", "dispatched_at", (~F.col("delivered_on_time")).alias("late"), "route_id", "vehicle_type",
        (F.col("cargo_weight_kg") / F.greatest(F.coalesce("payload_capacity_kg", F.lit(P.DEFAULT_PAYLOAD_KG)), F.lit(1)))
        .cast("double").alias("load_ratio"),
        utc_hour(F.col("dispatched_at")).cast("double").alias("dispatch_hour"),
        F.dayofweek(utc_date(F.col("dispatched_at"))).cast("string").alias("weekday"),
        F.when(transit != 0, (F.unix_seconds("promised_arrival_at") - F.unix_seconds("dispatched_at")) / 3600.0 / transit)
        .alias("promise_buffer"),
        "dispatch_condition")
    feats = models.late_features(feats).persist()
    cut = F.to_timestamp(F.concat(F.lit(cutoff), F.lit("T00:00:00Z")), "yyyy-MM-dd'T'HH:mm:ssX")
    train = feats.where(F.col("dispatched_at") < cut)
    test = feats.where(F.col("dispatched_at") >= cut)
    classes = train.agg(F.count_distinct("late").alias("k"), F.avg(F.col("late").cast("double")).alias("share")).first()
    if classes["k"] is None or classes["k"] < 2:
        # One class only (or no training legs): the training share is the whole model.
        share = min(max(classes["share"] if classes["share"] is not None else 0.5, 0.01), 0.99)
        models.save_coefficients(spark, [share], [], new_version_path(spark, "models/late_delivery"))
        return test.select("dispatch_id", "late", F.lit(share).alias("p_late"))
    model = models.fit_late(train)
    models.save_model(model, models.LATE_NUMERIC + models.LATE_CATEGORICAL, new_version_path(spark, "models/late_delivery"))
    return models.predict_late(model, test).select("dispatch_id", "late", "p_late")
