"""A daily mart of distance and energy per vehicle that follows the landing of pings.

A ping that lands late changes its own day, and also the vehicle's next day with pings, whose first step starts from it. Each
refresh works out these days from the mart itself, reads the pings of just those dates, and writes these dates. A date keeps its versions side by side, in ``date=<date>/landed=<landing day>``, and the latest counts. An
interrupted refresh can thus be run again, as can one of an earlier day, without any change to the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlane.functions.timecols import hour_floor, utc_date
from voltlane.operators.series import counter_deltas
from voltlane.streaming.common import read_or_none

MART_COLUMNS = ("vehicle_id", "date", "pings", "km", "kwh", "landings", "last_landed")
#: A day's last ping, from which the vehicle's next day goes on.
LAST_PING = ("ts", "event_id", "cumulative_distance_km", "energy_kwh")
_SCHEMA = ("vehicle_id string, pings long, km double, kwh double, landings long, last_landed date, "
           "last struct<ts: timestamp, event_id: string, cumulative_distance_km: double, energy_kwh: double>, date date, landed date")


def landing_days(pings: DataFrame) -> list[dt.date]:
    """UTC dates on which pings landed, in order: one value for each day of operation."""
    return sorted(r[0] for r in pings.select(utc_date(F.col("received_at"))).distinct().collect())


def current_mart(spark: SparkSession, path: str, before: dt.date | None = None) -> DataFrame:
    """The latest version of every date, or the latest written for landing days earlier than ``before``."""
    stored = read_or_none(spark, path)
    if stored is None:
        return spark.createDataFrame([], _SCHEMA)
    if before is not None:
        stored = stored.where(F.col("landed") < F.lit(before))
    # Both columns are folder names, so this reads no data; there is one row for each date.
    latest = stored.groupBy("date").agg(F.max("landed").alias("landed"))
    return stored.join(F.broadcast(latest), ["date", "landed"], "left_semi")


def refresh_mart(pings: DataFrame, landed_on: dt.date, path: str) -> None:
    """Bring the mart at ``path`` up to date with the pings that landed on one day; earlier days must be in already.

    ``pings`` are deduplicated and may hold later landings, which are left out. A refresh reads few of them if they are a
    table with folders by ``landed``, the UTC date of landing, and ``event_date``.
    """
    spark = pings.sparkSession
    day = F.col("landed") if "landed" in pings.columns else utc_date(F.col("received_at"))
    landed = pings.select("vehicle_id", *LAST_PING, F.col("event_date").alias("date"), day.alias("landed")).where(F.col("landed") <= F.lit(landed_on))
    mart = current_mart(spark, path, landed_on)
    new = landed.where(F.col("landed") == F.lit(landed_on)).select("vehicle_id", "date", F.lit(True).alias("_new"))
    series = Window.partitionBy("vehicle_id").orderBy("date")  # a row for each vehicle and day
    days = mart.select("vehicle_id", "date", "last").unionByName(new, allowMissingColumns=True).groupBy("vehicle_id", "date").agg(
        F.max("last").alias("last"), F.max("_new").alias("_new"))
    days = days.withColumn("_changed", F.coalesce("_new", F.lag("_new").over(series), F.lit(False)))
    days = days.withColumn("_before_change", ~F.col("_changed") & F.coalesce(F.lead("_changed").over(series), F.lit(False)))
    days = days.where("_changed or _before_change").persist()
    try:
        changed = days.where("_changed").select("vehicle_id", "date")
        # Dates are few. Known beforehand, they limit the folders that are read.
        dates = F.col("date").isin([r.date for r in changed.select("date").distinct().collect()])
        openings = days.where("_before_change").select("vehicle_id", "last.*")
        steps = landed.where(dates).join(changed, ["vehicle_id", "date"], "left_semi").unionByName(openings, allowMissingColumns=True)
        steps = counter_deltas(steps.withColumn("event_hour", hour_floor(F.col("ts")))).where("date is not null")
        rows = steps.groupBy("vehicle_id", "date").agg(
            F.count(F.lit(1)).alias("pings"), F.sum("d_km").alias("km"), F.sum("d_kwh").alias("kwh"),
            F.size(F.collect_set("landed")).cast("long").alias("landings"), F.max("landed").alias("last_landed"),
            F.max_by(F.struct(*LAST_PING), F.struct("ts", "event_id")).alias("last"))
        kept = mart.where(dates).drop("landed").join(changed, ["vehicle_id", "date"], "left_anti")
        (rows.unionByName(kept).withColumn("landed", F.lit(landed_on)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date", "landed").parquet(path))
    finally:
        days.unpersist()
