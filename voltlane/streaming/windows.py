"""Windowed live figures over the live silver stream: daily last readings and per-minute throughput.

Both run as update-mode aggregations whose state holds one row per key and
window; every micro-batch writes the windows it changed under its batch id,
and readers take the latest row per key. No row is dropped for lateness, so
a line landing days late still lands in its own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.functions.timecols import utc_date
from voltlane.streaming.common import latest_per_key, run_available, write_batch


def _run(agg: DataFrame, out_dir: str, partition_by: tuple[str, ...]) -> None:
    q = (agg.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: write_batch(df, f"{out_dir}/result", bid, partition_by))
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    run_available(q)


def stream_daily_rollup(live: DataFrame, out_dir: str) -> DataFrame:
    """One-day windows per vehicle: pings and the last event's readings; written partitioned by date."""
    agg = live.groupBy("vehicle_id", F.window("ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.max_by(F.struct("soc_pct", "energy_kwh", "cumulative_distance_km"), F.struct("ts", "event_id")).alias("r"))
    agg = agg.select("vehicle_id", F.col("w.start").alias("window_start"), "pings", "r.*") \
             .withColumn("date", utc_date(F.col("window_start")))
    _run(agg, out_dir, ("date",))
    res = live.sparkSession.read.parquet(f"{out_dir}/result")
    return latest_per_key(res.drop("date"), ["vehicle_id", "window_start"])


def stream_throughput(live: DataFrame, out_dir: str, width: str = "60 seconds") -> DataFrame:
    """Events, events per second and latest event time per window and vehicle family."""
    seconds = int(width.split()[0])
    agg = live.groupBy(F.window("ts", width).alias("w"), "vehicle_type").agg(
        F.count(F.lit(1)).alias("events"), F.max("ts").alias("latest_ts"))
    agg = agg.select(F.col("w.start").alias("window_start"), "vehicle_type", "events",
                     (F.col("events") / seconds).alias("events_per_s"), "latest_ts")
    _run(agg, out_dir, ())
    res = live.sparkSession.read.parquet(f"{out_dir}/result")
    return latest_per_key(res, ["window_start", "vehicle_type"]).select(
        "window_start", "vehicle_type", "events", "events_per_s", "latest_ts")


def live_silver_stream(spark: SparkSession, silver_path: str) -> DataFrame:
    schema = spark.read.parquet(silver_path).schema
    return spark.readStream.schema(schema).parquet(silver_path)
