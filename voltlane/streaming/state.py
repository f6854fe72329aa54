"""Per-vehicle latest state across micro-batches, kept as a versioned table in the checkpoint folder.

Each micro-batch inserts its unseen events (as in the live ingest), merges
them with the previous state version (one row per vehicle) and writes the next
version under its batch id. A restart replays the batch against the same
previous version, so the result does not change. A saved snapshot can seed
the first version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlane.functions.timecols import hour_floor
from voltlane.operators import silver
from voltlane.streaming.common import hub_stream, landed_stream, read_or_none, run_available, write_batch
from voltlane.streaming.ingest import earliest_landing, unseen

STATE_COLUMNS = ("vehicle_id", "last_ts", "last_event_id", "soc_pct", "cumulative_distance_km", "events",
                 "late_events", "max_ts", "last_received_at", "max_ts_before_last")


def _previous_state(spark: SparkSession, state_path: str, batch_id: int, seed: DataFrame | None) -> DataFrame | None:
    """The version before ``batch_id``. Each version holds every vehicle, so just one is read; finding it reads folder names."""
    st = read_or_none(spark, state_path)
    last = st.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0] if st is not None else None
    return seed if last is None else st.where(F.col("batch_id") == last).select(*STATE_COLUMNS)


def with_latest_landed_before(events: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the greatest ``ts`` of the vehicle's events that landed strictly earlier.

    Windows span one landing hour of a vehicle; earlier hours come in through their maxima.
    """
    r = F.unix_micros("received_at")
    hours = events.withColumn("_hour", hour_floor(F.col("received_at")))
    within = Window.partitionBy("vehicle_id", "_hour").orderBy(r).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("vehicle_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    past = hours.groupBy("vehicle_id", "_hour").agg(F.max("ts").alias("_max")).select("vehicle_id", "_hour", F.max("_max").over(earlier).alias("_past"))
    return hours.withColumn("_in_hour", F.max("ts").over(within)).join(past, ["vehicle_id", "_hour"]).withColumn(
        name, F.greatest("_in_hour", "_past")).drop("_hour", "_in_hour", "_past")


def seed_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """State rows from a saved snapshot (vehicle_id, ts, event_id, soc_pct, cumulative_distance_km)."""
    return snapshot.select(
        "vehicle_id", F.col("ts").alias("last_ts"), F.col("event_id").alias("last_event_id"), "soc_pct",
        "cumulative_distance_km", F.lit(0).cast("long").alias("events"), F.lit(0).cast("long").alias("late_events"),
        F.col("ts").alias("max_ts"), F.lit(None).cast("timestamp").alias("last_received_at"),
        F.lit(None).cast("timestamp").alias("max_ts_before_last"))


def state_batch(batch: DataFrame, batch_id: int, mapping_files: DataFrame, out_dir: str,
                seed: DataFrame | None) -> None:
    spark = batch.sparkSession
    pings = earliest_landing(silver.parsed_pings(batch, mapping_files)).where(~F.col("is_legacy")).select(
        "event_id", "event_date", "vehicle_id", "ts", "received_at", "soc_pct", "cumulative_distance_km").persist()
    new = unseen(pings, f"{out_dir}/seen", batch_id).persist()
    try:
        write_batch(new.select("event_id", "event_date"), f"{out_dir}/seen", batch_id, ("event_date",))
        prev = _previous_state(spark, f"{out_dir}/state", batch_id, seed)
        ev = with_latest_landed_before(
            new.select("vehicle_id", "event_id", "ts", "received_at", "soc_pct", "cumulative_distance_km"), "_batch_before")
        if prev is not None:
            p = prev.select("vehicle_id", F.col("max_ts").alias("_p_max"), F.col("last_received_at").alias("_p_recv"),
                            F.col("max_ts_before_last").alias("_p_before"))
            ev = ev.join(p, "vehicle_id", "left")
            from_state = (F.when(F.col("_p_recv").isNull() | (F.col("received_at") > F.col("_p_recv")), F.col("_p_max"))
                          .otherwise(F.col("_p_before")))
        else:
            from_state = F.lit(None).cast("timestamp")
        threshold = F.greatest(from_state, F.col("_batch_before"))
        ev = ev.withColumn("_late", F.coalesce(F.col("ts") < threshold, F.lit(False)))
        last_recv = F.max("received_at")
        agg = ev.groupBy("vehicle_id").agg(
            F.max_by(F.struct("ts", "event_id", "soc_pct", "cumulative_distance_km"), F.struct("ts", "event_id")).alias("_last"),
            F.count(F.lit(1)).alias("_n"), F.count_if("_late").alias("_nl"), F.max("ts").alias("_max"),
            last_recv.alias("_recv"),
            F.max_by("received_at", "received_at").alias("_recv2"))
        before_last = ev.join(agg.select("vehicle_id", "_recv"), "vehicle_id").where(
            F.col("received_at") < F.col("_recv")).groupBy("vehicle_id").agg(F.max("ts").alias("_before"))
        agg = agg.join(before_last, "vehicle_id", "left")
        cur = agg.select("vehicle_id", F.col("_last.ts").alias("last_ts"), F.col("_last.event_id").alias("last_event_id"),
                         F.col("_last.soc_pct").alias("soc_pct"),
                         F.col("_last.cumulative_distance_km").alias("cumulative_distance_km"),
                         F.col("_n").alias("events"), F.col("_nl").alias("late_events"), F.col("_max").alias("max_ts"),
                         F.col("_recv").alias("last_received_at"), F.col("_before").alias("max_ts_before_last"))
        if prev is not None:
            a = prev.alias("a")
            b = cur.alias("b")
            j = a.join(b, "vehicle_id", "full")
            pick_b = F.col("a.last_ts").isNull() | (
                F.struct(F.col("b.last_ts"), F.col("b.last_event_id")) > F.struct(F.col("a.last_ts"), F.col("a.last_event_id")))
            same_recv = F.col("a.last_received_at") == F.col("b.last_received_at")
            merged = j.select(
                "vehicle_id",
                *[F.when(F.col("b.last_ts").isNotNull() & pick_b, F.col("b." + c)).otherwise(F.col("a." + c)).alias(c)
                  for c in ("last_ts", "last_event_id", "soc_pct", "cumulative_distance_km")],
                (F.coalesce(F.col("a.events"), F.lit(0)) + F.coalesce(F.col("b.events"), F.lit(0))).alias("events"),
                (F.coalesce(F.col("a.late_events"), F.lit(0)) + F.coalesce(F.col("b.late_events"), F.lit(0))).alias("late_events"),
                F.greatest("a.max_ts", "b.max_ts").alias("max_ts"),
                F.coalesce(F.col("b.last_received_at"), F.col("a.last_received_at")).alias("last_received_at"),
                F.when(F.col("b.last_received_at").isNull(), F.col("a.max_ts_before_last"))
                .when(same_recv, F.greatest("a.max_ts_before_last", "b.max_ts_before_last"))
                .otherwise(F.greatest("a.max_ts", "b.max_ts_before_last")).alias("max_ts_before_last"),
            )
        else:
            merged = cur
        write_batch(merged.select(*STATE_COLUMNS), f"{out_dir}/state", batch_id)
    finally:
        new.unpersist()
        pings.unpersist()


def stream_vehicle_state(spark: SparkSession, landing_path: str | None, mapping_files: DataFrame, out_dir: str,
                         snapshot: DataFrame | None = None, max_files_per_trigger: int | None = 1,
                         kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Run the per-vehicle state stream over everything landed; return the latest state per vehicle.

    Lines come from Parquet files at ``landing_path`` or, with ``kafka_options``, from a hub.
    """
    seed = seed_from_snapshot(snapshot) if snapshot is not None else None
    mf = mapping_files.persist()
    lines = hub_stream(spark, kafka_options) if kafka_options is not None else \
        landed_stream(spark, landing_path, max_files_per_trigger)
    q = (lines.writeStream
         .foreachBatch(lambda df, bid: state_batch(df, bid, mf, out_dir, seed))
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    run_available(q)
    return _previous_state(spark, f"{out_dir}/state", 1 << 62, seed).select("vehicle_id", "last_ts", "soc_pct", "cumulative_distance_km", "events", "late_events")
