"""Live telemetry ingest: parse, reconcile dialects and insert only unseen events into silver.

Redelivered lines can land weeks after the original, so a watermark-bounded
deduplication would let some through. Each micro-batch instead keeps the
earliest landing per event and anti-joins the batch against the silver rows
already written for the event dates present in the batch (partition-pruned
by ``event_date``): an insert-only merge whose lookup cost follows the
batch, not the history. Writes are stamped with the batch id, so a restart
that replays a batch rewrites the same output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlane.operators import silver
from voltlane.streaming.common import hub_stream, landed_stream, read_or_none, run_available, write_batch

LIVE_COLUMNS = ("event_id", "vehicle_id", "vehicle_type", "oem", "ts", "soc_pct", "speed_kmh", "energy_kwh",
                "cumulative_distance_km", "received_at")


def earliest_landing(pings: DataFrame) -> DataFrame:
    """One row per event within a batch: the earliest landing (then source, then line hash)."""
    w = Window.partitionBy("event_id").orderBy("received_at", "source", F.xxhash64("body"))
    return pings.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def unseen(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose event_id is not in earlier batches written at ``seen_path``."""
    spark = batch.sparkSession
    seen = read_or_none(spark, seen_path)
    if seen is None:
        return batch
    dates = batch.select("event_date").distinct()
    prior = seen.where(F.col("batch_id") < batch_id).join(dates, "event_date", "left_semi").select("event_date", "event_id")
    return batch.join(prior, ["event_date", "event_id"], "left_anti")


def ingest_batch(batch: DataFrame, batch_id: int, mapping_files: DataFrame, silver_path: str,
                 quarantine_path: str) -> None:
    """Quarantine invalid lines and insert the batch's unseen events into silver."""
    landed = silver.landed_pings(batch, mapping_files).persist()
    try:
        write_batch(silver.rejected(landed), quarantine_path, batch_id)
        pings = earliest_landing(landed.where("reason is null"))
        new = unseen(pings, silver_path, batch_id)
        write_batch(new.select(*silver.SILVER_COLUMNS, "event_date"), silver_path, batch_id, ("event_date",))
    finally:
        landed.unpersist()


def start_ingest(lines: DataFrame, mapping_files: DataFrame, out_dir: str, since: datetime | None = None, **trigger) -> StreamingQuery:
    """Start the ingest over a stream of landed lines and return the running query.

    ``trigger`` is Spark's, such as ``processingTime="10 seconds"``; without one the query ends with the input. It runs until
    the caller stops it, and when started again on the same ``out_dir`` goes on where it stopped. With ``since`` (a time with
    zone), lines that landed at or before it count as never sent: an event delivered before and again after it appears with
    the later landing. Start a new ``out_dir`` for another ``since``.
    """
    if since is not None:
        lines = lines.where(F.col("received_at") > F.lit(since))
    mf = mapping_files.persist()
    return (lines.writeStream
            .foreachBatch(lambda df, bid: ingest_batch(df, bid, mf, f"{out_dir}/silver", f"{out_dir}/quarantine"))
            .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(**trigger or {"availableNow": True}).start())


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Silver pings that the ingest into ``out_dir`` has written so far, also while it runs; needs one batch at least."""
    return spark.read.parquet(f"{out_dir}/silver").drop("batch_id")


def live_telemetry_stream(spark: SparkSession, landing_path: str | None, mapping_files: DataFrame, out_dir: str,
                          source: str | None = "event_hub/telemetry",
                          max_files_per_trigger: int | None = 1,
                          kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Run the live ingest over everything landed; return the silver written.

    Lines come from Parquet files at ``landing_path`` or, with
    ``kafka_options``, from a Kafka-compatible hub. ``out_dir`` holds
    ``silver/``, ``quarantine/`` and ``checkpoint/``; running again after a
    stop resumes from the checkpoint.
    """
    if kafka_options is not None:
        stream = hub_stream(spark, kafka_options)
    else:
        stream = landed_stream(spark, landing_path, max_files_per_trigger)
    if source is not None:
        stream = stream.where(F.col("source") == source)
    run_available(start_ingest(stream, mapping_files, out_dir))
    return ingested(spark, out_dir)


def live_columns(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.select(*LIVE_COLUMNS)
