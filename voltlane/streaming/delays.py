"""Live delay warnings: telemetry joined with shipment changes, earlier warnings corrected as late rows arrive.

Both streams feed one query, so one checkpoint holds the progress of both. Pings and changes are stored as they arrive. A
batch then judges anew just the legs that it can change: those still under way, or later begun, at the earliest new ping or
changed leg of their vehicle. Their pings are read from the dates since the earliest of these legs was dispatched. A leg that
is never reported to arrive stays under way and so has its pings read again each time.

``out_dir`` holds ``pings/`` by event date, ``changes/``, ``warnings/`` (the latest batch counts; a leg without ``warned_at``
is not at risk any more) and ``checkpoint/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlane.functions.timecols import utc_date
from voltlane.operators import silver
from voltlane.operators.delays import WARNING_COLUMNS, delay_warnings
from voltlane.operators.ledger import current_ledger
from voltlane.session import shared_dir
from voltlane.streaming.common import latest_per_key, read_or_none, write_batch
from voltlane.streaming.ingest import earliest_landing, unseen

PING_COLUMNS = ("event_id", "vehicle_id", "ts", "event_hour", "route_id", "cumulative_distance_km")
OUTPUT_SCHEMA = ("dispatch_id string, vehicle_id string, warned_at timestamp, km_left double, projected_arrival_at timestamp, "
                 "promised_arrival_at timestamp")


def legs_to_judge(ledger: DataFrame, before: DataFrame, after: DataFrame, pings: DataFrame) -> DataFrame:
    """Legs of ``ledger`` whose warning may change when legs ``before`` become ``after`` and ``pings`` arrive."""
    changed = before.exceptAll(after).union(after.exceptAll(before)).select("vehicle_id", F.col("dispatched_at").alias("ts"))
    since = changed.union(pings.select("vehicle_id", "ts")).groupBy("vehicle_id").agg(F.min("ts").alias("_since"))
    return ledger.join(since, "vehicle_id").where("actual_arrival_at is null or actual_arrival_at >= _since").select(
        "dispatch_id", "vehicle_id", "dispatched_at")


def warn_batch(lines: DataFrame, changes: DataFrame, batch_id: int, snapshot: DataFrame, mapping_files: DataFrame, out_dir: str) -> None:
    """Store one batch of landed lines and shipment changes, and judge the legs that they touch."""
    spark = lines.sparkSession
    shared_dir(spark)  # a local session has no checkpoint folder until asked for one
    pings = earliest_landing(silver.parsed_pings(lines, mapping_files)).where("not is_legacy").select(*PING_COLUMNS, "event_date").persist()
    try:
        write_batch(unseen(pings, f"{out_dir}/pings", batch_id), f"{out_dir}/pings", batch_id, ("event_date",))
    finally:
        pings.unpersist()
    write_batch(changes, f"{out_dir}/changes", batch_id)
    stored = read_or_none(spark, f"{out_dir}/pings")
    if stored is None:
        return
    stored = stored.where(F.col("batch_id") <= batch_id)
    images = spark.read.parquet(f"{out_dir}/changes").where(F.col("batch_id") <= batch_id)
    ledger = current_ledger(snapshot, images)
    ids = changes.select("dispatch_id").distinct()
    before, after = (current_ledger(snapshot.join(ids, "dispatch_id", "left_semi"), seen.join(ids, "dispatch_id", "left_semi"))
                     for seen in (images.where(F.col("batch_id") < batch_id), images))
    judged = legs_to_judge(ledger, before, after, stored.where(F.col("batch_id") == batch_id)).checkpoint()
    first_date = judged.agg(F.min(utc_date(F.col("dispatched_at")))).first()[0]
    if first_date is None:
        return
    since = judged.groupBy("vehicle_id").agg(F.min("dispatched_at").alias("_since"))
    past = stored.where(F.col("event_date") >= F.lit(first_date)).join(since, "vehicle_id").where("ts >= _since")
    warnings = delay_warnings(past, ledger.join(since, "vehicle_id", "left_semi"))
    write_batch(judged.select("dispatch_id").join(warnings, "dispatch_id", "left"), f"{out_dir}/warnings", batch_id)


def start_delay_warnings(lines: DataFrame, changes: DataFrame, snapshot: DataFrame, mapping_files: DataFrame, out_dir: str,
                         **trigger) -> StreamingQuery:
    """Start the warnings over streams of landed lines and of shipment changes, on top of a ledger ``snapshot``.

    Returns the running query; ``trigger`` is Spark's, and without one the query ends with the input. Started again on the
    same ``out_dir``, it goes on where it stopped.
    """
    both = lines.select(F.struct("*").alias("line")).unionByName(changes.select(F.struct("*").alias("change")), allowMissingColumns=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.persist()
        try:
            warn_batch(arrived.where("line is not null").select("line.*"), arrived.where("change is not null").select("change.*"),
                       batch_id, snapshot, mapping_files, out_dir)
        finally:
            arrived.unpersist()

    return (both.writeStream.foreachBatch(run).option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**trigger or {"availableNow": True}).start())


def current_warnings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Legs at risk as of the last batch, each with the first ping that showed it."""
    rows = read_or_none(spark, f"{out_dir}/warnings")
    if rows is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return latest_per_key(rows, ["dispatch_id"]).where("warned_at is not null").select(*WARNING_COLUMNS)
