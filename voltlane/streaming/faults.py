"""Live fault monitor: onsets, suppressed heartbeats and clears per vehicle and latching code.

Pings may land days after they were sent, so a new report can lengthen a past
episode, split its heartbeats anew or join two episodes. Each micro-batch
therefore rebuilds just the episodes that its reports touch, with the batch
operators, and writes them under its batch id. An episode clears ``gap_s``
after its last report, once the vehicle has sent a ping at or after that
instant. No ping is dropped for lateness, and a replayed batch rewrites its
own output.

Signals go out with the batch that brings them about: an onset or heartbeat
with its report, a clear as soon as the vehicle's own time has passed the
timeout. That time is its latest ping, so a vehicle that is offline keeps its
faults. A late report can also take signals back.

``out_dir`` holds ``signals/`` (what each batch sends and takes back),
``reports/`` (latching reports by event date), ``episodes/`` (each episode's
latest batch counts; one without ``last_ts`` was merged into another),
``last_pings/`` and ``checkpoint/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlane import params as P
from voltlane.functions.timecols import utc_date
from voltlane.operators.alerts import alert_events, fault_episodes, latching_with_onset
from voltlane.session import shared_dir
from voltlane.streaming.common import latest_per_key, read_or_none, run_available, write_batch

OUTPUT_SCHEMA = "vehicle_id string, code string, kind string, ts timestamp"
EPISODE_KEY = ["vehicle_id", "code", "onset_ts"]


def _seconds_after(ts: str, seconds: int):
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)


def current_episodes(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame | None:
    """Episodes as of the last batch, or as of the one before ``before_batch``; None before the first report."""
    rows = read_or_none(spark, f"{out_dir}/episodes")
    if rows is None:
        return None
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    return latest_per_key(rows, EPISODE_KEY).where("last_ts is not null")


def touched_episodes(episodes: DataFrame, fresh: DataFrame, gap_s: int) -> DataFrame:
    """Those of ``episodes`` that one of the ``fresh`` ones overlaps or follows within ``gap_s``."""
    e, f = episodes.alias("e"), fresh.alias("f")
    near = (F.col("f.onset_ts") <= _seconds_after("e.last_ts", gap_s)) & (F.col("e.onset_ts") <= _seconds_after("f.last_ts", gap_s))
    same = (F.col("e.vehicle_id") == F.col("f.vehicle_id")) & (F.col("e.code") == F.col("f.code"))
    return e.join(f, same & near, "left_semi")


def _reports_within(reports: DataFrame, episodes: DataFrame) -> DataFrame:
    """The reports that make up ``episodes``, read from the event dates that these span."""
    first, last = episodes.agg(F.min(utc_date(F.col("onset_ts"))), F.max(utc_date(F.col("last_ts")))).first()
    r, e = reports.where(F.col("event_date").between(F.lit(first), F.lit(last))).alias("r"), episodes.alias("e")
    return r.join(e, (F.col("r.vehicle_id") == F.col("e.vehicle_id")) & (F.col("r.code") == F.col("e.code"))
                  & F.col("r.ts").between(F.col("e.onset_ts"), F.col("e.last_ts")), "left_semi")


def _episodes_with_heartbeats(reports: DataFrame, gap_s: int, every_s: int) -> DataFrame:
    """Episodes of ``reports`` with the ones kept after the onset, each at least ``every_s`` after the last kept one.

    A row holds the report times of one episode, 8 bytes each; an episode ends with the first ``gap_s`` without a report.
    """
    episodes = latching_with_onset(reports, gap_s).groupBy("vehicle_id", "code", F.col("episode_onset_ts").alias("onset_ts")).agg(
        F.max("ts").alias("last_ts"), F.sort_array(F.collect_set(F.unix_micros("ts"))).alias("times"))
    kept = F.aggregate("times", F.slice("times", 1, 1), lambda kept, t: F.when(
        t - F.element_at(kept, -1) >= every_s * 1_000_000, F.array_append(kept, t)).otherwise(kept))
    return episodes.withColumn("kept", kept).select(
        *EPISODE_KEY, "last_ts", F.transform(F.slice("kept", 2, F.size("kept")), F.timestamp_micros).alias("heartbeats"))


def monitor_batch(pings: DataFrame, batch_id: int, out_dir: str, gap_s: int = P.EPISODE_GAP_S,
                  every_s: int = P.HEARTBEAT_EVERY_S) -> None:
    """Add one batch of pings: store its latching reports and rebuild the episodes that they touch."""
    spark = pings.sparkSession
    shared_dir(spark)  # a local session has no checkpoint folder until asked for one
    columns = ["vehicle_id", "code", "ts", "alert_class"]
    pings = pings.where("ts is not null").persist()
    try:
        write_batch(pings.groupBy("vehicle_id").agg(F.max("ts").alias("last_ping_ts")), f"{out_dir}/last_pings", batch_id)
        new = alert_events(pings).where("alert_class = 'latching'").withColumn("event_date", utc_date(F.col("ts")))
        write_batch(new, f"{out_dir}/reports", batch_id, ("event_date",))
    finally:
        pings.unpersist()
    stored = read_or_none(spark, f"{out_dir}/reports")
    if stored is None:
        return
    reports = stored.where(F.col("batch_id") == batch_id).select(*columns)
    before = current_episodes(spark, out_dir, batch_id)
    touched = None
    if before is not None:
        touched = touched_episodes(before, fault_episodes(reports, gap_s), gap_s).checkpoint()
        if not touched.isEmpty():
            past = _reports_within(stored.where(F.col("batch_id") < batch_id), touched)
            reports = reports.union(past.select(*columns)).distinct()
    reports = reports.checkpoint()
    rebuilt = _episodes_with_heartbeats(reports, gap_s, every_s)
    if touched is not None:
        rebuilt = touched.select(*EPISODE_KEY).join(rebuilt, EPISODE_KEY, "full")
    write_batch(rebuilt, f"{out_dir}/episodes", batch_id)
    _send_signals(spark, batch_id, out_dir, before, touched, gap_s)


def _send_signals(spark: SparkSession, batch_id: int, out_dir: str, before: DataFrame | None, touched: DataFrame | None, gap_s: int) -> None:
    """Write the signals that hold after the batch but not before it, and those that no longer hold.

    Only episodes that the batch touched, or that were still open and whose vehicle sent a ping, can have any.
    """
    pings = spark.read.parquet(f"{out_dir}/last_pings").where(F.col("batch_id") <= batch_id)
    last = pings.groupBy("vehicle_id").agg(F.max("last_ping_ts").alias("last_ping_ts"), F.max("batch_id").alias("_batch"),
                                           F.max(F.when(F.col("batch_id") < batch_id, F.col("last_ping_ts"))).alias("_before"))
    last = last.where(F.col("_batch") == batch_id)
    rebuilt = spark.read.parquet(f"{out_dir}/episodes").where((F.col("batch_id") == batch_id) & F.col("last_ts").isNotNull()).drop("batch_id")
    now = _signals(rebuilt, last, gap_s)
    was = spark.createDataFrame([], OUTPUT_SCHEMA)
    if before is not None:
        earlier = last.select("vehicle_id", F.col("_before").alias("last_ping_ts"))
        same = before.join(touched, EPISODE_KEY, "left_anti").join(earlier, "vehicle_id")
        still_open = same.where(_seconds_after("last_ts", gap_s) > F.col("last_ping_ts")).drop("last_ping_ts")
        was = _signals(before.join(touched, EPISODE_KEY, "left_semi").unionByName(still_open), earlier, gap_s)
        now = now.union(_signals(still_open, last, gap_s))
    sent, taken_back = now.exceptAll(was), was.exceptAll(now)
    write_batch(sent.withColumn("holds", F.lit(True)).union(taken_back.withColumn("holds", F.lit(False))), f"{out_dir}/signals", batch_id)


def sent_signals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Onset, heartbeat and clear rows sent so far and not taken back."""
    rows = read_or_none(spark, f"{out_dir}/signals")
    if rows is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return latest_per_key(rows, ["vehicle_id", "code", "kind", "ts"]).where("holds").drop("holds")


def fault_signals(spark: SparkSession, out_dir: str, gap_s: int = P.EPISODE_GAP_S) -> DataFrame:
    """Onset, heartbeat and clear rows worked out anew from all episodes; the same as :func:`sent_signals`."""
    episodes = current_episodes(spark, out_dir)
    if episodes is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    last = spark.read.parquet(f"{out_dir}/last_pings").groupBy("vehicle_id").agg(F.max("last_ping_ts").alias("last_ping_ts"))
    return _signals(episodes, last, gap_s)


def _signals(episodes: DataFrame, last: DataFrame, gap_s: int) -> DataFrame:
    """Signals of ``episodes``, given each vehicle's ``last_ping_ts``."""
    clear = _seconds_after("last_ts", gap_s)
    signal = [F.struct(F.lit("onset").alias("kind"), F.col("onset_ts").alias("ts")),
              F.when(clear <= F.col("last_ping_ts"), F.struct(F.lit("clear").alias("kind"), clear.alias("ts")))]
    beats = F.transform(F.coalesce("heartbeats", F.array().cast("array<timestamp>")),
                        lambda t: F.struct(F.lit("heartbeat").alias("kind"), t.alias("ts")))
    return episodes.join(last, "vehicle_id").select("vehicle_id", "code", F.inline(F.concat(F.array_compact(F.array(*signal)), beats)))


def start_fault_monitor(pings: DataFrame, out_dir: str, gap_s: int = P.EPISODE_GAP_S, every_s: int = P.HEARTBEAT_EVERY_S,
                        **trigger) -> StreamingQuery:
    """Start the monitor over a stream of pings; ``trigger`` is Spark's, such as ``processingTime="1 minute"``."""
    return (pings.select("vehicle_id", "ts", "alert_codes").writeStream
            .foreachBatch(lambda df, batch_id: monitor_batch(df, batch_id, out_dir, gap_s, every_s))
            .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(**trigger or {"availableNow": True}).start())


def stream_fault_monitor(spark: SparkSession, pings_path: str, out_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the monitor over all ping files at ``pings_path``; return the signals that hold then."""
    reader = spark.readStream.schema(spark.read.parquet(pings_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(start_fault_monitor(reader.parquet(pings_path), out_dir))
    return sent_signals(spark, out_dir)
