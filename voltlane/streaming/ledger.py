"""Keep the shipment ledger current from the change stream.

The rule of the batch upsert (arrival known first, change images before
snapshot rows, higher ``change_seq``, later ``changed_at``) is a minimum over
candidates. Each batch therefore only writes its own best row per leg, next to
those of the snapshot and of earlier batches, and readers take the best of
all. A batch's work follows its size, not the ledger's, and neither replays nor
the way changes are split into batches make a difference. To fold a long history,
start a new ``out_dir`` with the current ledger as its snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlane.operators.ledger import LEDGER_COLUMNS
from voltlane.streaming.common import read_or_none, run_available, write_batch

RANK_COLUMNS = ("_arrival_rank", "_src", "_neg_seq", "_neg_changed")
#: Batch under which the snapshot is written.
SNAPSHOT = -1


def _ranked(df: DataFrame, src: int) -> DataFrame:
    seq = F.col("change_seq") if "change_seq" in df.columns else F.lit(None).cast("long")
    changed = F.col("changed_at") if "changed_at" in df.columns else F.lit(None).cast("timestamp")
    return df.select(
        *LEDGER_COLUMNS,
        F.when(F.col("actual_arrival_at").isNotNull(), 0).otherwise(1).alias("_arrival_rank"),
        F.lit(src).alias("_src"),
        (-F.coalesce(seq, F.lit(0))).alias("_neg_seq"),
        (-F.coalesce(F.unix_micros(changed), F.lit(0))).alias("_neg_changed"),
    )


def _best(cands: DataFrame) -> DataFrame:
    rest = [c for c in cands.columns if c not in ("dispatch_id", "batch_id")]
    return cands.groupBy("dispatch_id").agg(
        F.min_by(F.struct(*rest), F.struct(*RANK_COLUMNS)).alias("r")).select("dispatch_id", "r.*")


def start_ledger(snapshot: DataFrame, target: str) -> None:
    """Begin the target with the snapshot, one row per leg."""
    write_batch(_best(_ranked(snapshot, 1)), target, SNAPSHOT)


def merge_batch(changes: DataFrame, batch_id: int, target: str) -> None:
    """Add the best row per leg of one batch of changes."""
    write_batch(_best(_ranked(changes, 0)), target, batch_id)


def streamed_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The ledger as of the last batch."""
    return _best(spark.read.parquet(target)).select(*LEDGER_COLUMNS)


def stream_apply_changes(spark: SparkSession, snapshot: DataFrame, changes_path: str, changes_schema: T.StructType,
                         out_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Seed the target from ``snapshot`` (once), apply the change files at ``changes_path``; return the ledger."""
    target = f"{out_dir}/target"
    if read_or_none(spark, target) is None:
        start_ledger(snapshot, target)
    reader = spark.readStream.schema(changes_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(changes_path).writeStream
         .foreachBatch(lambda df, bid: merge_batch(df, bid, target))
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    run_available(q)
    return streamed_ledger(spark, target)
