"""Dense global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the ordering columns
(``orderBy``), checkpointed so that partition membership is fixed, counted per
partition (one small row per partition), and each row's position is its
partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlane.session import shared_dir


def dense_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (ties in any order), dense and unique."""
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_np_part", F.spark_partition_id())
        .withColumn("_np_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_np_part").agg(F.count(F.lit(1)).alias("_np_n"), F.min("_np_id").alias("_np_first"))
    offsets = counts.select(
        "_np_part",
        "_np_first",
        F.coalesce(
            F.sum("_np_n").over(Window.orderBy("_np_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_np_off"),
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    out = tagged.join(F.broadcast(offsets), "_np_part")
    return out.withColumn(
        name, (F.col("_np_off") + F.col("_np_id") - F.col("_np_first") + 1).cast("long")
    ).drop("_np_part", "_np_id", "_np_first", "_np_off")


def budget_prefix(df: DataFrame, group: str, size: str, budget: int) -> DataFrame:
    """Rows of the longest (ts, event_id)-ordered prefix per ``group`` whose ``size`` total fits ``budget``.

    Sizes are positive, so running totals rise and the prefix ends at the first
    row that does not fit. The cut is found on day totals, then on hour totals
    inside the cut day, and only the rows of the cut hour are ordered one by
    one; the rest is aggregated. These totals are broadcast, as a group may hold
    most rows and must not be brought to one task. Adds ``prefix_bytes`` (running total) to the
    kept rows. Rows without a ``group`` form a group of their own.
    """
    known = df.withColumn("_group", F.struct(group))  # joins match a struct that holds a null, not a null itself
    return _budget_prefix(known, "_group", size, budget).drop("_group")


def _budget_prefix(df: DataFrame, group: str, size: str, budget: int) -> DataFrame:
    d = df.withColumn("_day", F.floor(F.unix_seconds("ts") / 86400)).withColumn(
        "_hour", F.floor(F.unix_seconds("ts") / 3600))

    def cut(level: DataFrame, unit: str, before: Column | None) -> DataFrame:
        tot = level.groupBy(group, unit).agg(F.sum(size).alias("_t"))
        w = Window.partitionBy(group).orderBy(unit)
        tot = tot.withColumn("_cum", F.sum("_t").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        base = F.lit(0) if before is None else before
        tot = tot.withColumn("_start", F.col("_cum") - F.col("_t"))
        over = tot.where(base + F.col("_cum") > budget).groupBy(group).agg(
            F.min_by(F.struct(F.col(unit).alias("cut"), F.col("_start").alias("off")), F.col(unit)).alias("c"))
        return F.broadcast(over.select(group, F.col("c.cut").alias("_cut_" + unit), F.col("c.off").alias("_off_" + unit)))

    day_cut = cut(d, "_day", None)
    d = d.join(day_cut, group, "left")
    whole_days = d.where(F.col("_cut__day").isNull() | (F.col("_day") < F.col("_cut__day")))
    in_cut_day = d.where(F.col("_day") == F.col("_cut__day"))
    hour_tot = in_cut_day.groupBy(group, "_hour").agg(F.sum(size).alias("_t"), F.first("_off__day").alias("_base"))
    w = Window.partitionBy(group).orderBy("_hour")
    hour_tot = hour_tot.withColumn("_start", F.col("_base") + F.sum("_t").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    hour_tot = hour_tot.withColumn("_start", F.coalesce("_start", F.col("_base")))
    hour_cut = hour_tot.where(F.col("_start") + F.col("_t") > budget).groupBy(group).agg(
        F.min_by(F.struct(F.col("_hour").alias("cut"), F.col("_start").alias("off")), F.col("_hour")).alias("c")
    ).select(group, F.col("c.cut").alias("_cut_hour"), F.col("c.off").alias("_off_hour"))
    in_cut_day = in_cut_day.join(F.broadcast(hour_cut), group, "left")
    whole_hours = in_cut_day.where(F.col("_hour") < F.col("_cut_hour"))
    cut_hour = in_cut_day.where(F.col("_hour") == F.col("_cut_hour"))
    wr = Window.partitionBy(group).orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    cut_rows = cut_hour.withColumn("prefix_bytes", F.col("_off_hour") + F.sum(size).over(wr)) \
                       .where(F.col("prefix_bytes") <= budget)
    keep_cols = [c for c in df.columns]
    early = whole_days.select(*keep_cols).unionByName(whole_hours.select(*keep_cols))
    wk = Window.partitionBy(group, "_day").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    early = early.withColumn("_day", F.floor(F.unix_seconds("ts") / 86400))
    day_off = d.groupBy(group, "_day").agg(F.sum(size).alias("_t")).withColumn(
        "_doff", F.coalesce(F.sum("_t").over(Window.partitionBy(group).orderBy("_day")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_t")
    early = early.join(F.broadcast(day_off), [group, "_day"], "left").withColumn(
        "prefix_bytes", F.col("_doff") + F.sum(size).over(wk)).drop("_day", "_doff")
    return early.unionByName(cut_rows.select(*keep_cols, "prefix_bytes"))
