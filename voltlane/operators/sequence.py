"""Per-vehicle ordered operations that stay balanced when one vehicle is hot.

A window over a whole vehicle's series puts that vehicle in one task; a vehicle
sending a large share of all pings would then stall the job. These helpers
partition by ``(key..., bucket)`` instead, where the bucket is the ping's UTC
hour, and repair the first row of each bucket from a small per-bucket summary
table (one row per key and hour with data). The per-row window and the repair
join both reuse the ``(key, bucket)`` hash partitioning of the input, so only
the summary table is shuffled.

Rows are ordered by ``order`` (default ``ts, event_id``) within each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("vehicle_id",)
BUCKET = "event_hour"
ORDER = ("ts", "event_id")


def _w(key, bucket, order):
    return Window.partitionBy(*key, bucket).orderBy(*order)


def _wb(key, bucket):
    return Window.partitionBy(*key).orderBy(bucket)


def with_previous(df: DataFrame, cols: Sequence[str], prefix: str = "prev_",
                  key: Sequence[str] = KEY, bucket: str = BUCKET,
                  order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the previous row of the same key."""
    cols = list(cols)
    w = _w(key, bucket, order)
    inner = df.select(
        "*",
        F.row_number().over(w).alias("_seq_pos"),
        *[F.lag(c).over(w).alias(prefix + c) for c in cols],
    )
    lasts = df.groupBy(*key, bucket).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_seq_last")
    )
    carry = lasts.select(*key, bucket, F.lag("_seq_last").over(_wb(key, bucket)).alias("_seq_carry"))
    out = inner.join(carry, [*key, bucket], "left")
    first = F.col("_seq_pos") == 1
    out = out.select(
        *[c for c in inner.columns if c not in [prefix + x for x in cols] and c != "_seq_pos"],
        *[F.when(first, F.col("_seq_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in cols],
    )
    return out


def with_next(df: DataFrame, cols: Sequence[str], prefix: str = "next_",
              key: Sequence[str] = KEY, bucket: str = BUCKET,
              order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the following row of the same key."""
    cols = list(cols)
    w = _w(key, bucket, order)
    wd = Window.partitionBy(*key, bucket).orderBy(*[F.col(o).desc() for o in order])
    inner = df.select(
        "*",
        F.row_number().over(wd).alias("_seq_rpos"),
        *[F.lead(c).over(w).alias(prefix + c) for c in cols],
    )
    firsts = df.groupBy(*key, bucket).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("_seq_first")
    )
    carry = firsts.select(*key, bucket, F.lead("_seq_first").over(_wb(key, bucket)).alias("_seq_carry"))
    out = inner.join(carry, [*key, bucket], "left")
    last = F.col("_seq_rpos") == 1
    return out.select(
        *[c for c in inner.columns if c not in [prefix + x for x in cols] and c != "_seq_rpos"],
        *[F.when(last, F.col("_seq_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in cols],
    )


def with_running_sum(df: DataFrame, value: Column, name: str,
                     key: Sequence[str] = KEY, bucket: str = BUCKET,
                     order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one.

    Null values count as 0; the result is 0 rather than null before the first value.
    """
    v = F.coalesce(value, F.lit(0))
    w = _w(key, bucket, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = df.withColumn("_seq_v", v).withColumn(name, F.sum("_seq_v").over(w))
    totals = inner.groupBy(*key, bucket).agg(F.sum("_seq_v").alias("_seq_tot"))
    offs = totals.select(
        *key, bucket,
        F.coalesce(
            F.sum("_seq_tot").over(_wb(key, bucket).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_seq_off"),
    )
    out = inner.join(offs, [*key, bucket], "left")
    return out.withColumn(name, F.col(name) + F.col("_seq_off")).drop("_seq_v", "_seq_off")


def with_carry_forward(df: DataFrame, value: Column, name: str, include_current: bool = True,
                       key: Sequence[str] = KEY, bucket: str = BUCKET,
                       order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the key up to this row.

    With ``include_current=False`` only strictly earlier rows are considered.
    """
    end = Window.currentRow if include_current else -1
    w = _w(key, bucket, order).rowsBetween(Window.unboundedPreceding, end)
    inner = df.withColumn("_seq_v", value).withColumn(name, F.last("_seq_v", ignorenulls=True).over(w))
    lasts = inner.groupBy(*key, bucket).agg(
        F.max_by("_seq_v", F.when(F.col("_seq_v").isNotNull(), F.struct(*order))).alias("_seq_last")
    )
    carry = lasts.select(
        *key, bucket,
        F.last("_seq_last", ignorenulls=True)
        .over(_wb(key, bucket).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_seq_carry"),
    )
    out = inner.join(carry, [*key, bucket], "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.col("_seq_carry"))).drop(
        "_seq_v", "_seq_carry"
    )


def with_first(df: DataFrame, value: Column, name: str,
               key: Sequence[str] = KEY, order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``name``: ``value`` on the key's first row (by ``order``) where it is not null.

    Computed as a grouped ``min_by`` (partially aggregated before its shuffle)
    and joined back on the key.
    """
    firsts = (
        df.withColumn("_seq_v", value)
        .where(F.col("_seq_v").isNotNull())
        .groupBy(*key)
        .agg(F.min_by("_seq_v", F.struct(*order)).alias(name))
    )
    return df.join(firsts, list(key), "left")


def with_runs(df: DataFrame, col: str, name: str = "run_key", key: Sequence[str] = KEY,
              bucket: str = BUCKET, order: Sequence[str] = ORDER) -> DataFrame:
    """Gaps and islands: label maximal stretches of consecutive rows with one non-null ``col``.

    ``name`` is the (ts, event_id) struct of the run's first row, null outside runs.
    """
    df = with_previous(df, [col], prefix="_runprev_", key=key, bucket=bucket, order=order)
    cur, prev = F.col(col), F.col("_runprev_" + col)
    start = cur.isNotNull() & (prev.isNull() | (prev != cur))
    df = with_carry_forward(df, F.when(start, F.struct(*order)), "_run_carry", key=key,
                            bucket=bucket, order=order)
    return df.withColumn(name, F.when(cur.isNotNull(), F.col("_run_carry"))).drop(
        "_run_carry", "_runprev_" + col)


def greedy_thin(df: DataFrame, key: Sequence[str], ts: str, tiebreak: str, interval_s: Column | int) -> DataFrame:
    """Keep the first row of each key, then each row at least ``interval_s`` after the last kept one.

    Which rows of a day are kept depends on the days before only through the last
    kept time. So no task needs more than one day of a key:

    1. per day, the few rows that can be its first kept one, each with the last
       kept time that follows from it;
    2. per key, a fold over these gives the last kept time before each day;
    3. per day, the kept rows.

    Returns the kept rows of ``df``.
    """
    import numpy as np
    import pyarrow as pa

    day_us, columns = 86_400_000_000, df.columns
    d = df.select("*", F.xxhash64(*key).alias("_gt_key"), F.unix_micros(ts).alias("_gt_us"),
                  (F.coalesce(interval_s if isinstance(interval_s, Column) else F.lit(interval_s), F.lit(0)) * 1_000_000)
                  .cast("long").alias("_gt_iv")).withColumn("_gt_day", F.floor(F.col("_gt_us") / day_us).cast("long"))

    def in_order(rows):
        rows = rows.sort_by([("_gt_us", "ascending"), (tiebreak, "ascending")])
        return rows, rows["_gt_us"].to_numpy(), rows["_gt_iv"].to_numpy()

    def successors(us, iv):
        """For each row of a day, the row kept after it; the number of rows if there is none."""
        n = len(us)
        after = np.full(n, n)
        for value in np.unique(iv):
            at = np.flatnonzero(iv == value)
            k = np.maximum(np.searchsorted(us[at] - value, us), np.searchsorted(at, np.arange(n), side="right"))
            after = np.minimum(after, np.append(at, n)[k])
        return after.tolist()

    def openings(rows):
        rows, us, iv = in_order(rows)
        day = rows["_gt_day"][0].as_py()
        after, last = successors(us, iv), list(range(len(us)))
        for i in reversed(range(len(us))):
            if after[i] < len(us):
                last[i] = last[after[i]]
        # A row can be the first kept one if no earlier row accepts as late a kept time; one that accepts any ends the search.
        accepts = us - iv
        highest = np.maximum.accumulate(accepts)
        first = np.append(True, accepts[1:] > highest[:-1]) & np.append(True, highest[:-1] < day * day_us)
        return pa.table({"_gt_key": rows["_gt_key"].filter(first), "_gt_day": rows["_gt_day"].filter(first),
                         "accepts": accepts[first], "last": us[last][first]})

    def fold(rows):
        rows = rows.sort_by([("_gt_day", "ascending"), ("accepts", "ascending")])
        before, days, kept = [], [], None
        closed = None
        for day, accepts, last in zip(*(rows[c].to_pylist() for c in ("_gt_day", "accepts", "last"))):
            if not days or days[-1] != day:
                days.append(day)
                before.append(kept)
            if closed != day and (before[-1] is None or accepts >= before[-1]):
                kept, closed = last, day
        return pa.table({"_gt_key": pa.array([rows["_gt_key"][0].as_py()] * len(days), pa.int64()), "_gt_day": pa.array(days, pa.int64()),
                         "_gt_before": pa.array(before, pa.int64())})

    def keep(rows):
        rows, us, iv = in_order(rows)
        before = rows["_gt_before"][0].as_py()
        after, kept = successors(us, iv), []
        i = 0 if before is None else int(np.append(us - iv >= before, True).argmax())
        while i < len(us):
            kept.append(i)
            i = after[i]
        return rows.select(columns).take(pa.array(kept, pa.int64()))

    days = d.select("_gt_key", "_gt_day", "_gt_us", "_gt_iv", tiebreak).groupBy("_gt_key", "_gt_day").applyInArrow(
        openings, "_gt_key long, _gt_day long, accepts long, last long")
    before = days.groupBy("_gt_key").applyInArrow(fold, "_gt_key long, _gt_day long, _gt_before long")
    return d.join(before, ["_gt_key", "_gt_day"]).groupBy("_gt_key", "_gt_day").applyInArrow(keep, df.schema)
