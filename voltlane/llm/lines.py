"""Remove runs of lines that occurred before, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm.rows import broadcast_if_small, kept, row_key

#: Consecutive lines compared as one.
WINDOW = 3


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """``window`` consecutive lines from each line on: two hashes of them, and where they stand. Blank ones are left out."""
    hashes = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(line)))
    hashed = rows.select("doc_id", "row_key", hashes.alias("lines")).where(F.size("lines") >= window)

    def at(i: Column) -> Column:
        # get() counts from 0, a missing hash stands for a blank line
        part = [F.get("lines", i + k) for k in range(window)]
        return F.when(F.coalesce(*part).isNotNull(), F.struct(
            F.xxhash64(*(F.coalesce(p, F.lit(0)) for p in part)).alias("a"),
            F.xxhash64(F.lit(1), *(F.coalesce(p, F.lit(0)) for p in reversed(part))).alias("b")))

    starts = F.sequence(F.lit(0), F.size("lines") - window)
    return hashed.select("doc_id", "row_key", F.posexplode(F.transform(starts, at)).alias("line", "same")).where(
        "same is not null").select("same.a", "same.b", F.struct("doc_id", "row_key", "line").alias("place"))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without lines that a later occurrence of ``window`` consecutive lines covers.

    Overlapping windows are compared over the whole corpus. The first occurrence, by document id and line, stays; the
    lines of all later ones go, in other documents or the same one, so that each line remains somewhere. Returns one row
    for each row of ``docs``: ``doc_id``, ``text``, ``n_lines`` and ``n_removed``. Lines end at a line feed and match
    exactly, except that blank lines match each other; windows of blank lines alone do not count. Null texts stay null,
    with 0 lines. Rows repeated in full count as one and share its result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key(docs, id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    windows = _windows(rows, window)
    repeated = windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last").drop("last")
    later = windows.join(repeated, ["a", "b"]).where("place != first").select("place.*")
    covered = kept(later.groupBy("row_key").agg(F.array_distinct(F.flatten(F.transform(
        F.collect_set("line"), lambda line: F.sequence(line, line + window - 1)))).alias("covered")))
    lines, gone = F.split("text", "\n"), F.coalesce("covered", F.array().cast("array<int>"))

    def uncovered(own: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(own, i)), "\n")
    return rows.join(broadcast_if_small(covered, 16 + 4 * F.size("covered")), "row_key", "left").select(
        "doc_id",
        # As a lambda variable, the split text is computed once, not for each of its lines.
        F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.transform(F.array(lines), uncovered)[0]).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """All documents without their repeated runs of lines."""
    return remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
