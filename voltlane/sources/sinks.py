"""Writers: versioned Parquet tables and NDJSON files in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltlane.session import new_version_path


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), few: bool = False) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the written table.

    With ``few``, there are just a few folders, each with a large share of the rows: every task then writes its own rows to
    all of them, rather than a few tasks all the rows.
    """
    path = new_version_path(df.sparkSession, name)
    if partition_by and not few:
        # Rebalance by the partition columns: adaptive execution splits large
        # partitions and merges small ones, so each folder gets a few files of
        # sensible size instead of one file per task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(df: DataFrame, name: str, line: str = "line", partition_by: Sequence[str] = ()) -> str:
    """Write one UTF-8 text line per row (NDJSON when the lines are JSON objects); returns the path."""
    path = new_version_path(df.sparkSession, name)
    cols = [line, *partition_by]
    writer = df.select(*cols).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def write_ndjson(df: DataFrame, name: str) -> str:
    """Write rows as compact JSON lines with explicit nulls; returns the path."""
    path = new_version_path(df.sparkSession, name)
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path
