"""Telling rows of a document table apart, and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlane.session import shared_dir

#: Bytes that a joined side may have, by measure, to be sent to all executors.
BROADCAST_BYTES = 64 << 20


def row_key(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """One 64-bit value for each id and text.

    Rows without id, or with the same id and another text, stay apart; rows repeated in full share the key and so
    whatever is found out about it.
    """
    return F.xxhash64(df[id_col], df[text_col])


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """A stored ``df``, marked for broadcasting if its rows add up to less than ``BROADCAST_BYTES``; else Spark joins by shuffling."""
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size < BROADCAST_BYTES else df


def only_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in ``keys`` (``row_key``), of rows repeated in full just one."""
    wanted = kept(keys.groupBy(F.col("row_key").alias("_wanted_key")).agg((F.count("*") > 1).alias("_repeated")))
    found = docs.join(broadcast_if_small(wanted, F.lit(17)), row_key(docs) == F.col("_wanted_key"))
    columns = [docs[c] for c in docs.columns]
    if wanted.where("_repeated").isEmpty():
        return found.select(*columns)
    once = found.where("_repeated").dropDuplicates(["_wanted_key"])
    return found.where("not _repeated").select(*columns).union(once.select(*columns))
