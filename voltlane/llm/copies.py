"""Exact duplicates, found by exchanging compressed fingerprints before any text moves.

Partitions sort the fingerprints of their texts and send them, Golomb-coded, to the owners of their value ranges. Each
owner answers with a bitmap of the fingerprints that some other partition holds too. Only the texts marked in this way,
the suspects, are then compared byte by byte. All other texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm import repeats
from voltlane.llm.rows import broadcast_if_small, kept, row_key

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Rows whose fingerprints a task sends at a time.
CHUNK_ROWS = 1 << 20

_SENT = pa.schema([("chunk", pa.int64()), ("owner", pa.int32()), ("codes", pa.binary()), ("own", pa.binary()),
                   ("runs", pa.binary()), ("row_keys", pa.binary())])


def normalised(text: Column) -> Column:
    """The text without white space; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _send(owners: int, bits: int):
    width = (1 << bits) // owners + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, waiting, size = TaskContext.get().partitionId() << 24, [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= CHUNK_ROWS:
                yield _blocks(chunk, waiting)
                chunk, waiting, size = chunk + 1, [], 0
        if size:
            yield _blocks(chunk, waiting)

    def _blocks(chunk: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        prints = rows["print"].to_numpy().view(np.uint64) & np.uint64((1 << bits) - 1)
        order = np.argsort(prints, kind="stable")
        prints, keys = prints[order], rows["row_key"].to_numpy()[order]
        values, firsts, runs = np.unique(prints, return_index=True, return_counts=True)
        lows = np.array([i * width for i in range(owners)], np.uint64)
        cuts = np.append(np.searchsorted(values, lows), len(values))
        firsts = np.append(firsts, len(keys))
        out = []
        for owner in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[owner], cuts[owner + 1]
            out.append((chunk, int(owner), repeats.golomb_encode(values[a:b] - lows[owner]), np.packbits(runs[a:b] > 1).tobytes(),
                        repeats.pack(runs[a:b]), keys[firsts[a]:firsts[b]].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _SENT, strict=True)], schema=_SENT)

    return run


def _answer(table: pa.Table) -> pa.Table:
    """An owner's bitmaps: which fingerprints of each sender are held elsewhere."""
    found = repeats.occur_again([repeats.golomb_decode(code) for code in table["codes"].to_pylist()])
    marks = [np.packbits(marked).tobytes() for marked in found]
    return pa.table([table["chunk"], table["owner"], pa.array(marks, pa.binary())], names=["chunk", "owner", "marks"])


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            runs = repeats.unpack(row["runs"])
            marked = np.unpackbits(np.frombuffer(row["marks"], np.uint8) | np.frombuffer(row["own"], np.uint8), count=len(runs))
            keys = np.frombuffer(row["row_keys"], np.int64)[np.repeat(marked.astype(bool), runs)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64())], names=["row_key"])


def suspects(prints: DataFrame) -> DataFrame:
    """``row_key`` of every row of ``prints`` (``row_key``, ``print``) whose fingerprint occurs more than once."""
    owners = repeats.owner_count(prints)
    sent = kept(prints.mapInArrow(_send(owners, repeats.key_bits(owners)),
                                  "chunk long, owner int, codes binary, own binary, runs binary, row_keys binary"))
    answers = sent.select("chunk", "owner", "codes").groupBy("owner").applyInArrow(_answer, "chunk long, owner int, marks binary")
    return sent.drop("codes").join(answers, ["chunk", "owner"]).select("own", "runs", "row_keys", "marks").mapInArrow(
        _suspects, "row_key long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one of each group that stays.

    Returns one row for each row of ``docs``: ``doc_id``, ``row_key`` (see :func:`voltlane.llm.rows.row_key`),
    ``text_sha256`` (of the text without white space), ``keep_id``, ``group_size`` and ``kept``. The row with the most
    characters stays, of those the one with the smallest id; rows without id come last. Null counts as empty, and all
    texts without a visible character form one group. Rows repeated in full are copies that cannot be told apart: if one
    of them stays, all have ``kept``. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key(docs, id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    digests = kept(rows.select("doc_id", "row_key", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")))
    first_bytes = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
    marked = kept(suspects(digests.select("row_key", first_bytes.alias("print"))).distinct())
    # Equal texts meet as grouping keys: each task first reduces its own copies to one row, however many there are.
    groups = (
        rows.join(broadcast_if_small(marked, F.lit(16)), "row_key", "left_semi")
        .groupBy(normalised(F.col("text")).alias("same"), F.length(F.coalesce("text", F.lit(""))).alias("chars"))
        .agg(F.min("doc_id").alias("doc_id"), F.coalesce(F.min_by("row_key", "doc_id"), F.min("row_key")).alias("keep_key"), F.count("*").alias("copies"))
        .select(F.unhex(F.sha2("same", 256)).alias("digest"), "chars", "doc_id", "keep_key", "copies")
        .groupBy("digest")
        .agg(F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "keep_key")).alias("keep"), F.sum("copies").alias("group_size"))
    )
    alone = F.col("group_size").isNull()
    return digests.join(groups, "digest", "left").select(
        "doc_id", "row_key", F.lower(F.hex("digest")).alias("text_sha256"), F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), (alone | (F.col("row_key") == F.col("keep.keep_key"))).alias("kept"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many there are."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet")).drop("row_key")
