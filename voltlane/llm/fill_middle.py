"""Fill-in-the-middle texts: a text is cut in three at unit borders and its middle moved to the end.

A unit is a word with the white space before it, or white space that ends the text. Both cuts are drawn as unit ranks;
an indexable skip list over the units turns them into positions. Each node carries its width in units and in code points,
and an express lane links every :data:`EXPRESS`-th node of the lane below, so a rank is reached by adding widths on the
way down, not by visiting every unit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm.words import free_unused_memory, small_batches

#: Nodes that one node of the next lane spans.
EXPRESS = 16
#: Bytes of text that a task cuts at a time.
BATCH_BYTES = 4 << 20


class Markers(NamedTuple):
    """Strings set before the three parts. None may be part of another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class SkipList:
    """Units in text order, found by rank."""

    def __init__(self, widths: np.ndarray):
        """``widths`` holds each unit's number of code points."""
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > EXPRESS:
            firsts = np.arange(0, len(self.lanes[-1][0]), EXPRESS)
            self.lanes.append(tuple(np.add.reduceat(lane, firsts) for lane in self.lanes[-1]))

    def position(self, rank: int) -> int:
        """Code points before the unit of this rank, or in the whole text for the rank after the last."""
        node = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            node *= EXPRESS
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += int(unit_widths[node])
                points += int(point_widths[node])
                node += 1
        return points


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(points):
        return np.empty(0, np.int64)
    space = (points == 0x20) | (points >= 0x09) & (points <= 0x0D)
    ends = np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(points))
    return np.diff(ends, prepend=0)


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers under 2**32 that depend on the seed and the id alone; a null id counts as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42, markers: Markers = Markers(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Turn ``share`` % of the texts into fill-in-the-middle texts, of which ``suffix_first`` % put the suffix first.

    Returns a row for each row of ``docs``: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. In the form ``psm`` the parts follow each other as prefix, suffix, middle, in ``spm`` as suffix, prefix,
    middle. Texts that hold a marker and null or empty ones, which count as empty, stay ``plain`` and have no lengths of
    parts. Rows with equal id and text give equal results in every run. Other columns are ignored.
    """

    def transform(doc_id: object, text: str) -> tuple:
        widths = unit_widths(text)
        n = len(widths)
        first, second, choice, order = draws(seed, doc_id)
        if not n or choice % 100 >= share or any(marker in text for marker in markers):
            return n, "plain", None, None, text
        units = SkipList(widths)
        begin, end = sorted((units.position(first % (n + 1)), units.position(second % (n + 1))))
        prefix, middle, suffix = markers.prefix + text[:begin], markers.middle + text[begin:end], markers.suffix + text[end:]
        if order % 100 < suffix_first:
            return n, "spm", begin, end - begin, suffix + prefix + middle
        return n, "psm", begin, end - begin, prefix + suffix + middle

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
        for batch in small_batches(batches, "text", BATCH_BYTES):
            rows = [transform(i, t or "") for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
        free_unused_memory()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, form string, "
                                "prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Transform every document; digests of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
