"""Alignment of two tokenizers over whole texts: which tokens cover the same bytes, and which ids stand for each other.

Both tokenizers cut the same bytes, so their tokens can be compared by where they end. Ends that both have cut the text
into groups, the smallest stretches that hold whole tokens on both sides. They are found by a galloping search: from where
an end of the shorter list may be expected in the longer one, steps double until they pass it, and halving finds the place
between the last two. All ends of a batch of texts do so at once, as arrays.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voltlane.llm.encoding import SPLIT_PATTERN
from voltlane.llm.rows import broadcast_if_small
from voltlane.llm.words import free_unused_memory, small_batches
from voltlane.session import new_version_path

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Bytes of text that a task aligns at a time.
BATCH_BYTES = 1 << 20
#: Characters from which on a text may hold more white space in a row than the faster encoder can split.
RANKED_CHARS = 500_000
#: Memory that a pair of ids with its count takes in a joined table.
PAIR_BYTES = 64

COLUMNS = "doc_id {}, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>"


def gallop(shorter: np.ndarray, longer: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """For each value of ``shorter``, the first place in ``longer`` that is not less, searched from the ``expected`` place.

    Both rise and end with the same value.
    """
    last = len(longer) - 1
    high = np.clip(expected, 0, last)
    low = high.copy()  # everything before low is less, high is not
    step, behind = 1, np.flatnonzero(longer[high] < shorter)
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, last)
        behind, step = behind[longer[high[behind]] < shorter[behind]], step * 2
    step, ahead = 1, np.flatnonzero((low == high) & (high > 0))
    while len(ahead):
        low[ahead] = np.maximum(high[ahead] - step, 0)
        beyond = longer[low[ahead]] >= shorter[ahead]
        high[ahead[beyond]] = low[ahead[beyond]]
        low[ahead[~beyond]] += 1
        ahead, step = ahead[beyond & (high[ahead] > 0)], step * 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = longer[middle] < shorter[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return high


def common_ends(a: np.ndarray, b: np.ndarray, a_from: np.ndarray, b_from: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in ``a`` and in ``b`` of the ends that both have.

    ``a_from`` and ``b_from`` are the ranks at which texts begin; within a text, ends are expected at the same share of both lists.
    """
    if len(a) > len(b):
        return common_ends(b, a, b_from, a_from)[::-1]
    found = gallop(a, b, np.interp(np.arange(len(a)), a_from, b_from).astype(np.int64))
    same = np.flatnonzero(b[found] == a)
    return same, found[same]


def byte_level_tokens(tokenizer: str) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary in JSON form, whose entries write every byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    entries = json.loads(tokenizer)["model"]["vocab"]
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, rank in entries.items():
        tokens[rank] = bytes(byte[c] for c in entry) if all(c in byte for c in entry) else entry.encode()
    return tokens


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """Bytes of each id of a piece vocabulary: U+2581 stands for a space, <0xHH> for one byte."""
    def as_bytes(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()
    return [as_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]


class Side:
    """Tokens of one tokenizer, with each id's bytes, their number, and its text when a comma or ``end`` follows."""

    def __init__(self, tokens: list[bytes], end: str):
        self.bytes = tokens.__getitem__
        self.sizes = np.array([len(t) for t in tokens])
        self.texts = [f"{i}{mark}" for mark in (",", end) for i in range(len(tokens))]


class Aligner:
    """Aligns a byte-level tokenizer (A), given a space before each text, with a piece tokenizer (B), which adds one itself."""

    def __init__(self, byte_level: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self.tokenizer = Tokenizer.from_str(byte_level)
        self.tokenizer.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        tokens = byte_level_tokens(byte_level)
        # Ids follow the order of merges, so they serve as ranks, with which the same ids take a quarter of the time.
        self.ranked = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens={},
                                        mergeable_ranks={token: i for i, token in enumerate(tokens)})
        self.a, self.b = Side(tokens, "|"), Side(piece_tokens(self.pieces), ";")
        self.texts = self.a.texts + self.b.texts

    def byte_level_ids(self, text: str) -> list[int]:
        """Ids of a text on side A."""
        if len(text) < RANKED_CHARS:
            return self.ranked.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides; none for a text whose tokens don't spell it, or that is empty."""
        spaced = [f" {t}" for t in texts]
        a = list(map(self.byte_level_ids, spaced))
        b = self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(spaced):
            spelled = text.encode()
            if len(spelled) == 1 or any(b"".join(map(side.bytes, ids[i])) != spelled for side, ids in ((self.a, a), (self.b, b))):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: numbers of A tokens, B tokens and groups, digest of the groups, and A and B ids that end together."""
        a_lists, b_lists = self.encode(texts)
        a, b = (np.array([i for ids in lists for i in ids], np.int64) for lists in (a_lists, b_lists))
        # Laid end to end, the texts of a batch form two rising lists of ends; no group crosses from one text to the next.
        a_from, b_from = (np.cumsum([0, *map(len, lists)]) for lists in (a_lists, b_lists))
        a_last, b_last = common_ends(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]), a_from, b_from)
        links_from = np.searchsorted(a_last, a_from)
        # A group's A tokens come first, then its B tokens: each token moves back by the other side's tokens before it.
        order = np.empty(len(a) + len(b), np.int64)
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_last], b_mark[b_last] = 1, 1
        a_group, b_group = np.cumsum(a_mark) - a_mark, np.cumsum(b_mark) - b_mark
        order[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a + a_mark * len(self.a.sizes)
        order[np.arange(len(b)) + a_last[b_group] + 1] = b + b_mark * len(self.b.sizes) + len(self.a.texts)
        for i in range(len(texts)):
            tokens, links = slice(a_from[i] + b_from[i], a_from[i + 1] + b_from[i + 1]), slice(links_from[i], links_from[i + 1])
            groups = "".join(map(self.texts.__getitem__, order[tokens].tolist()))[:-1]
            yield (len(a_lists[i]), len(b_lists[i]), links.stop - links.start,
                   hashlib.sha256(groups.encode()).hexdigest() if groups else "", a[a_last[links]], b[b_last[links]])


def align_texts(docs: DataFrame, byte_level: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizers over every text, without special tokens.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups_sha256`` (of
    ``a1,a2|b1;a3|b2,b3``, ids in decimal) and the linked ids: ``a[i]`` and ``b[i]`` end together. Null and empty texts, and
    those that one tokenizer changes, have no tokens and an empty digest. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())
        names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b"]
        for batch in small_batches(batches, "text", BATCH_BYTES):
            found = zip(*aligner.align([t or "" for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found, types)], names)
        del aligner  # idle workers hold no memory
        free_unused_memory()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, COLUMNS.format(rows.schema["doc_id"].dataType.simpleString()))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (``a``, ``b``) is linked, and whether no other A id is linked to the B id more often (``best``)."""
    counts = aligned.select(F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b").count()
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its ids, with ``n_links``, ``n_best`` (links to a B id's most frequent partner) and ``count_sum``.

    Both must be stored tables. ``counts`` (:func:`link_counts`) is sent to all executors if its measured size allows, and
    joined by a shuffle otherwise.
    """
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    rows = aligned.withColumn("_row", F.monotonically_increasing_id())  # equal rows stay apart
    links = rows.where("n_groups > 0").select("_row", *columns, F.inline(F.arrays_zip("a", "b")))
    scored = links.join(broadcast_if_small(counts, F.lit(PAIR_BYTES)), ["a", "b"]).groupBy("_row", *columns).agg(
        F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")).drop("_row")
    zero = F.lit(0).cast("long")
    return scored.union(aligned.where("n_groups = 0").select(*columns, zero, zero, zero)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str, vocabularies: str | None = None) -> DataFrame:
    """Align every document under both vocabularies, found in the folder ``vocabularies`` or else in that of TOKENIZER_DIR.

    Texts are encoded once: alignment and counts are written to the shared folder and read back.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        aligned = align_texts(spark.read.parquet(f"{root}/documents.parquet"), a.read(), b.read())
    path = new_version_path(spark, "corpus/alignment")
    aligned.write.parquet(f"{path}/texts")
    aligned = spark.read.parquet(f"{path}/texts")
    link_counts(aligned).write.parquet(f"{path}/links")
    return score_links(aligned, spark.read.parquet(f"{path}/links"))
