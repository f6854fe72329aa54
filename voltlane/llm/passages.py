"""Remove passages that occur anywhere else in the corpus, by doubling the length of repeated windows.

Windows of a few words are compared first. Only those that occur again are extended to twice their length, from two
neighbouring windows that both survived, and compared anew, until the wanted length is reached or none is left. Longer
repeats need no further round, as windows of the wanted length cover them. After the first round the texts are no
longer needed: positions and hashes of the survivors are enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm import repeats
from voltlane.llm.rows import broadcast_if_small, kept, row_key
from voltlane.llm.words import Words, hash_words, join_hashes, small_batches

#: Words a repeated passage has at least.
WINDOW = 35
#: The first round's windows are no longer than this: shorter ones match too often in text full of set phrases.
FIRST = 20
#: Bytes of text that a task compares at a time.
CHUNK_BYTES = 16 << 20
#: Key bits after the first round, in which a rare false match only lets a window reach the next one.
BITS = 64


def lengths(window: int, first: int = FIRST) -> list[int]:
    """Window lengths by round, each at most twice the one before: 18, 35."""
    found = [window]
    while found[0] > first:
        found.insert(0, -(-found[0] // 2))
    return found


def _texts_block(chunk: int, owners: int, keys: np.ndarray, counts: np.ndarray) -> tuple:
    """The list of a chunk's texts, which travels along with its windows; 0 bits tell it from them."""
    return repeats.passing_owner(chunk, owners), chunk, True, 0, keys.astype(np.int64).tobytes(), repeats.pack(counts)


def _first_round(owners: int, length: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 24
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            words: Words = hash_words(batch.column("text"))
            hashes, inside = words.windows(length)
            at = np.flatnonzero(inside)
            if len(at):
                keys = hashes[at] & np.uint64((1 << bits) - 1)
                rows = list(repeats.deal(chunk, keys, at, owners, bits))
                yield repeats.blocks([_texts_block(chunk, owners, batch.column("row_key").to_numpy(), np.diff(words.firsts)), *rows])
            chunk += 1

    return run


def _survivors(table: pa.Table, with_hashes: bool = True) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk, the keys and word counts of its texts, and position and hash of each window that survived."""
    texts, counts, at, hashes = np.empty(0, np.int64), np.empty(0, np.int64), [], []
    chunk = table["chunk"][0].as_py()
    for bits, keys, items in zip(*(table[c].to_pylist() for c in ("bits", "keys", "items")), strict=True):
        if bits:
            at.append(repeats.unpack(items))
            if with_hashes:
                hashes.append(repeats.golomb_decode(keys))
        else:
            texts, counts = np.frombuffer(keys, np.int64), repeats.unpack(items).astype(np.int64)
    if not at:
        return chunk, texts, counts, np.empty(0, np.int64), np.empty(0, np.uint64)
    found, order = np.unique(np.concatenate(at).astype(np.int64), return_index=True)
    return chunk, texts, counts, found, np.concatenate(hashes)[order] if with_hashes else np.empty(0, np.uint64)


def _next_round(owners: int, length: int, longer: int):
    step = longer - length

    def run(table: pa.Table) -> pa.Table:
        chunk, texts, counts, at, hashes = _survivors(table)
        ends = np.cumsum(counts)
        second = np.searchsorted(at, at + step)
        both = second < len(at)
        both[both] = at[second[both]] == at[both] + step
        both[both] = at[both] + longer <= ends[np.searchsorted(ends, at[both], "right")]
        if not both.any():
            return pa.Table.from_batches([repeats.blocks([])])
        rows = repeats.deal(chunk, join_hashes(hashes[both], hashes[second[both]]), at[both], owners, BITS)
        return pa.Table.from_batches([repeats.blocks([_texts_block(chunk, owners, texts, counts), *rows])])

    return run


_SPANS = pa.schema([("row_key", pa.int64()), ("spans", pa.list_(pa.int64()))])


def _merge_spans(table: pa.Table, length: int) -> pa.Table:
    """For each text with repeated windows, the covered words as begin, end, begin, end, ..."""
    _, texts, counts, at, _ = _survivors(table, with_hashes=False)
    firsts = np.cumsum(counts) - counts
    text = np.searchsorted(firsts, at, "right") - 1
    opens = np.ones(len(at), bool)
    opens[1:] = (text[1:] != text[:-1]) | (at[1:] > at[:-1] + length)
    begin = np.flatnonzero(opens)
    last = np.append(begin[1:], len(at)) - 1 if len(at) else begin
    pairs = np.stack([at[begin] - firsts[text[begin]], at[last] + length - firsts[text[last]]], 1)
    owner, start = np.unique(text[begin], return_index=True)
    offsets = np.append(start, len(begin)) * 2
    spans = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pairs.reshape(-1), pa.int64()))
    return pa.Table.from_arrays([pa.array(texts[owner], pa.int64()), spans], schema=_SPANS)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row_key`` and ``spans`` (begin, end, ... in words) of every text with words in repeated windows."""
    owners, rounds = repeats.owner_count(docs), lengths(window)
    bits = repeats.key_bits(owners) if len(rounds) > 1 else BITS
    found = repeats.repeated(docs.mapInArrow(_first_round(owners, rounds[0], bits), repeats.BLOCKS), owners, len(rounds) > 1)
    for length, longer in zip(rounds, rounds[1:]):
        dealt = found.groupBy("chunk").applyInArrow(_next_round(owners, length, longer), repeats.BLOCKS)
        found = repeats.repeated(dealt, owners, longer < window)
    spans = found.groupBy("chunk").applyInArrow(
        lambda table: _merge_spans(table, window), "row_key long, spans array<long>")
    return spans.dropDuplicates(["row_key"])


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", CHUNK_BYTES):
        kept, total, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            cuts = spans.as_py() or []
            if cuts:
                words = [w for begin, end in zip([0, *cuts[1::2]], [*cuts[::2], len(words)], strict=True) for w in words[begin:end]]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
             pa.array(removed, pa.int64()), batch.column("spans")],
            names=["doc_id", "kept_text", "n_words", "n_removed", "spans"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words that a window of ``window`` words repeated anywhere else covers.

    Returns one row for each row of ``docs``: ``doc_id``, ``kept_text`` (kept words joined by one space), ``n_words``,
    ``n_removed`` and ``spans`` (removed words as begin, end, ...; null if none). All occurrences of a repeated window go,
    the first too, and a repeat within one document counts. Null and empty texts give an empty text and 0 words; texts
    shorter than the window are never touched; rows repeated in full are repeats of each other; other columns are ignored.
    """
    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = kept(repeated_spans(rows.select("row_key", "text"), window))
    spans = broadcast_if_small(spans, 16 + 8 * F.size("spans"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _keep_words, f"doc_id {kind}, kept_text string, n_words long, n_removed long, spans array<long>")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without its repeated passages: counts and digest of the kept words."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
