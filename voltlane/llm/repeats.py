"""Which 64-bit keys occur more than once anywhere in the corpus, found without moving what they stand for.

Each *chunk* (the rows one task reads at a time) sorts its keys, cuts them by value among *owners*, and sends each
owner one Golomb-coded block. An owner sees all chunks' keys of its value range and tells which occur again. A key
that a chunk holds many times is sent once, so no owner gets more than one entry for each key and chunk, however
common the key is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Owners for each input partition: more of them means smaller groups.
OWNERS_PER_PARTITION = 4
BLOCKS = "owner int, chunk long, known boolean, bits int, keys binary, items binary"
_BLOCK_SCHEMA = pa.schema([("owner", pa.int32()), ("chunk", pa.int64()), ("known", pa.bool_()), ("bits", pa.int32()),
                           ("keys", pa.binary()), ("items", pa.binary())])


def owner_count(df: DataFrame) -> int:
    """Owners grow with the input, so that each one's share stays the same size."""
    return OWNERS_PER_PARTITION * max(1, df.rdd.getNumPartitions())


def key_bits(owners: int) -> int:
    """Bits that keep false matches at about one key in 2**14, for up to 2**24 keys in each input partition."""
    return min(64, 38 + max(1, owners // OWNERS_PER_PARTITION).bit_length())


def passing_owner(chunk: int, owners: int) -> int:
    """The owner through which a chunk's own notes pass on their way back to it."""
    return int((chunk >> 24) + (chunk & 0xFFFFFF)) % owners


def golomb_encode(keys: np.ndarray) -> bytes:
    """Code sorted keys by their differences: quotients in unary, remainders as whole bytes.

    The Golomb parameter is the power of 256 that makes the code shortest for the mean difference.
    """
    if not len(keys):
        return b""
    steps = np.diff(keys, prepend=np.uint64(0))
    mean = max(1.0, float(keys[-1]) / len(keys))
    width = min(range(8), key=lambda w: 8 * w + mean / 256.0**w)
    quotients = (steps >> np.uint64(8 * width)).astype(np.int64)
    marks = np.zeros(int(quotients.sum()) + len(keys), np.uint8)
    marks[np.cumsum(quotients + 1) - 1] = 1
    unary = np.packbits(marks)
    rest = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8)[:, :width])
    head = np.array([len(keys), width, len(unary)], np.int64)
    return head.tobytes() + unary.tobytes() + rest.tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The sorted keys of :func:`golomb_encode`."""
    if not code:
        return np.empty(0, np.uint64)
    count, width, size = np.frombuffer(code, np.int64, 3)
    marks = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, size, 24)))
    steps = np.zeros((count, 8), np.uint8)
    steps[:, :width] = np.frombuffer(code, np.uint8, count * width, 24 + size).reshape(count, width)
    quotients = np.diff(marks, prepend=-1) - 1
    return np.cumsum(steps.reshape(-1).view(np.uint64) + (quotients.astype(np.uint64) << np.uint64(8 * width)), dtype=np.uint64)


def pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit values, byte by byte place, so that unused high bytes compress away."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).reshape(-1).view("<u4")


def blocks(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(_BLOCK_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _BLOCK_SCHEMA, strict=True)], schema=_BLOCK_SCHEMA)


def deal(chunk: int, keys: np.ndarray, items: np.ndarray, owners: int, bits: int) -> Iterator[tuple]:
    """Blocks of one chunk's ``keys`` (below ``2**bits``) with the number of the item each belongs to."""
    order = np.argsort(keys)
    keys, items = keys[order], items[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    again = ~first
    again[:-1] |= ~first[1:]
    if again.any():
        yield passing_owner(chunk, owners), chunk, True, bits, golomb_encode(keys[again]), pack(items[again])
    keys, items = keys[first], items[first]
    width = (1 << bits) // owners + 1
    lows = np.array([i * width for i in range(owners)], np.uint64)
    cuts = np.append(np.searchsorted(keys, lows), len(keys))
    for owner in np.flatnonzero(np.diff(cuts)):
        low, high = cuts[owner], cuts[owner + 1]
        yield int(owner), chunk, False, bits, golomb_encode(keys[low:high] - lows[owner]), pack(items[low:high])


def occur_again(parts: list[np.ndarray]) -> list[np.ndarray]:
    """For sorted, repetition-free parts: which keys of each part are in another part too."""
    keys = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return np.split(found, np.cumsum([len(p) for p in parts])[:-1]) if parts else []


def keep_repeated(table: pa.Table, owners: int, with_keys: bool) -> pa.Table:
    """An owner's work: of each block, what occurs again, sent back to the block's chunk."""
    rows, asked, parts = [], [], []
    for row in table.to_pylist():
        if row["known"]:
            rows.append(tuple((row if with_keys or not row["bits"] else row | {"keys": b""}).values()))
        else:
            asked.append(row)
            parts.append(golomb_decode(row["keys"]))
    for row, keys, found in zip(asked, parts, occur_again(parts), strict=True):
        if found.any():
            low = np.uint64(row["owner"] * ((1 << row["bits"]) // owners + 1))
            code = golomb_encode(keys[found] + low) if with_keys else b""
            rows.append((row["owner"], row["chunk"], True, row["bits"], code, pack(unpack(row["items"])[found])))
    return pa.Table.from_batches([blocks(rows)])


def repeated(dealt: DataFrame, owners: int, with_keys: bool = True) -> DataFrame:
    """Of dealt blocks, the items (and keys) that occur more than once, as blocks addressed to their chunks."""
    return dealt.groupBy("owner").applyInArrow(lambda table: keep_repeated(table, owners, with_keys), BLOCKS)
