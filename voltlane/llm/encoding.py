"""Byte-level BPE encoding and decoding of whole texts in time linear in their length.

Applying merges one by one takes time for each merge. Here, an automaton over the vocabulary finds every token that
matches anywhere in a piece of text. Encoding then walks along the piece with the longest match at each place and steps
back where two neighbouring tokens could not have been left side by side by the merges. Whether a pair is compatible
depends on the two tokens alone, so answers are remembered. The ids are exactly those that merging by rank gives.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm.words import free_unused_memory, small_batches

#: Cuts a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces and token pairs remembered by a task before it starts anew.
REMEMBERED = 150_000
#: Bytes of text that a task encodes at a time.
BATCH_BYTES = 2 << 20


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary in ``.tiktoken`` form: a line for each token with its bytes in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Encoder:
    """Encodes with a vocabulary in ``.tiktoken`` form."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(vocabulary)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.shorter: dict[int, int] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self.known_pieces: dict[str, bytes] = {}

    def _merge(self, piece: bytes, below: int | None = None) -> list[int]:
        """Merge by rank, the pair of lowest rank first; ``below`` leaves out merges of that rank and higher."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            found = [(self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(found)
            if rank == 1 << 40 or below is not None and rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a byte or a token that merging never makes."""
        if rank not in self.halves:
            parts = self._merge(self.tokens[rank], rank)
            self.halves[rank] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[rank]

    def _prefix(self, rank: int) -> int:
        """The longest token that begins this one, or -1."""
        if rank not in self.shorter:
            token = self.tokens[rank]
            self.shorter[rank] = next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)
        return self.shorter[rank]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these tokens side by side: their joined bytes must encode to just the two."""
        pair = (left, right)
        if pair not in self.known_pairs:
            if len(self.known_pairs) >= REMEMBERED:
                self.known_pairs.clear()
            self.known_pairs[pair] = self._stay_apart(left, right)
        return self.known_pairs[pair]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges of both sides, latest first, looking for an earlier merge across the border."""
        limit = 1 << 40
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < limit:
                return False
            # The side merged last is taken apart; a merge across the border must come before it to win.
            # On equal ranks the left one comes first, as merging goes from left to right.
            undo_left = self._halves(left) is not None and (left > right or self._halves(right) is None)
            if undo_left:
                limit, left = left, self._halves(left)[1]
            elif self._halves(right) is not None:
                limit, right = right + 1, self._halves(right)[0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [-1] * len(piece)
        for end, (size, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - size + 1] = rank  # later ends are longer
        open_at = bytearray(b"\1") * (len(piece) + 1)
        found: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            last = found[-1] if found else -1
            while token >= 0:
                end = at + len(self.tokens[token])
                if open_at[end] and (last < 0 or self._compatible(last, token)):
                    break
                token = self._prefix(token)
            if token >= 0:
                found.append(token)
                at = end
                token = longest[at] if at < len(piece) else -1
            elif found:
                open_at[at] = 0  # nothing fits from here on
                found.pop()
                at -= len(self.tokens[last])
                token = self._prefix(last)
            else:
                return self._merge(piece)
        return found

    def _piece_ids(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        if len(self.known_pieces) >= REMEMBERED:
            self.known_pieces.clear()
        if len(piece) < 100:
            self.known_pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self.pieces(text)
        known = self.known_pieces.get
        return b"".join([known(p) or self._piece_ids(p) for p in pieces])


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file; without ``path``, the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
                 text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    One row for each row of ``docs``, in whole texts. Null and empty texts have no ids. Strings that look like special
    tokens are ordinary text. Other columns are ignored. With ``decode``, the same task turns the ids back into bytes, as
    :func:`decode_ids` does, and returns them as ``decoded``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            ids = [encoder.encode(text) if text else b"" for text in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array([_decode(encoder.tokens, i) for i in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
        del encoder  # idle workers hold no memory
        free_unused_memory()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary" + ", decoded binary" * decode)


def _decode(tokens: dict[int, bytes], ids: bytes | None) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``n_tokens``, ``ids``) with the bytes that its ids stand for as ``decoded``; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(shared.value).items()}
        for batch in small_batches(batches, "ids", BATCH_BYTES):
            texts = [_decode(tokens, i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary, decoded binary")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: number of tokens and digests of ids and decoded bytes."""
    decoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary(), decode=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
