"""Personal data in whole texts: patterns for e-mail and IP addresses, card and phone numbers, and mentions of them that
the patterns miss.

The patterns find what is written in full. Later mentions often are not: a phone number without its prefix, a card number
with other separators, the name part of an address. A skip-chain conditional random field labels them. Its nodes are the
tokens of a text; neighbours are linked, and so is each token with the first full mention that shares its key, however far
away. Belief propagation over both kinds of links makes labels agree across the document. The potentials are fitted one by
one from counts over all documents, so the model has no other training data than the patterns' own finds.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm.words import free_unused_memory, small_batches

KINDS = ("email", "ip", "card", "phone")
#: Label of tokens that are no personal data; the others are their place in KINDS plus 1.
NONE = 0

#: Bytes of text that a task searches at a time.
BATCH_BYTES = 4 << 20
#: Least probability at which a token is reported.
THRESHOLD = 0.5
#: Rounds of messages. Full mentions are one link away from what resembles them, so few are needed.
ROUNDS = 8
#: Occurrences that every count starts with, so that rare events keep some probability.
PRIOR = 0.5
#: Linked tokens that are taken to agree, and to disagree, before any are counted.
LINK_PRIOR = (20.0, 1.0)
#: Greatest logarithm of the odds that linked tokens agree. The patterns' own finds nearly always do, other repeats less so.
LINK_LIMIT = 4.0

#: Digits from which on a number is of the next shape: as long as a phone number without prefix, as a card number, and longer.
NUMBER_LENGTHS = (7, 16, 20)

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind keep the search linear on long runs of digits; they match the same spans.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]++(?!\w)(?:[\x20().-]{1,2}[0-9]++(?!\w))*+|\w(?:[.%+-]*\w)*+")


class Span(NamedTuple):
    """A mention: its label and its place in code points, the end exclusive."""

    label: int
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, start = text.find("@"), 0
    while at >= 0:
        name = at
        while name > start and text[name - 1].isascii() and (text[name - 1].isalnum() or text[name - 1] in "._%+-"):
            name -= 1
        domain = _DOMAIN.match(text, at + 1) if name < at else None
        start = domain.end() if domain else at + 1
        if domain:
            yield name, start
        at = text.find("@", start)


def full_mentions(text: str) -> list[Span]:
    """What the patterns find, by kind and then place; spans of different kinds may overlap."""
    spans = [Span(1, *place) for place in _emails(text)]
    if re.search("[0-9]", text):
        spans += [Span(2, *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() > 15:
                digits = _digits(m[0])
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(Span(3, *m.span()))
        spans += [Span(4, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


class Tokens(NamedTuple):
    """Tokens of a text in order. ``labels`` come from the full mentions, which are one token each."""

    starts: list[int]
    ends: list[int]
    labels: list[int]
    shapes: list[str]
    keys: list[str]


def shape(text: str) -> str:
    """What a token looks like without the marks that make a full mention: few shapes, so that they can be counted."""
    if text.isascii() and not any(c.isalpha() for c in text):
        return f"number {bisect(NUMBER_LENGTHS, len(_digits(text)))}"
    inner = any(c in "._%+-" for c in text)
    return f"word{' with digits' * bool(_digits(text))}{' in parts' * inner}"


def key(text: str) -> str:
    """What mentions of the same thing share: the last seven digits of a number, or a word's letters and digits."""
    digits = "".join(map(str, _digits(text)))
    if not any(c.isalpha() for c in text):
        return digits[-7:] if len(digits) >= 7 else ""
    return "".join(c for c in text.lower() if c.isalnum())


def tokenize(text: str, spans: list[Span]) -> Tokens:
    """Cut a text into full mentions and the words and numbers between them; of overlapping mentions the first counts."""
    found = Tokens([], [], [], [], [])

    def add(start: int, end: int, label: int) -> None:
        token = text[start:end]
        if label == 1:
            token = token[: token.index("@")]
        for column, value in zip(found, (start, end, label, shape(token), key(token))):
            column.append(value)

    at = 0
    for span in [*sorted(spans, key=lambda s: (s.start, -s.end)), Span(NONE, len(text), len(text))]:
        if span.start < at:
            at = max(at, span.end)
            continue
        for m in _TOKEN.finditer(text, at, span.start):
            add(*m.span(), NONE)
        if span.label:
            add(span.start, span.end, span.label)
        at = span.end
    return found


def skip_links(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens with the same key: the first full mention that has it, and each other token.

    A star instead of all pairs: links grow with the tokens, and one step leads from the evidence to every repeat.
    """
    first: dict[str, int] = {}
    for i, (label, k) in enumerate(zip(tokens.labels, tokens.keys)):
        if label and k:
            first.setdefault(k, i)
    others = [i for i, k in enumerate(tokens.keys) if first.get(k, i) != i]
    return np.array([first[tokens.keys[i]] for i in others], np.int64), np.array(others, np.int64)


def count_events(texts: Iterator[str]) -> Counter:
    """What the potentials are fitted from: labels by shape, labels of neighbours, and agreement across skip links."""
    events: Counter = Counter()
    for text in texts:
        spans = full_mentions(text)
        if not spans and not re.search("[0-9]", text):
            words = len(text.split())
            events["shape", "word", NONE] += words
            events["next", str(NONE), NONE] += max(words - 1, 0)
            continue
        tokens = tokenize(text, spans)
        events.update(("shape", s, label) for s, label in zip(tokens.shapes, tokens.labels))
        events.update(("next", str(a), b) for a, b in zip(tokens.labels, tokens.labels[1:]))
        for a, b in zip(*skip_links(tokens)):
            if tokens.labels[b]:
                events["linked", str(int(tokens.labels[a] == tokens.labels[b])), 0] += 1
    return events


class Field(NamedTuple):
    """Potentials as logarithms: of labels for each shape, between neighbours, and across skip links."""

    shapes: dict[str, np.ndarray]
    neighbours: np.ndarray
    linked: np.ndarray


def fit_field(counts: dict[tuple[str, str, int], int]) -> Field:
    """Potentials from the sums of :func:`count_events`.

    Only full mentions carry a label when counting, so a shape's counts tell which kind it would be, not that it is one.
    A shape alone therefore never makes a label likelier than none.
    """
    size = len(KINDS) + 1
    shapes: dict[str, np.ndarray] = {}
    pairs = np.full((size, size), PRIOR)
    same, other = LINK_PRIOR
    for (event, name, label), n in counts.items():
        if event == "shape":
            shapes.setdefault(name, np.full(size, PRIOR))[label] += n
        elif event == "next":
            pairs[int(name), label] += n
        elif name == "1":
            same += n
        else:
            other += n
    for name, n in shapes.items():
        shapes[name] = np.minimum(np.log(n / n[NONE]), 0) - np.log(2) * (np.arange(size) != NONE)
    joint = pairs / pairs.sum()
    neighbours = np.log(joint / np.outer(joint.sum(1), joint.sum(0)))
    linked = np.eye(size) * min(np.log(same / other), LINK_LIMIT)
    # Neighbours of rare labels would outweigh all else on a few counts; they may only tip the balance.
    return Field(shapes, np.clip(neighbours, -1, 1), linked)


def beliefs(nodes: np.ndarray, links: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int = ROUNDS) -> np.ndarray:
    """Probability of each label at each node by loopy belief propagation; exact where links form no loop.

    ``nodes`` holds the nodes' log potentials; each of ``links`` two arrays of nodes and the log potentials between them.
    """
    sources = np.concatenate([np.concatenate([a, b]) for a, b, _ in links])
    targets = np.concatenate([np.concatenate([b, a]) for a, b, _ in links])
    factors = [f for a, _, between in links for f in ((len(a), between), (len(a), between.T))]
    reverse = np.concatenate([at + np.roll(np.arange(2 * n), n) for at, n in zip(
        np.cumsum([0] + [2 * len(a) for a, _, _ in links]), [len(a) for a, _, _ in links])])
    messages = np.zeros((len(sources), nodes.shape[1]))

    def gathered() -> np.ndarray:
        total = nodes.copy()
        np.add.at(total, targets, messages)
        return total

    for _ in range(rounds):
        outgoing = gathered()[sources] - messages[reverse]
        at, sent = 0, []
        for n, between in factors:
            sent.append(np.logaddexp.reduce(outgoing[at : at + n, :, None] + between, axis=1))
            at += n
        new = np.concatenate(sent)
        new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
        if np.allclose(new, messages, atol=1e-4):
            break
        messages = new
    total = gathered()
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def further_mentions(text: str, spans: list[Span], field: Field, threshold: float = THRESHOLD) -> list[Span]:
    """Mentions that the field adds to the full ones ``spans``: tokens that share a key with one of them."""
    if not spans:
        return []
    tokens = tokenize(text, spans)
    evidence, similar = skip_links(tokens)
    labels = np.array(tokens.labels)
    open_ = similar[labels[similar] == NONE]
    if not len(open_):
        return []
    # Messages go one link a round, so tokens further than that from all open ones have no say.
    near = np.unique(np.clip(open_[:, None] + np.arange(-ROUNDS, ROUNDS + 1), 0, len(labels) - 1))
    used = np.union1d(near, evidence)
    links = np.isin(similar, used)
    evidence, similar = np.searchsorted(used, evidence[links]), np.searchsorted(used, similar[links])
    next_to = np.flatnonzero(np.diff(used) == 1)
    size = len(KINDS) + 1
    never = -1e6
    unseen = np.where(np.arange(size) == NONE, 0, never)
    nodes = np.array([field.shapes.get(tokens.shapes[i], unseen) for i in used], float)
    known = np.flatnonzero(labels[used])
    nodes[known] = never
    nodes[known, labels[used][known]] = 0
    found = beliefs(nodes, [(next_to, next_to + 1, field.neighbours), (evidence, similar, field.linked)])[np.searchsorted(used, open_)]
    best = found[:, 1:].argmax(axis=1) + 1
    return [Span(int(label), tokens.starts[i], tokens.ends[i]) for i, label, p in zip(open_, best, 1 - found[:, NONE]) if p >= threshold]


def fit_personal(docs: DataFrame, text_col: str = "text") -> Field:
    """Fit the field on all texts of ``docs``. Each task sends its counts, as many as there are shapes and labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        events: Counter = Counter()
        for batch in small_batches(batches, "text", BATCH_BYTES):
            events += count_events(t or "" for t in batch.column("text").to_pylist())
        rows = [(*event, n) for event, n in events.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["event", "name", "label", "n"])
        free_unused_memory()

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "event string, name string, label long, n long")
    sums = counts.groupBy("event", "name", "label").agg(F.sum("n").alias("n")).collect()
    return fit_field({(r.event, r["name"], r.label): r.n for r in sums})


def find_personal(docs: DataFrame, field: Field, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: ``doc_id`` and ``mentions``, a list of (``kind``, ``start``, ``end``, ``full``).

    One row for each row of ``docs``. Mentions are in code points, by kind in the order of :data:`KINDS` and then by place. The
    ``full`` ones are what the patterns find and don't depend on the model. Null and empty texts have none. Other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    mention = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("full", pa.bool_())])

    def mentions(text: str) -> list[dict]:
        full = full_mentions(text)
        found = sorted([(s, True) for s in full] + [(s, False) for s in further_mentions(text, full, shared.value, threshold)])
        return [{"kind": KINDS[s.label - 1], "start": s.start, "end": s.end, "full": is_full} for s, is_full in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            found = pa.array([mentions(t or "") for t in batch.column("text").to_pylist()], pa.list_(mention))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "mentions"])
        free_unused_memory()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "mentions array<struct<kind: string, start: bigint, end: bigint, full: boolean>>")


def written(mentions: Column) -> Column:
    """Mentions as ``kind:start:end``, with commas between them."""
    return F.array_join(F.transform(mentions, lambda m: F.concat_ws(":", m.kind, m.start, m.end)), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: full mentions by kind, their digest, and all mentions as ``kind:start:end``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_personal(docs, fit_personal(docs)).withColumn("full", F.filter("mentions", lambda m: m.full))
    kinds = F.transform("full", lambda m: m.kind)
    counts = [(F.size("full") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("full")), 256).alias("base_sha256"),
                        written(F.col("mentions")).alias("spans"))
