"""Alignment of two tokenizers against a plain version that compares every pair of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from voltlane.llm import alignment
from voltlane.llm.alignment import Aligner, align_texts, common_ends, gallop, link_counts, score_links


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_LEVEL_FILE), encoding="utf-8") as a, \
            open(os.path.join(folder, alignment.PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def odd_texts(n):
    """Made-up texts with strings that look like special tokens and characters that take several tokens."""
    rng = random.Random(5)
    bits = ["the", " house", " ", "\n", "ing", "é", "你好", "🙂", "</s>", "<|endoftext|>", "<0x41>", "123", "▁", "\x00", "Straße"]
    return [None, "", " ", "a", "word " * 20_000] + ["".join(rng.choices(bits, k=rng.randrange(1, 30))) for _ in range(n)]


def plain_version(aligner, text):
    """Groups as lists of ids, and the linked pairs."""
    sides = []
    for ids, side in ((aligner.tokenizer.encode(f" {text}", add_special_tokens=False).ids, aligner.a),
                      (aligner.pieces.encode(text or ""), aligner.b)):
        if not text or b"".join(side.bytes(i) for i in ids) != f" {text}".encode():
            return [], []
        ends, at = {}, 0
        for i in ids:
            at += len(side.bytes(i))
            ends[at] = i
        sides.append(ends)
    a, b = sides
    groups, links, start = [], [], 0
    for end in sorted(a.keys() & b.keys()):
        groups.append([[i for e, i in side.items() if start < e <= end] for side in sides] if len(a) < 1000 else None)
        links.append((a[end], b[end]))
        start = end
    return groups, links


def test_equals_plain_version(table, vocabularies):
    rows = list(enumerate(odd_texts(150)))
    aligned = align_texts(table(rows, "doc_id long, text string"), *vocabularies).persist()
    found = {r.doc_id: r for r in score_links(aligned, link_counts(aligned)).collect()}
    aligner = Aligner(*vocabularies)
    plain = {i: plain_version(aligner, text) for i, text in rows}
    counts = Counter(link for _, links in plain.values() for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(rows)
    for i, (groups, links) in plain.items():
        row = found[i]
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
        if not groups:
            assert (row.n_a, row.n_b, row.groups_sha256) == (0, 0, "")
        elif groups[0]:
            assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
            text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
            assert row.groups_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_both_encoders_of_a_side_agree(vocabularies, monkeypatch):
    aligner = Aligner(*vocabularies)
    texts = [f" {t}" for t in odd_texts(500) if t]
    texts += [" " + "x ".join(map(chr, range(first, first + 500))) for first in range(1, 0xD000, 500)]
    fast = list(map(aligner.byte_level_ids, texts))
    monkeypatch.setattr(alignment, "RANKED_CHARS", 0)
    assert fast == list(map(aligner.byte_level_ids, texts))


def test_very_long_white_space(vocabularies):
    [row] = Aligner(*vocabularies).align(["\n" * 1_500_000])
    assert row[0] and row[1] and row[2]


def test_gallop_finds_what_a_full_search_finds():
    rng = np.random.default_rng(1)
    for size in [1, 2, 3, 10, 500] * 20:
        longer = np.unique(rng.integers(0, 4 * size, size))
        shorter = np.append(np.unique(rng.integers(0, longer[-1] + 1, max(1, size // 3))), longer[-1])
        shorter = np.unique(shorter)
        for expected in (rng.integers(0, len(longer), len(shorter)), np.full(len(shorter), 10 * size)):
            assert gallop(shorter, longer, expected).tolist() == np.searchsorted(longer, shorter).tolist()
    found = common_ends(np.array([2, 4, 9]), np.array([1, 4, 6, 8, 9]), np.array([0, 3]), np.array([0, 5]))
    assert [ranks.tolist() for ranks in found] == [[1, 2], [1, 4]]


def test_repeated_rows_empty_tables_and_clashing_columns(table, vocabularies):
    docs = table([(None, "one two", 1), (3, "one two", 2), (3, "one two", 2), (4, None, 3)], "id long, body string, a int")
    aligned = align_texts(docs, *vocabularies, id_col="id", text_col="body").persist()
    rows = score_links(aligned, link_counts(aligned)).collect()
    assert sorted(r.n_links for r in rows) == [0, 2, 2, 2] and {r.count_sum for r in rows if r.n_links} == {6}
    empty = align_texts(docs.limit(0), *vocabularies, id_col="id", text_col="body")
    assert score_links(empty, link_counts(empty)).count() == 0
