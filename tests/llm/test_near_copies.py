"""Near copies against comparing every pair of documents."""

import random

import pytest

from voltlane.llm import near_copies
from voltlane.llm.groups import connected


def shingles(text: str | None, length: int) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return frozenset(tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def brute(texts: list[str | None], length: int, percent: int) -> list[tuple[int, int]]:
    sets = [shingles(t, length) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), group[i]) for i, s in enumerate(sets)]


def made_up_texts() -> list[str | None]:
    """Groups whose members differ by some words, so that many pairs lie close to the threshold on either side."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    phrase = rng.choices(words, k=12)
    texts: list[str | None] = [None, "", " \n ", "one", "One", "a b c d", "a b c d ", "A B c d e", "ab", "İ x", "i̇ x"]
    for size in (20, 60, 130):
        for group in range(5):
            base = rng.choices(words, k=size)
            for copy in range(25 if group == 0 else 5):
                text = list(base)
                for _ in range(rng.randrange(0, 2 + size // 30)):
                    text[rng.randrange(len(text))] = rng.choice(words)
                if copy % 4 == 3:
                    text += phrase
                texts.append(rng.choice([" ", "\n"]).join(text).upper() if copy % 5 == 4 else " ".join(text))
    return texts + ["all the same " * 9] * 40 + [" ".join(phrase)] * 2


@pytest.mark.parametrize(("length", "percent"), [(5, 80), (2, 60)])
def test_equals_comparing_all_pairs(table, length, percent):
    texts = made_up_texts()
    docs = table([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int, same int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, length, percent).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, length, percent)


def test_rows_without_id_repeated_rows_and_empty_table(table):
    docs = table([(None, "x y"), (None, "x y"), (3, "x  y"), (None, "z"), (5, None), (5, "q"), (5, "q")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_copies.near_copies(docs).collect())
    assert got == [(0, 1, 0), (0, 1, 3), (0, 1, 3), (3, 1, 3), (5, 0, 5), (5, 1, 5), (5, 1, 5)]
    assert near_copies.near_copies(docs.limit(0)).collect() == []


def test_connected_follows_long_chains(table):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 99), (98, 99), (7, 7), (99, 100)]
    random.Random(1).shuffle(links)
    got = {r.id: r.root for r in connected(table(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {99: 98, 100: 98}
