"""Exact copies against grouping in plain Python."""

import hashlib
import random
from collections import defaultdict

from voltlane.llm import copies


def same(text: str | None) -> str:
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def test_equals_grouping_in_python(table):
    rng = random.Random(11)
    texts = ["", None, " \n", "a b", "ab", "a\tb ", "AB", "a\xa0b", "é" * 9000, "é " * 9000, "one of a kind"]
    texts += [rng.choice(["hot text", "hot  text", "hottext"]) for _ in range(300)]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(8))) for _ in range(200)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = table(rows, "doc_id long, text string, digest string, row_key int").repartition(6)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[same(t)].append((-len(t or ""), i))
    got = copies.exact_copies(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        group = groups[same(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (min(group)[1], len(group), min(group)[1] == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(same(texts[row.doc_id]).encode()).hexdigest()


def test_rows_without_id_and_repeated_rows(table):
    docs = table([(None, "x"), (4, "x"), (None, "y"), (5, "z"), (5, "z"), (5, "other")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in copies.exact_copies(docs).collect())
    assert got == [(0, 0, 1, True), (0, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (5, 5, 2, True), (5, 5, 2, True)]


def test_empty_table(table):
    assert copies.exact_copies(table([], "doc_id long, text string")).collect() == []
