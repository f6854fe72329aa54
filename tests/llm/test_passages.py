"""Repeated passages against a version that compares every window of every text."""

import hashlib
import random
from collections import Counter

import pytest

from voltlane.llm import passages


def brute(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((len(words), len(gone), kept))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    passage = rng.choices(words, k=60)
    texts: list[str | None] = [None, "", " \t\n", "short text", "a " * 200, " ".join(passage[:35]), " ".join(passage[:34])]
    for i in range(60):
        own = rng.choices(words, k=rng.randrange(0, 150))
        at = rng.randrange(len(own) + 1)
        if i % 3 == 0:
            own[at:at] = passage[rng.randrange(20):rng.randrange(40, 60)]
        texts.append(rng.choice([" ", "\n", "  ", "\x0b"]).join(own) + "\xa0tail")
    return texts + [texts[-1], texts[-1]]


@pytest.mark.parametrize("window", [1, 7, 35])
def test_equals_brute_force(table, window):
    texts = made_up_texts()
    docs = table([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(docs, window).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, window)


def test_rows_without_id_and_repeated_rows(table):
    text = " ".join(map(str, range(40)))
    docs = table([(None, text), (None, "other words"), (1, text), (1, text), (1, "else")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(docs).collect())
    assert got == [(0, 2, 0), (0, 40, 40), (1, 1, 0), (1, 40, 40), (1, 40, 40)]


def test_empty_table_and_job(table, tmp_path, spark):
    table([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert passages.repeated_passage_removal(spark, str(tmp_path)).collect() == []
    assert hashlib.sha256(b"").hexdigest() == table([(1, None)], "doc_id long, text string").transform(
        passages.remove_repeated_passages).selectExpr("sha2(kept_text, 256) h").first().h


def test_lengths_double():
    assert passages.lengths(35) == [18, 35]
    assert passages.lengths(100) == [13, 25, 50, 100]
    assert passages.lengths(8) == [8]
