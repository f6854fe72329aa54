"""Repeated runs of lines against a version in plain Python."""

import random
import time

from voltlane.llm import lines


def brute(docs: list[tuple[int, str]], window: int) -> dict[int, tuple[str, int]]:
    seen, out = set(), {}
    for i, text in sorted(docs):
        own = text.split("\n")
        key = [line if line.strip(" ") else "" for line in own]
        gone = set()
        for at in range(len(own) - window + 1):
            run = tuple(key[at:at + window])
            if any(run):
                if run in seen:
                    gone |= set(range(at, at + window))
                seen.add(run)
        out[i] = ("\n".join(line for j, line in enumerate(own) if j not in gone), len(gone))
    return out


def test_equals_plain_python(table):
    rng = random.Random(4)
    pool = ["a", "b", "c", "", "  ", "long line " * 50, "é"]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 14)))) for i in range(120)]
    docs += [(200 + i, "x\ny\nz\nown " + str(i)) for i in range(80)] + [(300, "same\n" * 40), (301, "")]
    shuffled = rng.sample(docs, len(docs))
    rows = table([(i, t, 0, 0) for i, t in shuffled], "doc_id long, text string, line int, covered int").repartition(4)
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(rows).collect()}
    assert got == brute(docs, 3)


def test_a_very_long_document_takes_seconds(table):
    own = [f"line {i}" for i in range(200_000)]
    docs = table([(1, "\n".join(own)), (2, "\n".join(["before", *own[:150_000], "after"]))], "doc_id long, text string")
    start = time.monotonic()
    assert {r.doc_id: (len(r.text), r.n_removed) for r in lines.remove_repeated_lines(docs).collect()} == {
        1: (len("\n".join(own)), 0), 2: (len("before\nafter"), 150_000)}
    assert time.monotonic() - start < 60


def test_nulls_repeated_rows_and_empty_table(table):
    docs = table([(None, None), (1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\nd"), (None, "a\nb")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text or "", r.n_lines, r.n_removed) for r in lines.remove_repeated_lines(docs).collect()))
    assert got == [(0, "", 0, 0), (0, "a\nb", 2, 0), (1, "a\nb\nc", 3, 0), (1, "a\nb\nc", 3, 0), (2, "d", 4, 3)]
    assert lines.remove_repeated_lines(docs.limit(0)).collect() == []
