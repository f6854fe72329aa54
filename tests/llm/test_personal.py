"""Personal data against plain regular expressions, and belief propagation against adding up all labellings.

All addresses and numbers are made up for the tests.
"""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from voltlane.llm import personal
from voltlane.llm.personal import KINDS, Span, beliefs, find_personal, fit_personal, full_mentions, passes_luhn

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
CARD = "4000 0012 3456 7899"


def accepted(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == 1:
        return all(int(p) <= 255 for p in match.split("."))
    if kind == 2:
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 8 <= len(digits) <= 15


def plain_version(text):
    return [Span(kind + 1, *m.span()) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text) if accepted(kind, m[0])]


def test_full_mentions_equal_plain_patterns():
    rng = random.Random(11)
    bits = ["a", "Z9", "@", ".", "-", "+", "%", "_", " ", "(", ")", "1", "25", "255", "256", "007", "é", "²", "a@b.c", "+1 ", "1.2.3.4", CARD, "\n"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randrange(1, 25)))
        assert full_mentions(text) == plain_version(text), text
        found += len(full_mentions(text))
    assert found > 1000 and passes_luhn([int(c) for c in CARD if c != " "])


def test_long_texts_take_linear_time():
    start = time.monotonic()
    for bit in ("1", "a", "a.", "1 ", "@", "a@", "+1", "1.", "a-", "+1 ("):
        text = bit * 300_000 + " x@y.zz"
        personal.further_mentions(text, full_mentions(text), personal.fit_field(personal.count_events([text])))
    assert time.monotonic() - start < 60


def test_beliefs_equal_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    nodes = rng.normal(size=(6, 3))
    chain, skip = rng.normal(size=(3, 3)), rng.normal(size=(3, 3))
    links = [(np.array([0, 1, 3]), np.array([1, 2, 4]), chain), (np.array([0, 0]), np.array([3, 5]), skip)]  # a tree
    exact = np.zeros((6, 3))
    for labels in itertools.product(range(3), repeat=6):
        weight = nodes[np.arange(6), labels].sum() + sum(f[labels[i], labels[j]] for a, b, f in links for i, j in zip(a, b))
        exact[np.arange(6), labels] += np.exp(weight)
    assert np.allclose(beliefs(nodes, links), exact / exact.sum(1, keepdims=True), atol=1e-3)


@pytest.fixture
def letters():
    filler = "the order was sent on time and all went well " * 3
    return [
        (1, f"Call +1 (020) 555-0134 today. {filler} Later she wrote: 020 555-0134 again."),
        (2, f"Paid with {CARD}. {filler} The card was {CARD.replace(' ', '.')} as said."),
        (3, f"Write to jo.doe7@example.com. {filler} Ask for jo.doe7 at the desk."),
        (4, f"{filler} 020 555-0134 alone says nothing, nor does item 12345."),
        (5, f"Write to order@example.com. {filler} Server 10.0.0.1 is up, order 17 too."),
        (6, None), (7, ""), (7, ""), (None, "+49 30 5550100"),
    ]


def test_repeats_take_the_label_of_full_mentions(table, letters):
    docs = table([(i, t, 0) for i, t in letters], "doc_id long, text string, kind int")
    rows = find_personal(docs, fit_personal(docs)).collect()
    assert len(rows) == len(letters)
    texts = dict(letters)
    further = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.mentions if not s.full] for r in rows}
    assert further == {1: [("phone", "020 555-0134")], 2: [("card", CARD.replace(" ", "."))], 3: [("email", "jo.doe7")],
                       4: [], 5: [], 6: [], 7: [], None: []}
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.mentions if s.full] == [(KINDS[s.label - 1], s.start, s.end) for s in plain_version(texts[r.doc_id] or "")]


def test_stored_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    rows = personal.personal_data(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(texts) and sum(r.n_email for r in rows) > 0
    for r in rows:
        spans = plain_version(texts[r.doc_id] or "")
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.label == i for s in spans) for i in (1, 2, 3, 4))
        text = [f"{KINDS[s.label - 1]}:{s.start}:{s.end}" for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(text).encode()).hexdigest()
        assert set(text) <= set(r.spans.split(",")) if text else r.spans == ""


def test_empty_table(table):
    docs = table([], "doc_id long, text string")
    assert find_personal(docs, fit_personal(docs)).count() == 0
