"""Fill-in-the-middle texts against a plain version over a regular expression, and round trips."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from voltlane.llm.fill_middle import Markers, SkipList, fill_in_middle, restored, unit_widths

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts(n):
    """Made-up texts, some with markers or parts of them."""
    rng = random.Random(7)
    bits = ["a", "word", " ", "  ", "\n", "\t", "\x0b", "é", "🙂", " ", "<", "<P", "P>", ">", "<M", "\\E", "\x1c"]
    texts = [None, "", " ", "\n\n", "x", " x ", "a <S> b", "<P>", "long " * 50_000]
    return texts + ["".join(rng.choices(bits, k=rng.randrange(1, 60))) for _ in range(n)]


def test_equals_plain_version_and_restores(table):
    rows = list(enumerate(odd_texts(400)))
    made = fill_in_middle(table(rows, "doc_id long, text string"))
    found = made.select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    texts = dict(rows)
    for row in found:
        assert tuple(row)[1:6] == plain_version(row.doc_id, texts[row.doc_id])
        assert row.back == (texts[row.doc_id] or "")


def test_skip_list_finds_every_rank():
    for text in [t for t in odd_texts(60) if t and len(t) < 1000] + ["ab  c " * 900]:
        widths = unit_widths(text)
        assert widths.tolist() == [len(u) for u in UNITS.findall(text)]
        units = SkipList(widths)
        assert [units.position(r) for r in range(len(widths) + 1)] == [0, *np.cumsum(widths)]


def test_repeated_rows_null_ids_and_clashing_columns(table):
    docs = table([(None, "a b", 1), (4, "c d e", 2), (4, "c d e", 2)], "id long, body string, output int")
    rows = fill_in_middle(docs, share=100, id_col="id", text_col="body", markers=Markers("[p]", "[s]", "[m]")).collect()
    assert len(rows) == 3 and all(r.form != "plain" and "[m]" in r.output for r in rows)
    assert len({tuple(r) for r in rows if r.doc_id == 4}) == 1
    assert fill_in_middle(docs.limit(0), id_col="id", text_col="body").count() == 0
