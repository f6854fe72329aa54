"""Mixing by its promises: targets, whole documents, disjoint draws, and agreement of reruns."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from voltlane.llm import mixing


def test_targets_share_the_excess():
    sizes = {"a": 100, "b": 10, "c": 1000, None: 890}
    assert mixing.target_sizes(sizes) == pytest.approx({"a": 300.0, "b": 30.0, "c": 1670 * 3 / 4, None: 1670 / 4})
    assert mixing.target_sizes({}) == {}
    assert mixing.target_sizes({"a": 0}) == {"a": 0.0}


def test_quotas_split_all_blocks():
    blocks = np.array([7, 0, 1000, 31])
    parts = [mixing.shard_quotas(blocks, 13, s, 5) for s in range(13)]
    assert (sum(count for _, count in parts) == blocks).all()
    for source in range(4):
        places = [p for first, count in parts for p in range(first[source], first[source] + count[source])]
        assert sorted(places) == list(range(blocks[source]))


def test_draw_and_mix(table, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 500)
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), rng.choice(["a"] * 9 + ["b", "c", "é", None]), 1) for i in range(1500)]
    rows += [(2000, None, "a", 1), (2001, "", "empty", 1), (2002, "long " * 3000, "b", 1), (None, "no id", "c", 1)]
    docs = table(rows, "doc_id long, text string, source string, shard int").repartition(5)
    got = mixing.draw(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    taken, by_source = Counter(), defaultdict(list)
    for r in got:
        assert len(r.shards) <= 3
        taken[r.source] += r.size * len(r.shards)
        by_source[r.source].append(r)
    for source, own in by_source.items():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(taken[source] - own[0].target) <= max(r.size for r in own) / 2 + 1e-6
    again = {(r.row_key, tuple(sorted(r.shards))) for r in mixing.draw(docs.repartition(3)).collect()}
    assert again == {(r.row_key, tuple(sorted(r.shards))) for r in got}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in got if r.shards})


def test_empty_table(table):
    docs = table([], "doc_id long, text string, source string")
    assert mixing.draw(docs).collect() == [] == mixing.mix(docs).collect()
