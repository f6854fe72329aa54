"""Nearest neighbours against comparing every pair of vectors."""

import os

import numpy as np
import pytest

from voltlane.llm import neighbours


def brute(ids, vectors, query_ids, k):
    vectors = np.array(vectors, float)
    units = vectors / np.sqrt((vectors ** 2).sum(1))[:, None]
    out = {}
    for i, unit in zip(ids, units, strict=True):
        if i in query_ids:
            scores = (units * unit).sum(1)
            out[i] = [ids[j] for j in np.lexsort((ids, -np.round(scores, 12))) if ids[j] != i][:k]
    return out


@pytest.mark.parametrize(("relax", "least"), [(1.0, 1.0), (neighbours.RELAX, 0.97)])
def test_recall_on_embeddings(spark, data_dir, relax, least):
    vectors = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    rows = vectors.collect()
    asked = {r.vec_id for r in rows if r.vec_id % 50 == 0}
    want = brute([r.vec_id for r in rows], [r.embedding for r in rows], asked, 5)
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), relax=relax).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert got.keys() == want.keys() and hits >= least * 5 * len(want)


def test_ties_copies_and_unusable_vectors(table, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0], 0) for i in range(300)] + [(300, [2e200, 4e200], 0), (301, [-1.0, 0.0], 0), (302, [3.0], 0), (None, [1.0, 2.0], 0)]
    rows += [(400 + i, v, 0) for i, v in enumerate([None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]])]
    vectors = table(rows, "vec_id long, embedding array<double>, rank int")
    asked = vectors.where("vec_id in (2, 299, 301, 302, 400, 402, 404)")
    got = {}
    for r in neighbours.nearest(vectors, asked, relax=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    assert got[2] == [(1, 0, 1.0), (2, 1, 1.0), (3, 3, 1.0), (4, 4, 1.0), (5, 5, 1.0)]
    assert [v for _, v, _ in got[299]] == [0, 1, 2, 3, 4] and [v for _, v, _ in got[301]] == [0, 1, 2, 3, 4]
    assert got.keys() == {2, 299, 301}
    assert neighbours.nearest(vectors.limit(0), asked).collect() == [] == neighbours.nearest(vectors, asked.limit(0)).collect()


def test_equal_cosines_of_different_vectors_go_by_id(table, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    random = np.random.default_rng(5)
    coarse = random.integers(-1, 2, (600, 8)) + np.eye(8)[random.integers(0, 8, 600)] * 3
    scaled = np.outer(random.integers(1, 1000, 200) / 7, [3.0, 1, 4, 1, 5, 9, 2, 6])
    for vectors in (np.eye(300), np.concatenate([coarse, scaled])):
        ids = random.permutation(len(vectors)).tolist()
        rows = table(list(zip(ids, vectors.tolist(), strict=True)), "vec_id long, embedding array<double>")
        got = {}
        for r in neighbours.nearest(rows, rows.where("vec_id % 7 = 0"), relax=1.0).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert got == brute(ids, vectors, {i for i in ids if i % 7 == 0}, 5)


def test_rows_with_the_id_of_the_query_take_no_places(table):
    rows = [(1, [1.0, 0.0])] * 20 + [(1, [1.0, i / 1000]) for i in range(1, 20)] + [(i, [1.0, float(i > 4)]) for i in range(2, 9)]
    vectors = table(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id = 1").limit(1), relax=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [2, 3, 4, 5, 6]
