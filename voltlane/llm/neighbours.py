"""Nearest neighbours by cosine, from one vantage-point tree for each shard of the vectors.

A tree splits its vectors by their distance from a vantage point. The triangle inequality tells how near anything in a
branch can be to a query, and branches that are too far are skipped. ``relax`` scales that bound: 1 skips only what cannot
matter and so is exact, higher values skip more and may miss some neighbours.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voltlane.llm.rows import kept

#: Vectors in a shard, in a tree's leaf, and queries that one task answers, on average.
SHARD_ROWS, LEAF_ROWS, TASK_QUERIES = 8192, 128, 4096
#: Scale of the skipping bound in production; see the tests for what it finds.
RELAX = 1.1
#: Cosines count as equal if they round to the same multiple of 1 / STEPS; rounding errors are far smaller.
STEPS = 1e12
#: A candidate is one number, steps below cosine 1 and then its row, so that of equal cosines the lower row comes first.
ROW_BITS = 22
NONE = np.iinfo(np.int64).max


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no missing or non-finite component, and one that is not 0."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows, each divided by its largest component: multiples of a vector become equal, and squares cannot overflow."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return values / np.abs(values).max(axis=1)[:, None]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.square(rows).sum(axis=1))[:, None]


def _steps(cosines: np.ndarray) -> np.ndarray:
    return np.rint((1 - cosines) * STEPS).astype(np.int64)


def build_tree(ids: np.ndarray, vectors: np.ndarray, k: int) -> dict:
    """A tree over the distinct ``vectors``; of equal ones, the smallest ids are enough for any answer of ``k``.

    Rows of the tree are in the order of their smallest ids.
    """
    vectors = vectors + 0.0  # no negative zeros
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
    # An id repeated with the same vector takes at most k places, also where it is the query's own and is left out.
    places = np.arange(len(ids))
    starts = new | np.append(True, ids[1:] != ids[:-1])
    needed = places - np.maximum.accumulate(np.where(starts, places, 0)) < k
    ids, vectors, new = ids[needed], vectors[needed], new[needed]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(ids)))
    by_id = np.argsort(ids[first], kind="stable")
    first, sizes = first[by_id], sizes[by_id]
    single = ids[first] == ids[first + sizes - 1]
    sizes = np.minimum(sizes, 2 * k)
    units, nodes, leaves = _unit(vectors[first]), [], []
    waiting = [(np.random.default_rng(0).permutation(len(first)), -1, 0.0, 2.0)]
    while waiting:
        rows, parent, low, high = waiting.pop()
        apart = np.sqrt(np.square(units[rows] - units[rows[0]]).sum(axis=1))
        middle = np.median(apart)
        near = apart <= middle
        if len(rows) <= LEAF_ROWS or near.all():
            nodes.append((parent, low, high, -1, len(leaves)))
            leaves.append(rows)
            continue
        nodes.append((parent, low, high, rows[0], -1))
        for part in (near, ~near):
            waiting.append((rows[part], len(nodes) - 1, apart[part].min(), apart[part].max()))
    return {"ids": ids, "vectors": vectors[first], "first": first, "sizes": sizes, "single": single, "units": units, "nodes": nodes, "leaves": leaves}


def search_tree(tree: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector id and cosine of the ``k`` nearest vectors in the tree for each query, other than the query itself."""
    units, nodes = _unit(queries), tree["nodes"]
    best = np.full((len(queries), k + 1), NONE)  # one more for copies of the query, whose smallest id can be its own
    smallest = tree["ids"][tree["first"]]
    children: dict[int, list[int]] = {}
    for number, node in enumerate(nodes):
        children.setdefault(node[0], []).append(number)

    def visit(number: int, asking: np.ndarray) -> None:
        *_, vantage, leaf = nodes[number]
        if leaf >= 0:
            rows = tree["leaves"][leaf]
            keys = (_steps(units[asking] @ tree["units"][rows].T) << ROW_BITS) + rows
            keys[(smallest[rows] == query_ids[asking, None]) & tree["single"][rows]] = NONE
            best[asking] = np.partition(np.concatenate([best[asking], keys], axis=1), k, axis=1)[:, : k + 1]
            return
        apart = np.sqrt(np.square(units[asking] - tree["units"][vantage]).sum(axis=1))
        one, two = children[number]
        bounds = {c: np.maximum(0, np.maximum(apart - nodes[c][2], nodes[c][1] - apart)) for c in (one, two)}
        first = bounds[one] <= bounds[two]
        for chosen, ways in ((first, (one, two)), (~first, (two, one))):
            for child in ways:
                last = best[asking].max(axis=1)
                reach = np.where(last == NONE, np.inf, np.sqrt(2 * ((last >> ROW_BITS) + 2) / STEPS))
                near = chosen & (bounds[child] * relax <= reach)
                if near.any():
                    visit(child, asking[near])

    visit(0, np.arange(len(queries)))
    query, slot = np.nonzero(best < NONE)
    row = best[query, slot] & ((1 << ROW_BITS) - 1)
    one, two = tree["vectors"][row], queries[query]
    scores = (one * two).sum(axis=1) / np.sqrt(np.square(one).sum(axis=1) * np.square(two).sum(axis=1))
    sizes = tree["sizes"][row]
    at = np.repeat(tree["first"][row] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    query, scores, ids = np.repeat(query, sizes), np.repeat(scores, sizes), tree["ids"][at]
    other = ids != query_ids[query]
    query, scores, ids = query[other], scores[other], ids[other]
    order = np.lexsort((ids, _steps(scores), query))
    query, scores, ids = query[order], scores[order], ids[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query_ids[query[place < k]], ids[place < k], scores[place < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = RELAX, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine for each row of ``queries``, itself excepted.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double precision; scores that are
    equal to 12 decimals go by the smaller id. Every vector is indexed. Rows without id and vectors that are null, zero or hold null or non-finite
    components take no part; only vectors of the same length are compared; other columns are ignored. Rows repeated in
    full count once for each repeat. Fewer than ``k`` candidates are all returned.
    """
    def rows(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.where(F.col(id_col).isNotNull() & usable(vector)).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length"))

    stored, asked = rows(vectors), rows(queries).dropDuplicates(["id"])
    shards, groups = stored.count() // SHARD_ROWS + 1, asked.count() // TASK_QUERIES + 1
    key = ["length", "shard", "part"]

    def build(table: pa.Table) -> pa.Table:
        size = table["length"][0].as_py()
        tree = build_tree(table["id"].to_numpy(), _matrix(table["vector"], size), k)
        return pa.table({"length": pa.array([size], pa.int32()), "shard": table["shard"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def search(trees: pa.Table, block: pa.Table) -> pa.Table:
        answer = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if trees.num_rows and block.num_rows:
            answer = search_tree(pickle.loads(trees["tree"][0].as_py()), block["id"].to_numpy(), _matrix(block["vector"], block["length"][0].as_py()), k, relax)
        return pa.table([pa.array(a) for a in answer], names=["query_id", "vec_id", "score"])

    trees = kept(stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).groupBy("length", "shard").applyInArrow(
        build, "length int, shard long, tree binary"))
    # Each task meets one tree with one bounded part of the queries.
    placed = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    blocks = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = placed.groupBy(*key).cogroup(blocks.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.rint((1 - F.col("score")) * STEPS), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
