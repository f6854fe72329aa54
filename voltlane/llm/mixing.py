"""Mix sources to target weights, drawing exact quotas of whole documents into output shards.

Every source is cut into random blocks. A source's share is a number of blocks, drawn without return until the source is
used up, then anew. A tree over the output shards splits these quotas in halves again and again, each split drawn from
the multivariate hypergeometric distribution, as if all drawn blocks had been shuffled together. Each shard walks down
the tree on its own, with seeds that depend on the node alone, so shards agree without exchanging anything. Documents
are shuffled within their shard at last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voltlane.llm.rows import broadcast_if_small, kept, row_key

#: Weights of the sources in order of their names, from the start again when there are more.
WEIGHTS = (1, 2, 3)
#: A source is used this many times at most.
MOST_USES = 3
#: Words in a block, and blocks in an output shard, on average.
BLOCK_WORDS, SHARD_BLOCKS = 1_000_000, 16
SEED = 20_240_501


def target_sizes(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_USES) -> dict[str | None, float]:
    """Share all words out by weight; what a source cannot take, at ``most`` times its size, goes to the others by weight."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, left = {}, float(sum(sizes.values()))
    while open_names := [name for name in names if name not in targets]:
        total = sum(weight[name] for name in open_names)
        share = {name: left * weight[name] / total for name in open_names}
        full = [name for name in open_names if share[name] > most * sizes[name]]
        targets |= {name: float(most * sizes[name]) for name in full} if full else share
        left -= sum(targets[name] for name in full)
    return targets


def shard_quotas(blocks: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each source, the number of its first drawn block that belongs to ``shard``, and how many do."""
    low, high, first, quotas = 0, shards, np.zeros_like(blocks), blocks.copy()
    while high - low > 1:
        middle = (low + high) // 2
        take = int(quotas.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(quotas, take, method="marginals")
        if shard < middle:
            high, quotas = middle, left
        else:
            low, first, quotas = middle, first + left, quotas - left
    return first, quotas


def _order(*columns: Column | str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def draw(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_USES, seed: int = SEED, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often, and into which output shards, the mix takes each document.

    Returns one row for each row of ``docs``: ``doc_id``, ``row_key`` (see :func:`voltlane.llm.rows.row_key`), ``source``,
    ``size`` (words), ``source_size``, ``target`` (words its source should give) and ``shards``, one entry for each time the
    document is taken. Taken documents stay whole, so a source misses its target by half a document at most. Sources are
    ordered by name, a missing one last; their list, as long as the list of weights it stands for, passes the driver. Null
    texts have size 0. Rows repeated in full are drawn alike. Reruns agree. Other columns are ignored.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit("[^ \\t-\\r]+"))
    rows = kept(docs.select(F.col(id_col).alias("doc_id"), row_key(docs, id_col, text_col).alias("row_key"),
                            F.col(source_col).cast("string").alias("source"), words.cast("long").alias("size")))
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets, names = target_sizes(sizes, weights, most), list(sizes)
    uses = [(i, name, sizes[name], targets[name], int(targets[name] // sizes[name]) if sizes[name] else 0,
             (sizes[name] // BLOCK_WORDS + 1)) for i, name in enumerate(names)]
    sources = F.broadcast(docs.sparkSession.createDataFrame(
        uses, "number int, name string, source_size long, target double, uses int, blocks long"))
    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "block", F.pmod(_order("row_key", seed=seed), F.col("blocks")))
    key = ["number", "block"]

    # Each use of a source takes its blocks in a new order; the last use ends within the block that reaches the target.
    blocks = placed.groupBy(*key, "source_size", "target", "uses").agg(F.sum("size").alias("words"))
    turns = blocks.withColumn("use", F.explode(F.sequence(F.lit(0), F.col("uses"))))
    in_order = Window.partitionBy("number", "use").orderBy(_order("use", *key, seed=seed), "block")
    rest = F.col("target") - F.col("uses") * F.col("source_size")
    ends = F.sum("words").over(in_order)
    drawn = turns.withColumn("room", F.when(F.col("use") == F.col("uses"), rest - ends + F.col("words"))).where("room is null or room > 0")
    by_use = Window.partitionBy("number").orderBy("use", _order("use", *key, seed=seed), "block")
    drawn = kept(drawn.select(*key, "use", F.when(F.col("room") < F.col("words"), F.col("room")).alias("room"),
                              (F.row_number().over(by_use) - 1).cast("long").alias("place")))

    counts = np.zeros(len(names), np.int64)
    for r in drawn.groupBy("number").count().collect():
        counts[r.number] = r["count"]
    shards = int(counts.sum()) // SHARD_BLOCKS + 1

    def quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                first, count = shard_quotas(counts, shards, shard, seed)
                place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(count)), count), pa.int32()), pa.array(place),
                                                  pa.array(np.full(len(place), shard))], names=["number", "place", "shard"])

    dealt = drawn.join(docs.sparkSession.range(shards).mapInArrow(quotas, "number int, place long, shard long"), ["number", "place"])
    takes = kept(dealt.groupBy(*key).agg(
        F.collect_list(F.when(F.col("room").isNull(), F.col("shard"))).alias("whole"), F.max("room").alias("room"),
        F.max(F.when(F.col("room").isNotNull(), F.col("shard"))).alias("last")))

    # Of the block that reaches the target, documents are taken in random order while their middle lies before it.
    last = placed.join(F.broadcast(takes.where("room is not null").select(*key, "room")), key)
    within = Window.partitionBy("number").orderBy(_order("row_key", F.lit(1), seed=seed), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = last.withColumn("middle", F.sum("size").over(within) - F.col("size") / 2).where("middle <= room and size > 0").select(
        "row_key", F.lit(True).alias("chosen")).distinct()
    taken = F.when(F.col("chosen"), F.array_append("whole", F.col("last"))).otherwise(F.coalesce("whole", F.array().cast("array<bigint>")))
    return placed.join(broadcast_if_small(takes, F.lit(64)), key, "left").join(chosen, "row_key", "left").select(
        "doc_id", "row_key", "source", "size", "source_size", "target", taken.alias("shards"))


def mix(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """The mixed documents with all columns of ``docs``, a row for each time one is taken, shuffled within output shards.

    Each shard is one partition of the result. See :func:`draw` for the draw itself and its ``options``.
    """
    takes = kept(draw(docs, seed=seed, **options).where(F.size("shards") > 0).select(
        F.col("row_key").alias("_taken_key"), F.col("shards").alias("_taken_shards")).dropDuplicates(["_taken_key"]))
    key = row_key(docs, options.get("id_col", "doc_id"), options.get("text_col", "text"))
    rows = docs.join(broadcast_if_small(takes, 16 + 8 * F.size("_taken_shards")), key == F.col("_taken_key"))
    spread = rows.select(*(docs[c] for c in docs.columns), "_taken_key", F.posexplode("_taken_shards").alias("_taken_use", "_taken_shard"))
    return spread.repartition("_taken_shard").sortWithinPartitions(
        "_taken_shard", F.xxhash64(F.lit(seed), "_taken_key", "_taken_use")).drop("_taken_key", "_taken_use", "_taken_shard")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its source's target and the words that the mix takes from it."""
    return draw(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).cast("long").alias("taken"))
