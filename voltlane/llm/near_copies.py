"""Documents linked by the Jaccard similarity of their word shingles, by vertical partitioning.

The global order of shingles (by hash) is cut into fragments. Each fragment sees its part of every document and reports
which of these shingles any other document has as well. Summed over the fragments, this bounds a document's overlap with
any other one: most documents have too few shared shingles for a link and are settled. For those left, pairs come from
the rarest shared shingles, partial overlaps are counted fragment by fragment, and their sums decide.

Large groups of near copies are not compared all with all. The members of a group are first compared with its most
typical one, the *leader*. Two members that both link to it belong together already. For the others, their overlaps with
the leader bound their overlap with each other, and only pairs that could still reach the threshold are compared.
No link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm import repeats
from voltlane.llm.groups import connected
from voltlane.llm.rows import kept
from voltlane.llm.words import free_unused_memory, hash_words, mix, small_batches

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE_WORDS, MIN_PERCENT = 5, 80
#: Bytes of text that a task compares at a time.
CHUNK_BYTES = 4 << 20
#: Fragments in which two documents' overlap is counted.
FRAGMENTS = 4
#: Stands for a missing document id while documents are compared.
NO_ID = -(1 << 63)

_SETS = "id long, n long, set_a long, set_b long, linkable boolean, shared array<long>"


def _deal_sets(chunk: int, owners: int, bits: int, keys: np.ndarray, items: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
    """Blocks of a chunk's shingles, and a list of its sets that travels along with them, told apart by its 0 bits."""
    listed = np.stack([column.astype(np.int64) for column in sets]).tobytes()
    note = (repeats.passing_owner(chunk, owners), chunk, True, 0, listed, b"")
    return repeats.blocks([note, *repeats.deal(chunk, keys & np.uint64((1 << bits) - 1), items, owners, bits)])


def _text_sets(owners: int, bits: int, length: int):
    """Each text's distinct shingles, their number, and two sums over them that tell different sets apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 24
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            words = hash_words(batch.column("text"), fold_case=True)
            counts = np.diff(words.firsts)
            hashes, inside = words.windows(length)
            at = np.flatnonzero(inside)
            keys, items = [hashes[at]], [np.searchsorted(words.firsts, at, "right") - 1]
            for few in range(1, length):  # a shorter text is one shingle as a whole
                own = np.flatnonzero(counts == few)
                if len(own):
                    keys.append(mix(words.windows(few)[0][words.firsts[own]] + np.uint64(few)))
                    items.append(own)
            keys, items = np.concatenate(keys), np.concatenate(items)
            order = np.argsort(keys, kind="stable")
            keys, items = keys[order], items[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (items[1:] != items[:-1])
            keys, items = keys[new], items[new]
            sums = [np.zeros(len(counts), np.uint64) for _ in range(2)]
            np.add.at(sums[0], items, mix(keys))
            np.add.at(sums[1], items, mix(~keys))
            n = np.bincount(items, minlength=len(counts))
            ids = batch.column("id").to_numpy()
            yield _deal_sets(chunk, owners, bits, keys, items, [ids, n, *(s.view(np.int64) for s in sums)])
            chunk += 1
        free_unused_memory()

    return run


def _known_sets(owners: int, bits: int):
    """The same from sets whose shared shingles are known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 24
        for batch in batches:
            shared = batch.column("shared")
            items = np.repeat(np.arange(batch.num_rows), pc.list_value_length(shared).to_numpy())
            sets = [batch.column(c).to_numpy() for c in ("id", "n", "set_a", "set_b")]
            yield _deal_sets(chunk, owners, bits, shared.flatten().to_numpy().view(np.uint64), items, sets)
            chunk += 1

    return run


def _sum_fragments(percent: int):
    """A chunk's sets, whether each has enough shared shingles for a link, and these shingles once for equal sets."""

    def run(table: pa.Table) -> pa.Table:
        sets, keys, items = np.empty((4, 0), np.int64), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for bits, code, item in zip(*(table[c].to_pylist() for c in ("bits", "keys", "items")), strict=True):
            if bits:
                keys.append(repeats.golomb_decode(code))
                items.append(repeats.unpack(item).astype(np.int64))
            else:
                sets = np.frombuffer(code, np.int64).reshape(4, -1)
        keys, items = np.concatenate(keys), np.concatenate(items)
        order = np.lexsort((keys, items))
        keys, items = keys[order], items[order]
        new = np.ones(len(keys), bool)  # a shingle may be reported by its chunk and by its fragment
        new[1:] = (keys[1:] != keys[:-1]) | (items[1:] != items[:-1])
        keys, items = keys[new], items[new]
        shared = np.bincount(items, minlength=sets.shape[1])
        linkable = (shared > 0) & (100 * shared >= percent * sets[1])
        listed = np.zeros(len(shared), bool)
        if len(shared):
            listed[np.unique(sets[2:], axis=1, return_index=True)[1]] = True
        listed &= linkable
        ends = np.append(0, np.cumsum(np.where(listed, shared, 0)))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[listed[items]].view(np.int64)), mask=pa.array(~listed))
        free_unused_memory()
        return pa.table([*(pa.array(column) for column in sets), pa.array(linkable), lists],
                        names=["id", "n", "set_a", "set_b", "linkable", "shared"])

    return run


def _enough(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether this overlap makes two sets of these sizes similar."""
    return 100 * overlap >= percent * (n_a + n_b - overlap)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with their sets' sizes and ``overlap``, counted by fragment of the order and summed."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1)), lambda f: F.filter("shared", lambda k: F.pmod(k, F.lit(FRAGMENTS)) == f))
    cut = sets.select("id", "n", F.posexplode(parts).alias("fragment", "keys"))
    one = cut.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("keys").alias("keys_a"))
    two = cut.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("keys").alias("keys_b"))
    partial = pairs.join(one, "a").join(two, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("keys_a", "keys_b")).cast("long").alias("partial"))
    return partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("partial").alias("overlap"))


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with ``typical``, how common their shingles are, and ``rare``: their rarest ones, two of which must meet in a link."""
    keys = sets.select("id", F.explode("shared").alias("key"))
    counts = keys.groupBy("key").agg(F.count("*").alias("sets"))
    ordered = keys.join(counts, "key").groupBy("id").agg(
        F.sum("sets").alias("total"), F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("ordered"))
    # Shingles of one document only come first in the order, so they use up places that the shared ones need not fill.
    places = F.size("ordered") - F.ceil(F.col("n") * percent / F.lit(100)).cast("int") + 1
    return sets.select("id", "n", F.size("shared").alias("n_shared")).join(ordered, "id").select(
        "id", "n", "n_shared", (F.col("total") / F.col("n")).alias("typical"),
        F.transform(F.filter(F.slice("ordered", 1, F.greatest(places, F.lit(0))), lambda s: s["sets"] > 1), lambda s: s["key"]).alias("rare"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b`` of enough similar pairs among ``sets`` to connect all that links connect."""
    ranked = kept(_ranked(sets, percent))
    members = ranked.select("id", "typical", F.explode("rare").alias("key"))
    leaders = members.groupBy("key").agg(F.max(F.struct("typical", "id"))["id"].alias("leader"))
    stars = members.join(leaders, "key").select(F.col("id").alias("a"), F.col("leader").alias("b")).where("a != b").distinct()
    compared = kept(_overlaps(stars, sets).withColumn("linked", _enough(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)))
    around = compared.select(F.col("b").alias("leader"), F.col("a").alias("id"), "overlap", "linked").join(ranked.drop("typical"), "id")
    x, y = around.alias("x"), around.alias("y")
    inside = F.least("x.overlap", "y.overlap")
    outside = F.least(F.col("x.n_shared") - F.col("x.overlap"), F.col("y.n_shared") - F.col("y.overlap"))
    open_pairs = x.join(y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.id") < F.col("y.id"))
                        & ~(F.col("x.linked") & F.col("y.linked"))
                        & _enough(inside + outside, F.col("x.n"), F.col("y.n"), percent)
                        & F.arrays_overlap("x.rare", "y.rare"))
    rest = _overlaps(open_pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), sets)
    return compared.where("linked").select("a", "b").union(
        rest.where(_enough(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def near_copies(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents link when their sets of ``length``-word shingles (A-Z in lower case) have a Jaccard similarity of at
    least ``percent``; groups are what links connect. Returns one row for each row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id of the group. A text of fewer words is one shingle as a whole;
    null and texts without words have none and stay alone. Documents without id are compared too, but give no group its
    name: a group of only such documents has a null one. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    owners = repeats.owner_count(rows)
    bits = min(64, repeats.key_bits(owners) + 5)

    def sharing(dealt: DataFrame) -> DataFrame:
        return repeats.repeated(dealt, owners).groupBy("chunk").applyInArrow(_sum_fragments(percent), _SETS)

    found = kept(sharing(rows.mapInArrow(_text_sets(owners, bits, length), repeats.BLOCKS)).withColumn(
        "same", F.xxhash64("set_a", "set_b", "n")))
    # Equal sets are one from here on. Sets that shared their shingles with equal ones alone drop out.
    distinct = found.where("shared is not null").dropDuplicates(["same"])
    sets = kept(sharing(distinct.select(F.col("same").alias("id"), "n", "set_a", "set_b", "shared").mapInArrow(
        _known_sets(owners, bits), repeats.BLOCKS)).where("linkable").select("id", "n", "shared"))
    roots = connected(_links(sets, percent))
    real_id = F.nullif(F.col("id"), F.lit(NO_ID))
    firsts = found.where("linkable").groupBy("same").agg(F.min(real_id).alias("first")).join(
        roots.withColumnRenamed("id", "same"), "same", "left").withColumn("root", F.coalesce("root", "same"))
    names = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    named = firsts.join(names, "root").select("same", "component_id")
    return found.select("same", "linkable", "n", real_id.alias("doc_id")).join(named, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("linkable"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its number of shingles and its group of near copies."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
