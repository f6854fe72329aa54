"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlane.llm.rows import kept


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest id around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected with, for every id of ``links`` (``a``, ``b``) that is not a root.

    Alternates two star-forming steps until nothing changes, which takes few rounds even for long chains. No group is
    ever gathered in one place. Links of an id with itself are ignored.
    """
    edges, before = kept(links.where("a != b").select("a", "b").distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before, edges = now, kept(_small_star(_large_star(edges)))
