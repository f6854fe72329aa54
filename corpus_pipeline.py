"""From raw documents to token ids: filter by quality, drop copies and near copies, mix the sources, encode.

Each stage is a function of (spark, docs, root) on what the stage before it kept. All but the last return the columns of
``docs``. ``root`` holds the stored tables, of which the first stage reads the quality labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm import copies, encoding, mixing, near_copies, quality
from voltlane.llm.rows import only_rows, row_key
from voltlane.session import new_version_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among ``docs``."""
    return quality.keep_good(docs, quality.learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return only_rows(docs, copies.exact_copies(docs).where("kept").select("row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies. Texts without words are in no group and stay."""
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    return only_rows(docs, near_copies.near_copies(keyed).where("doc_id = component_id").select(F.col("doc_id").alias("row_key")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn to the sources' weights, in random order within output shards; some come more than once, some not at all."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the digest of the text that they decode to."""
    decoded = encoding.encode_texts(docs, encoding.read_vocabulary(), decode=True)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents. Each stage's result is written, so a failure costs one stage at most."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = new_version_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
