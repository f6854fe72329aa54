"""Readers for files on disk: NDJSON feeds as landed lines, JSON arrays and name-keyed objects as tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STR_MAP = T.MapType(T.StringType(), T.StringType())


def read_ndjson_lines(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """Raw lines of NDJSON files as landed rows (``body``, ``source``, ``hub_key``, ``received_at``).

    Lines are kept as text, valid or not, so a malformed line is quarantined
    rather than lost (see :func:`voltlane.operators.silver.quarantine`). The
    source is the file path (or ``source``), the landing time the file's
    modification time.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
    src = F.lit(source) if source is not None else F.col("_file")
    return lines.select("body", src.alias("source"), F.lit(None).cast("string").alias("hub_key"), "received_at")


def read_json_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of UTF-8 files each holding one JSON array of objects."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_keyed_json(spark: SparkSession, path: str, key_col: str = "entry_name") -> DataFrame:
    """Entries of files holding a name-keyed object (under one root key, in a one-element array, or bare).

    Returns ``key_col`` and ``entry_json`` (the entry's compact JSON text).
    """
    text = spark.read.text(path, wholetext=True).select(F.trim(F.col("value")).alias("t"))
    obj = F.when(F.col("t").startswith("["), F.element_at(F.from_json("t", T.ArrayType(T.StringType())), 1)) \
        .otherwise(F.col("t"))
    top = F.from_json(obj, STR_MAP)
    inner = F.from_json(F.element_at(F.map_values(top), 1), STR_MAP)
    rooted = (F.size(top) == 1) & inner.isNotNull() & F.forall(F.map_values(inner), lambda v: v.startswith("{"))
    return text.select(F.explode(F.when(rooted, inner).otherwise(top)).alias(key_col, "entry_json"))


def list_files(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """The (folder, file) pairs below ``root``, in whatever store it is. A feed in several parts is a folder and counts as one file."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [(f.getPath().getParent().getName(), f.getPath().getName()) for f in found or []]


def _at(df: DataFrame, folder: str, file: str) -> DataFrame:
    return df.select(F.lit(folder).alias("folder"), F.lit(file).alias("file"), F.col("value").alias("body"))


def read_whole_files(spark: SparkSession, root: str, files: list[tuple[str, str]]) -> DataFrame:
    """Each of the (folder, file) pairs below ``root`` as one row with its text as ``body``."""
    empty = spark.createDataFrame([], "folder string, file string, body string")
    return reduce(DataFrame.union, [_at(spark.read.text(f"{root}/{folder}/{file}", wholetext=True), folder, file) for folder, file in files], empty)


def read_feeds(spark: SparkSession, root: str, files: list[tuple[str, str]]) -> DataFrame:
    """The lines of each of the (folder, file) pairs below ``root`` as ``body``, broken and blank ones too."""
    empty = spark.createDataFrame([], "folder string, file string, body string")
    return reduce(DataFrame.union, [_at(spark.read.text(f"{root}/{folder}/{file}"), folder, file) for folder, file in files], empty)
