"""Shared inputs of the jobs: tables under a root folder and the silver pings derived from them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.functions.timecols import hour_floor
from voltlane.operators import silver
from voltlane.session import new_version_path
from voltlane.sources.tables import table

#: Landed lines that one task deduplicates, about; it sorts them with their text.
LINES_PER_TASK = 100_000
#: Up to this many receiving tasks (``spark.shuffle.sort.bypassMergeThreshold``), a parsing task hands each line on at once.
#: With more, it holds and sorts all the lines that it reads. Tasks therefore first get more lines each, up to MOST_LINES_PER_TASK.
UNSORTED_TASKS = 200
MOST_LINES_PER_TASK = 1_000_000

# Written silver tables of this process, by (application, root, with body, input fingerprint).
_SILVER_TABLES: dict[tuple, str] = {}


def deduplication_tasks(lines: int, at_least: int) -> int:
    """Number of tasks that share ``lines`` landed lines, such that neither they nor the parsing tasks hold very many at once."""
    return max(at_least, min(lines // LINES_PER_TASK, UNSORTED_TASKS), lines // MOST_LINES_PER_TASK)


class Inputs:
    """Lazy access to the tables under ``root``, with silver pings derived once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def mapping(self) -> DataFrame:
        return self.table("mapping_files")

    def fingerprint(self) -> tuple:
        """Cheap fingerprint of the landed lines and mapping files.

        For the landed lines, path, size and modification time of every file
        that holds rows: the raw lines themselves are not read.
        """
        if "_fp" not in self._cache:
            raw = self.table("telemetry_raw").agg(
                F.count(F.lit(1)),
                F.sum(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").cast("decimal(38,0)")))
            mf = self.mapping.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_name", "content").cast("decimal(38,0)")))
            self._cache["_fp"] = tuple(raw.first()) + tuple(mf.first())
        return self._cache["_fp"]

    def silver(self, with_body: bool = False, from_landed: bool = False) -> DataFrame:
        """All silver pings (legacy included) with ``event_date`` (and ``body`` on request).

        A deployment that maintains silver with :func:`voltlane.plans.telemetry.telemetry_silver`
        names it in the session setting ``voltlane.silver.path`` and jobs read it
        directly. Otherwise silver is derived from the landed lines: parsing
        JSON is the costly step and most analyses read silver in more than one
        branch, so the deduplicated pings are written as a Parquet table in the
        shared folder and read back. The JSON is parsed once, branches read only
        the columns they need, and the lineage is cut so a lost executor does
        not send the job back to the raw lines. The written table is reused by
        later jobs of the application over the same landed content. ``from_landed``
        passes over a configured table, for the job that maintains it.
        """
        key = "_silver_body" if with_body else "_silver"
        if key in self._cache:
            return self._cache[key]
        stored = self.spark.conf.get("voltlane.silver.path", None)
        if stored and not with_body and not from_landed:
            df = self.spark.read.parquet(stored)
            self._cache[key] = df.withColumn("event_date", F.col("event_date").cast("date")).withColumn(
                "event_hour", hour_floor(F.col("ts")))
            return self._cache[key]
        self._cache[key] = self._landed(with_body).where("valid = 1").drop("valid", "reason", *[] if with_body else ["body"])
        return self._cache[key]

    def rejected(self) -> DataFrame:
        """Landed rows that cannot become pings, from the same parse as :meth:`silver`."""
        return silver.rejected(self._landed(False).where("valid = 0"))

    def _landed(self, with_body: bool) -> DataFrame:
        """The table of all landed lines, typed and deduplicated, with valid and invalid ones in separate folders."""
        shared = (self.spark.sparkContext.applicationId, self.root, with_body, self.fingerprint())
        path = _SILVER_TABLES.get(shared)
        df = read_or_none(self.spark, path) if path else None
        if df is None:
            tasks = deduplication_tasks(self.fingerprint()[0], self.spark.sparkContext.defaultParallelism)
            landed = silver.deduped_landings(silver.landed_pings(self.table("telemetry_raw"), self.mapping), with_body, tasks)
            path = new_version_path(self.spark, "work/silver")
            landed.write.partitionBy("valid").parquet(path)
            _SILVER_TABLES[shared] = path
            df = self.spark.read.parquet(path)
        return df

    def pings(self, with_body: bool = False) -> DataFrame:
        """Silver pings of the current feeds (legacy samples excluded)."""
        return self.silver(with_body).where(~F.col("is_legacy"))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
