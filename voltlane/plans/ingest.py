"""Ingestion jobs: the file manifest into bronze, and hub delivery reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlane.operators import quality, references
from voltlane.operators.silver import WHITE_SPACE, parse_line
from voltlane.plans.inputs import Inputs
from voltlane.sources import landing, mapping
from voltlane.sources.sinks import write_table

STR_MAP = T.MapType(T.StringType(), T.StringType())

# Data files of the manifest that arrive as stored tables rather than landed lines.
DATA_TABLES = {
    "shipments": "shipment_ledger",
    "shipment_changes": "shipment_changes",
    "daily_rollup": "daily_rollup",
    "weather": "weather_hourly",
    "grid_hourly": "grid_hourly",
}
# Registry files of the manifest that arrive as stored tables.
REGISTRY_TABLES = {"trucks.json": "trucks", "autonomous_pods.json": "pods"}


def json_records(text: Column) -> Column:
    """Records of a JSON file: array length, entries under a root key, or entries of a wrapped object.

    A wrapper is an array whose one element is a non-empty object with nothing but objects as values. An array with a single
    record thus counts 1.
    """
    t = F.trim(text)
    arr = F.from_json(t, T.ArrayType(T.StringType()))
    top = F.from_json(t, STR_MAP)

    def objects(entries):
        return (F.size(entries) > 0) & F.forall(F.map_values(entries), lambda v: v.startswith("{"))
    wrapped = F.from_json(F.try_element_at(arr, F.lit(1)), STR_MAP)
    inner = F.from_json(F.try_element_at(F.map_values(top), F.lit(1)), STR_MAP)
    n = (F.when(t.startswith("["), F.when((F.size(arr) == 1) & objects(wrapped), F.size(wrapped)).otherwise(F.size(arr)))
         .when(t.startswith("{"), F.when((F.size(top) == 1) & objects(inner), F.size(inner)).otherwise(F.size(top))))
    return n.cast("long")


def manifest_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load every manifest entry that exists into bronze; report found and record counts per entry."""
    inp = Inputs(spark, root)
    entries = mapping.manifest(inp.mapping).select("folder", "file", "format").distinct()
    counts = inp.mapping.select("file_name", json_records(F.col("content")).alias("records"), F.lit(0).alias("_kind"))
    for file_name, table in REGISTRY_TABLES.items():
        counts = counts.unionByName(inp.table(table).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(file_name).alias("file_name"), "records", F.lit(1).alias("_kind")))
    raw = inp.table("telemetry_raw")
    landed = raw.where(F.col("source").rlike(r"/[^/]+\.ndjson$")).groupBy(
        F.substring_index("source", "/", -1).alias("file_name")).agg(F.count(F.lit(1)).alias("records"))
    counts = counts.unionByName(landed.withColumn("_kind", F.lit(2)))
    for stem, table in DATA_TABLES.items():
        counts = counts.unionByName(inp.table(table).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(stem + ".ndjson").alias("file_name"), "records", F.lit(3).alias("_kind")))
    best = counts.groupBy("file_name").agg(F.min_by("records", "_kind").alias("records"))
    out = entries.join(best, entries["file"] == best["file_name"], "left")
    report = out.select("folder", "file", "format", F.col("file_name").isNotNull().alias("found"),
                        F.col("records").cast("long").alias("records"))

    found = F.broadcast(report.where(F.col("found")).select("file"))  # as many as the manifest has entries
    write_table(inp.mapping.join(found, inp.mapping["file_name"] == found["file"], "left_semi"), "bronze_mapping_files")
    # Nearly all lines may come from one file. Spread evenly, a task has a bounded amount of text to sort by file.
    write_table(raw.withColumn("file", F.substring_index("source", "/", -1))
                .join(found, "file", "left_semi").hint("rebalance"), "bronze_landed_lines", ["file"], few=True)
    listed = {row.file for row in found.collect()}
    stored = REGISTRY_TABLES | {f"{stem}.ndjson": name for stem, name in DATA_TABLES.items()}
    for name in sorted({name for file, name in stored.items() if file in listed}):
        write_table(inp.table(name), f"bronze_{name}")
    return report


def reference_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Whether each id stored in the tables and mapping files points to something known."""
    inp = Inputs(spark, root)
    m = inp.mapping
    zones = T.StructType([T.StructField("price_zone", T.StringType())])
    tables = {name: inp.table(name) for name in references.REFERENCES if not name.endswith(".json") and name != "telemetry_silver"}
    tables |= {"telemetry_silver": inp.silver(), "tariffs.json": mapping.json_array(m, "tariffs.json", zones),
               "drivers.json": mapping.drivers_raw(m), "routes.json": mapping.routes(m, keep_repeats=True)}
    depots = mapping.depots(m)
    return references.reference_integrity(tables, {
        "vehicle": [inp.table("trucks").select("truck_id"), inp.table("pods").select("pod_id")],
        "shipment": [inp.table(t).select("shipment_id") for t in ("shipment_ledger", "shipment_changes")],
        "depot": [depots.select("depot_id")], "region": [depots.select("region")], "route": [mapping.routes(m).select("route_id")],
        "customer": [mapping.customers(m).select("customer_id")], "driver": [mapping.drivers(m).select("driver_id")],
        "maker": [mapping.oem_aliases(m).select("oem_name")], "chemistry": [mapping.battery_specs(m).select("chemistry")],
        "condition": [mapping.weather_factors(m).select("condition")]})


def landing_folder_ingest(spark: SparkSession, folder: str, manifest: str = "mapping/files_array_config.json") -> DataFrame:
    """Load the files that a landing folder's manifest lists into bronze, and report on every file listed or present.

    ``folder`` holds files as ``<folder>/<file>``; a large feed may be a folder of that name with several parts. The status is
    'loaded', 'missing' (listed, not there), 'unreadable' (listed, but not valid JSON) or 'unlisted' (there, not listed, and
    not loaded). ``records`` counts a loaded file's JSON records or non-blank lines. Broken files don't stop the others:
    files are read as text, JSON is checked file by file, and broken lines are kept for the quarantine.
    """
    root = folder.rstrip("/")
    present = spark.createDataFrame(landing.list_files(spark, root), "folder string, file string")
    text = spark.read.text(f"{root}/{manifest}", wholetext=True)
    entries = F.from_json("value", "array<struct<folder: string, file: string>>")
    listed = text.select(F.inline(entries)).distinct().withColumn("listed", F.lit(True))
    files = listed.join(present.withColumn("present", F.lit(True)), ["folder", "file"], "full")
    own = F.concat_ws("/", "folder", "file") == manifest
    files = files.where(~own | F.col("listed")).select("folder", "file", F.coalesce("listed", F.lit(False)).alias("listed"),
                                                       F.coalesce("present", F.lit(False)).alias("present"))
    # As many rows as the manifest and the folder have files: the paths to read are known to the job that plans the reads.
    paths = [(r.folder, r.file) for r in files.where("listed and present").collect()]
    documents = landing.read_whole_files(spark, root, [p for p in paths if not p[1].endswith(".ndjson")])
    documents = write_table(documents.withColumn("valid", parse_line(F.trim("body")).isNotNull()), "bronze_landed_documents")
    lines = write_table(landing.read_feeds(spark, root, [p for p in paths if p[1].endswith(".ndjson")]), "bronze_landed_files", ["folder", "file"])
    loaded = documents.select("folder", "file", "valid", F.when(F.col("valid"), json_records(F.col("body"))).alias("records")).unionByName(
        lines.groupBy("folder", "file").agg(F.count_if(F.trim("body", F.lit(WHITE_SPACE)) != "").alias("records")).withColumn("valid", F.lit(True)))
    status = (F.when(~F.col("listed"), "unlisted").when(~F.col("present"), "missing").when(~F.coalesce("valid", F.lit(True)), "unreadable")
              .otherwise("loaded"))
    report = files.join(loaded, ["folder", "file"], "left").withColumn("status", status)
    # A feed without any line has no row in bronze.
    return report.select("folder", "file", "status", F.when(F.col("status") == "loaded", F.coalesce("records", F.lit(0))).cast("long").alias("records"))


def reconcile_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per hub test batch and event: sent, received, delivered, missing and extra counts."""
    return quality.reconcile_delivery(Inputs(spark, root).table("delivery_log"))
