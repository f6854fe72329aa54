"""Referential integrity: whether each id stored in the fleet's tables points to something known."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEG = {"vehicle_id": "vehicle", "route_id": "route", "customer_id": "customer", "origin_depot_id": "depot", "dest_depot_id": "depot"}
_REGISTRY = {"oem": "maker", "home_depot_id": "depot", "battery_chemistry": "chemistry"}
#: Columns to check, by table or mapping file, with what they refer to.
REFERENCES = {
    "shipment_ledger": _LEG,
    "shipment_changes": _LEG,
    "telemetry_silver": {"vehicle_id": "vehicle", "oem": "maker", "route_id": "route", "customer_id": "customer", "driver_id": "driver", "shipment_id": "shipment"},
    "daily_rollup": {"vehicle_id": "vehicle"},
    "delivery_log": {"partition_key": "vehicle"},
    "trucks": _REGISTRY,
    "pods": _REGISTRY,
    "weather_hourly": {"region": "region", "weather_condition": "condition"},
    "grid_hourly": {"price_zone": "region"},
    "tariffs.json": {"price_zone": "region"},
    "drivers.json": {"home_depot_id": "depot"},
    "routes.json": {"origin": "depot", "dest": "depot"},
}


def reference_integrity(tables: dict[str, DataFrame], known: dict[str, list[DataFrame]]) -> DataFrame:
    """One row per check of :data:`REFERENCES`: filled rows, those with an unknown value, and distinct unknown values.

    ``known`` holds one-column tables of the values that exist. Each table is read once; its values are counted before they are
    looked up, so a frequent value is one row by then.
    """
    spark = next(iter(tables.values())).sparkSession
    checks = [(table, column) for table, columns in REFERENCES.items() for column in columns]
    counted = []
    for name, columns in REFERENCES.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), F.col(c).alias("value")) for c, kind in columns.items()])
        counted.append(tables[name].select(F.lit(name).alias("table_name"), F.inline(cells)).where("value is not null").groupBy(
            "table_name", "column_name", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    values = [df.toDF("value").withColumn("kind", F.lit(kind)) for kind, frames in known.items() for df in frames]
    exists = reduce(DataFrame.unionByName, values).distinct().withColumn("_known", F.lit(True))
    found = reduce(DataFrame.union, counted).join(exists, ["kind", "value"], "left")
    orphan = F.col("_known").isNull()
    sums = found.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("filled"), F.sum(F.when(orphan, F.col("n"))).alias("orphans"), F.count_if(orphan).alias("orphan_values"))
    report = spark.createDataFrame(checks, "table_name string, column_name string").join(sums, ["table_name", "column_name"], "left")
    return report.select("table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled", "orphans", "orphan_values")])
