"""Mapping files: the fleet's configuration, stored as raw JSON text per file.

The ``mapping_files`` table holds one row per file (``file_name``, ``folder``,
``content``). Arrays become rows with their element position; name-keyed
objects (under a root key, inside a one-element array, or bare) become one row
per entry. All parsing is done by Spark from the stored text. The parsed tables
are configuration bounded by the size of one file, so joins broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlane.functions.timecols import parse_zoneless_utc

STR_MAP = T.MapType(T.StringType(), T.StringType())


def content(mapping_files: DataFrame, file_name: str) -> DataFrame:
    """The single-column text of one mapping file (no row when it is absent)."""
    return mapping_files.where(F.col("file_name") == file_name).select("content")


def json_array(mapping_files: DataFrame, file_name: str, schema: T.StructType) -> DataFrame:
    """Elements of a JSON array file as rows, with ``_pos`` = element position."""
    parsed = content(mapping_files, file_name).select(
        F.from_json(F.col("content"), T.ArrayType(schema)).alias("arr")
    )
    return parsed.select(F.posexplode("arr").alias("_pos", "e")).select("_pos", "e.*")


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first element (lowest ``_pos``) of each key of a mapping array."""
    cols = [c for c in df.columns if c not in (key,)]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.col("_pos")).alias("r"))
        .select(key, "r.*")
    )


def _unwrap_object_text(text: Column) -> Column:
    """A one-element array wrapping an object gives that object's text."""
    t = F.trim(text)
    return F.when(
        t.startswith("["), F.element_at(F.from_json(t, T.ArrayType(T.StringType())), 1)
    ).otherwise(t)


def keyed_entries(mapping_files: DataFrame, file_name: str) -> DataFrame:
    """Entries of a name-keyed object file: ``entry_name``, ``entry_json``, ``_pos``.

    The keyed object may sit under a single root key, inside a one-element
    array, or bare. A single key whose value is an object of objects is taken
    as a root key.
    """
    top = F.from_json(_unwrap_object_text(F.col("content")), STR_MAP)
    df = content(mapping_files, file_name).select(top.alias("top"))
    inner = F.from_json(F.element_at(F.map_values("top"), 1), STR_MAP)
    is_root = (
        (F.size("top") == 1)
        & inner.isNotNull()
        & (F.size(inner) > 0)
        & F.forall(F.map_values(inner), lambda v: v.startswith("{"))
    )
    entries = F.when(is_root, inner).otherwise(F.col("top"))
    return df.select(F.posexplode(entries).alias("_pos", "entry_name", "entry_json"))


def keyed_table(mapping_files: DataFrame, file_name: str, schema: T.StructType) -> DataFrame:
    """Entries of a keyed object file with their fields typed by ``schema``."""
    return keyed_entries(mapping_files, file_name).select(
        "entry_name", F.from_json("entry_json", schema).alias("f")
    ).select("entry_name", "f.*")


# ---------------------------------------------------------------- typed lookups

def depots(mapping_files: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("depot_id", T.StringType()),
        T.StructField("depot_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("charger_count", T.LongType()),
        T.StructField("max_charger_power_kw", T.DoubleType()),
    ])
    return first_per_key(json_array(mapping_files, "depots.json", schema), "depot_id")


def routes(mapping_files: DataFrame, keep_repeats: bool = False) -> DataFrame:
    schema = T.StructType([
        T.StructField("route_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("distance_km", T.LongType()),
        T.StructField("elevation_gain_m", T.LongType()),
    ])
    arr = json_array(mapping_files, "routes.json", schema)
    return arr if keep_repeats else first_per_key(arr, "route_id")


def customers(mapping_files: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("contract_start_date", T.StringType()),
        T.StructField("sla_otif_target_pct", T.DoubleType()),
        T.StructField("sustainability_reporting_required", T.BooleanType()),
        T.StructField("diesel_baseline_gco2_per_tonkm", T.DoubleType()),
    ])
    return first_per_key(json_array(mapping_files, "customers.json", schema), "customer_id")


def drivers_raw(mapping_files: DataFrame) -> DataFrame:
    """Every element of the drivers array, repeats kept, typed."""
    schema = T.StructType([
        T.StructField("driver_id", T.StringType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("home_depot_id", T.StringType()),
        T.StructField("license_class", T.StringType()),
        T.StructField("hire_date", T.StringType()),
    ])
    return json_array(mapping_files, "drivers.json", schema).select(
        "_pos",
        "driver_id",
        F.regexp_replace("driver_name", r"^\s+|\s+$", "").alias("driver_name"),
        "home_depot_id",
        "license_class",
        parse_zoneless_utc(F.col("hire_date")).alias("hire_date"),
    )


def drivers(mapping_files: DataFrame) -> DataFrame:
    """One row per driver id, the first element winning."""
    return first_per_key(drivers_raw(mapping_files), "driver_id")


def tariffs(mapping_files: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("price_zone", T.StringType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("price_sek_per_kwh", T.DoubleType()),
    ])
    arr = json_array(mapping_files, "tariffs.json", schema)
    return (
        arr.groupBy("price_zone", "day_type", "hour_of_day")
        .agg(F.min_by("price_sek_per_kwh", "_pos").alias("price_sek_per_kwh"))
    )


def manifest(mapping_files: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("folder", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("format", T.StringType()),
    ])
    return json_array(mapping_files, "files_array_config.json", schema)


def battery_specs(mapping_files: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("degradation_rate", T.DoubleType()),
        T.StructField("cycle_life", T.LongType()),
        T.StructField("max_charge_rate_c", T.DoubleType()),
    ])
    return keyed_table(mapping_files, "battery_specs.json", schema).withColumnRenamed(
        "entry_name", "chemistry"
    )


def charger_types(mapping_files: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("power_kw", T.DoubleType()),
        T.StructField("connector", T.StringType()),
        T.StructField("typical_duration_hours", T.DoubleType()),
    ])
    return keyed_table(mapping_files, "charger_types.json", schema).withColumnRenamed(
        "entry_name", "charger_type"
    )


def weather_factors(mapping_files: DataFrame) -> DataFrame:
    """Condition name (lower case) with consumption factor and rolling resistance (1.0 if absent)."""
    schema = T.StructType([
        T.StructField("consumption_factor", T.DoubleType()),
        T.StructField("regen_efficiency", T.DoubleType()),
        T.StructField("rolling_resistance", T.DoubleType()),
    ])
    return keyed_table(mapping_files, "weather_mapping.json", schema).select(
        F.col("entry_name").alias("condition"),
        "consumption_factor",
        "regen_efficiency",
        F.coalesce("rolling_resistance", F.lit(1.0)).alias("rolling_resistance"),
    )


def sla_tiers(mapping_files: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("otif_target", T.DoubleType()),
        T.StructField("penalty_rate", T.DoubleType()),
    ])
    return keyed_table(mapping_files, "sla_tiers.json", schema).withColumnRenamed(
        "entry_name", "tier"
    )


def vehicle_types(mapping_files: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("ping_interval_seconds", T.LongType()),
        T.StructField("has_driver", T.BooleanType()),
    ])
    return keyed_table(mapping_files, "vehicle_types.json", schema).withColumnRenamed(
        "entry_name", "vehicle_type"
    )


def oem_aliases(mapping_files: DataFrame) -> DataFrame:
    """Maker name with the JSON keys of its charge, speed and energy readings."""
    schema = T.StructType([
        T.StructField(
            "telemetry_fields",
            T.StructType([
                T.StructField("soc", T.StringType()),
                T.StructField("speed", T.StringType()),
                T.StructField("energy", T.StringType()),
            ]),
        )
    ])
    return keyed_table(mapping_files, "oem_config.json", schema).select(
        F.col("entry_name").alias("oem_name"),
        F.col("telemetry_fields.soc").alias("soc_key"),
        F.col("telemetry_fields.speed").alias("speed_key"),
        F.col("telemetry_fields.energy").alias("energy_key"),
    )
