"""Landed telemetry lines to silver pings.

A landed line is valid when, after one leading byte-order mark and surrounding
white space are removed, it is a JSON object with an ``event_id``, a
``timestamp`` of form ``yyyy-MM-ddTHH:mm:ssZ`` and a ``truck_id`` or ``pod_id``.
Invalid lines go to the quarantine with the first reason that applies.

Each maker names its charge, speed and lifetime-energy readings differently,
and two makers' speed keys differ only in case, so a line is parsed once into a
``VARIANT`` (case-sensitive field lookup), and the maker's keys, found through a
broadcast join on the normalised maker name, are looked up among its fields.

Valid lines are deduplicated on ``event_id`` (the earliest landing wins) within
vehicle and hour: lines of one event share one content and therefore both. Tasks
get their lines by event, so that a vehicle with very many lines in an hour is
shared among them. Invalid lines pass through the same job, so that silver and
quarantine come from one parse of the landed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlane.functions.timecols import hour_floor, parse_iso_utc, utc_date
from voltlane.sources import mapping

WHITE_SPACE = " \t\r\n"

SILVER_COLUMNS = (
    "event_id", "vehicle_id", "vehicle_type", "oem", "oem_known", "ts", "trigger_type",
    "ingested_by", "driver_id", "latitude", "longitude", "battery_temp_c", "ambient_temp_c",
    "cargo_weight_kg", "is_charging", "charge_power_kw", "charge_session_id", "soc_pct",
    "speed_kmh", "energy_kwh", "cumulative_distance_km", "state_of_health_pct", "shipment_id",
    "customer_id", "route_id", "alert_codes", "is_legacy", "source", "received_at",
)

_STRING_FIELDS = ("trigger_type", "ingested_by", "vehicle_type", "driver_id", "charge_session_id",
                  "shipment_id", "customer_id", "route_id")
_DOUBLE_FIELDS = ("latitude", "longitude", "battery_temp_c", "ambient_temp_c", "charge_power_kw",
                  "cumulative_distance_km", "state_of_health_pct")
#: Fields that every maker names alike, read in one pass over the parsed line.
_SHARED_FIELDS = "struct<" + ", ".join(
    [f"{c}: string" for c in ("event_id", "truck_id", "pod_id", *_STRING_FIELDS)]
    + [f"{c}: double" for c in _DOUBLE_FIELDS] + ["is_charging: boolean"]) + ">"


def clean_line(body: Column) -> Column:
    """Remove one leading U+FEFF, then surrounding white space."""
    no_bom = F.when(body.startswith("\ufeff"), F.substring(body, 2, 1 << 30)).otherwise(body)
    return F.trim(no_bom, F.lit(WHITE_SPACE))


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(WHITE_SPACE))


def field(v: Column, name: str, type_: str = "string") -> Column:
    """Top-level field of a parsed line; absent, null or unconvertible gives null."""
    return F.try_variant_get(v, f"$['{name}']", type_)


def keyed_field(v: Column, key: Column, type_: str) -> Column:
    """Top-level field whose name comes from a column (a maker's own key)."""
    path = F.when(key.contains("'"), F.concat(F.lit('$["'), key, F.lit('"]'))).otherwise(
        F.concat(F.lit("$['"), key, F.lit("']"))
    )
    return F.try_variant_get(v, path, type_)


def invalid_reason(text: Column, v: Column, ts: Column) -> Column:
    """First reason a cleaned line cannot become a ping; null when it is valid."""
    missing = (
        field(v, "event_id").isNull()
        | field(v, "timestamp").isNull()
        | (field(v, "truck_id").isNull() & field(v, "pod_id").isNull())
    )
    return (
        F.when(text == "", F.lit("empty"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~text.startswith("{"), F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )


def parse_line(text: Column) -> Column:
    """The one JSON value that ``text`` holds, or null. More text after the value, such as a second event, is an error.

    The parser alone stops after the first value. It therefore reads an array of the text and an end mark, which must come
    second: a bracket or comma of the text's own would close the array early or put something else there. The mark is a hash
    of the text, so no text can hold its own. The array is a lambda variable and so is parsed once.
    """
    mark = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.transform(F.array(array), lambda a: F.when(
        F.try_variant_get(a, "$[1]", "long") == mark, F.try_variant_get(a, "$[0]", "variant")))[0]


def parse_landed(raw: DataFrame) -> DataFrame:
    """Every landed row with its cleaned text, parsed value ``_v``, timestamp and ``reason``."""
    df = raw.select("body", "source", "received_at").select("*", clean_line(F.col("body")).alias("_text"))
    # A one-element explode keeps the parsed value a computed column: filters
    # on it are not rewritten into repeated parse calls.
    df = df.select("*", F.explode(F.array(parse_line(F.col("_text")))).alias("_v"))
    df = df.withColumn("_ts", parse_iso_utc(field(F.col("_v"), "timestamp")))
    return df.withColumn("reason", invalid_reason(F.col("_text"), F.col("_v"), F.col("_ts")))


def rejected(landed: DataFrame) -> DataFrame:
    """The rows of parsed lines (:func:`parse_landed` or :func:`landed_pings`) that cannot become pings, with the reason."""
    return landed.where(F.col("reason").isNotNull()).select("body", "source", "received_at", "reason")


def quarantine(raw: DataFrame) -> DataFrame:
    """Landed rows that cannot become pings, with the reason; repeats kept."""
    return rejected(parse_landed(raw))


def alert_code_list(v: Column) -> Column:
    """Alert codes in order from either shape: plain strings or {code, severity} objects."""
    arr = F.try_variant_get(v, "$['alerts']", "array<variant>")
    return F.transform(
        arr,
        lambda e: F.coalesce(
            F.try_variant_get(e, "$.code", "string"),
            F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string")),
        ),
    )


def normalize_oem(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Read charge, speed and energy through the row's maker keys; flag unknown makers.

    ``parsed`` has the parsed line ``_v``; ``aliases`` comes from
    :func:`voltlane.sources.mapping.oem_aliases`. The maker table is
    configuration of a handful of rows, so it is broadcast.
    """
    lookup = F.broadcast(
        aliases.select(
            F.lower(F.col("oem_name")).alias("_oem_norm"),
            "oem_name", "soc_key", "speed_key", "energy_key",
        )
    )
    raw_oem = _strip(field(F.col("_v"), "oem"))
    joined = parsed.withColumn("_oem_norm", F.lower(raw_oem)).join(lookup, "_oem_norm", "left")
    fields = F.try_variant_get("_v", "$", "map<string, variant>")

    def reading(key: str) -> Column:
        return F.try_variant_get(F.try_element_at(fields, F.col(key)), "$", "double")
    return joined.select(
        "*",
        F.coalesce(F.col("oem_name"), raw_oem).alias("oem"),
        F.col("oem_name").isNotNull().alias("oem_known"),
        reading("soc_key").alias("soc_pct"),
        reading("speed_key").alias("speed_kmh"),
        reading("energy_key").alias("energy_kwh"),
    ).drop("_oem_norm", "oem_name", "soc_key", "speed_key", "energy_key")


def landed_pings(raw: DataFrame, mapping_files: DataFrame) -> DataFrame:
    """Every landed row as a typed ping, parsed once; ``reason`` is null for valid ones."""
    df = normalize_oem(parse_landed(raw), mapping.oem_aliases(mapping_files))
    v = F.col("_v")
    shared = F.try_variant_get(v, "$", _SHARED_FIELDS)
    cols = [
        shared["event_id"].alias("event_id"),
        F.coalesce(shared["truck_id"], shared["pod_id"]).alias("vehicle_id"),
        F.col("_ts").alias("ts"),
        "oem",
        "oem_known",
        F.coalesce(field(v, "cargo_weight_kg", "long"),
                   field(v, "cargo_weight_kg", "double").try_cast("long")).alias("cargo_weight_kg"),
        shared["is_charging"].alias("is_charging"),
        "soc_pct",
        "speed_kmh",
        "energy_kwh",
        alert_code_list(v).alias("alert_codes"),
        F.col("source").startswith("legacy/").alias("is_legacy"),
        "source",
        "received_at",
        "body",
        "reason",
    ]
    cols += [shared[c].alias(c) for c in (*_STRING_FIELDS, *_DOUBLE_FIELDS)]
    return df.select(*cols).withColumn("event_date", utc_date(F.col("ts"))).withColumn(
        "event_hour", hour_floor(F.col("ts")))


def parsed_pings(raw: DataFrame, mapping_files: DataFrame) -> DataFrame:
    """Valid landed rows as typed pings, before deduplication (one row per landing)."""
    return landed_pings(raw, mapping_files).where(F.col("reason").isNull()).drop("reason")


def deduped_landings(landed: DataFrame, with_body: bool = True, tasks: int | None = None) -> DataFrame:
    """:func:`landed_pings` with one row per valid event_id: the earliest landing (then source, then line hash).

    Invalid rows all stay; ``valid`` is 0 for them, else 1. One exchange by vehicle, hour and event serves the window; invalid
    rows, which may have none of these, are spread by a hash. Without ``with_body`` only invalid rows take their line along.
    ``tasks`` is the number of tasks that share the rows: a task sorts all that it gets, so callers raise it with the number of
    rows. It sorts by ``valid`` first, so that writing valid and invalid rows to separate folders takes no second sort.
    """
    invalid = F.col("reason").isNotNull()
    spread = F.when(invalid, F.xxhash64("body", "source", "received_at").cast("string")).otherwise(F.col("vehicle_id"))
    by = ("_spread", "event_hour", "event_id")
    w = Window.partitionBy("valid", *by).orderBy("received_at", "source", "_line_hash")
    rows = landed.withColumn("_line_hash", F.xxhash64("body")).withColumn("_spread", spread).withColumn("valid", (~invalid).cast("int"))
    if not with_body:
        rows = rows.withColumn("body", F.when(invalid, F.col("body")))
    return (rows.repartition(*[tasks] if tasks else [], *by).withColumn("_rank", F.row_number().over(w))
            .where((F.col("_rank") == 1) | invalid).drop("_rank", "_line_hash", "_spread"))


def silver_pings(raw: DataFrame, mapping_files: DataFrame) -> DataFrame:
    """Deduplicated silver pings with the working columns ``event_date``, ``event_hour`` and ``body``."""
    return deduped_landings(landed_pings(raw, mapping_files)).where("valid = 1").drop("valid", "reason")


def silver_columns(pings: DataFrame) -> DataFrame:
    """Project to the published silver schema."""
    return pings.select(*SILVER_COLUMNS)
