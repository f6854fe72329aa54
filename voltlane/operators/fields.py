"""What landed payloads really hold: every top-level JSON field by maker, declared or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlane.operators.silver import clean_line, parse_line


def json_type(schema: Column) -> Column:
    """JSON name of a type as ``schema_of_variant`` writes it."""
    return (F.when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null")
            .when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array").otherwise("number"))


def field_profile(pings: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per maker, field name and JSON type over the payloads (``body``) of ``pings``.

    ``share`` is the part of the maker's events that carry the field with that type. ``role`` names the reading that the maker
    table ``aliases`` maps to the field; a mapped field that no event of a reporting maker carries is listed as 'absent'.
    Payloads are unfolded into name and type, so no schema is needed, and counted per task before the shuffle.
    """
    parsed = pings.select("oem", "ts", F.explode(F.array(parse_line(clean_line(F.col("body"))))).alias("_v"))
    unfolded = parsed.select("oem", "ts", F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "_value"))
    seen = unfolded.groupBy("oem", "field", json_type(F.schema_of_variant("_value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    totals = pings.groupBy("oem").agg(F.count(F.lit(1)).alias("_all"))
    roles = aliases.select(F.col("oem_name").alias("_maker"), F.explode(F.create_map(
        F.lit("soc"), "soc_key", F.lit("speed"), "speed_key", F.lit("energy"), "energy_key")).alias("role", "_name")).where("_name is not null")
    roles = roles.groupBy("_maker", "_name").agg(F.min("role").alias("role"))
    absent = roles.join(totals, F.col("_maker") == F.col("oem")).select("oem", F.col("_name").alias("field")).join(seen, ["oem", "field"], "left_anti")
    rows = seen.unionByName(absent.withColumns({"json_type": F.lit("absent"), "events": F.lit(0).cast("long")}), allowMissingColumns=True)
    # Makers are a handful of configured names, and totals has a row for each name that occurs.
    rows = rows.join(roles, (F.col("oem") == F.col("_maker")) & (F.col("field") == F.col("_name")), "left").alias("r")
    return rows.join(totals.alias("t"), F.col("r.oem").eqNullSafe(F.col("t.oem"))).select(
        "r.oem", "field", "json_type", "events", (F.col("events") / F.col("_all")).alias("share"), "first_ts", "last_ts", "role")
