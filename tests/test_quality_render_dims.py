"""Quality flags, defect injection, wire rendering, dimensions and lookups."""

import json

import pandas as pd
from pyspark.sql import functions as F

from voltlane.operators import dimensions, silver
from voltlane.plans.inputs import Inputs
from voltlane.sources import mapping


def test_topup_fills_and_is_idempotent(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.1")
    v = dimensions.vehicle_dimension(inp.table("trucks"), inp.table("pods"))
    once = dimensions.topup(v)
    assert once.where(F.col("battery_chemistry").isNull() | F.col("payload_capacity_kg").isNull()).count() == 0
    twice = dimensions.topup(once.join(v.select("vehicle_id", "oem"), "vehicle_id"))
    assert twice.where(F.col("chemistry_filled") | F.col("payload_filled")).count() == 0
    assert once.select("vehicle_id", "battery_chemistry", "payload_capacity_kg").exceptAll(
        twice.select("vehicle_id", "battery_chemistry", "payload_capacity_kg")).count() == 0


def test_nearest_payload_ties_go_to_smaller(spark):
    df = spark.createDataFrame([(275,), (310,), (1000,), (None,)], "cap long")
    got = [r.p for r in df.select(dimensions.nearest_payload(F.col("cap")).alias("p")).collect()]
    assert got == [27500, 27000, 22500, 26000]


def test_route_edges_and_lookups(spark, data_dir):
    m = Inputs(spark, f"{data_dir}/sf0.01").mapping
    routes = mapping.routes(m, keep_repeats=True)
    n = routes.count()
    loops = routes.where(F.col("origin") == F.col("dest")).count()
    assert dimensions.route_edges(routes).count() == 2 * n - loops
    kl = {(r.file_name, r.entry_name, r.field): r for r in dimensions.keyed_lookups(m).collect()}
    nmc = kl[("battery_specs.json", "NMC", "cycle_life")]
    assert nmc.num_value is not None and nmc.text_value is None
    fields = [r for k, r in kl.items() if k[0] == "oem_config.json" and k[2] == "telemetry_fields"]
    assert fields and all(r.text_value.startswith("{") and " " not in r.text_value.replace("Vehicle Speed", "")
                          .replace("Vehicle speed", "").replace("EV Battery State Of Charge", "")
                          .replace("Total Discharged Energy", "").replace("State of charge", "")
                          .replace("Energy consumed", "") for r in fields)


def test_drivers_dimension_pool_sizes(spark, data_dir):
    m = Inputs(spark, f"{data_dir}/sf0.01").mapping
    d = dimensions.drivers_dimension(m).toPandas()
    content = m.where(F.col("file_name") == "drivers.json").first().content
    raw = pd.DataFrame(json.loads(content))
    assert len(d) == len(raw)
    sizes = raw.groupby("home_depot_id").size().to_dict()
    for depot, size in zip(d.home_depot_id, d.pool_size):
        assert (depot is None and pd.isna(size)) or sizes[depot] == size
    assert not d.driver_name.str.match(r"^\s|.*\s$").any()
