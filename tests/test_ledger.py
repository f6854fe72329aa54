"""Shipment ledger: upsert against a brute-force version, change-log round trip, numbering."""

import pandas as pd
from pyspark.sql import functions as F

import brute
from voltlane.operators import ledger
from voltlane.plans.inputs import Inputs


def test_current_ledger_brute(spark, data_dir):
    for scale in ("odd", "sf0.1"):
        root = f"{data_dir}/{scale}"
        snap = pd.read_parquet(f"{root}/shipment_ledger.parquet")
        chg = pd.read_parquet(f"{root}/shipment_changes.parquet")
        exp = brute.current_ledger(snap, chg, ledger.LEDGER_COLUMNS).sort_values("dispatch_id").reset_index(drop=True)
        inp = Inputs(spark, root)
        got = ledger.current_ledger(inp.table("shipment_ledger"), inp.table("shipment_changes")).toPandas() \
            .sort_values("dispatch_id").reset_index(drop=True)
        assert list(exp.dispatch_id) == list(got.dispatch_id)
        # Differing snapshot rows that tie on every rule may resolve either way.
        keep = ~exp.tied
        assert (exp.actual_arrival_at.isna() == got.actual_arrival_at.isna())[keep].all()
        assert (exp.delivered_on_time.astype(str) == got.delivered_on_time.astype(str))[keep].all()


def test_changes_round_trip(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.1")
    cur = ledger.current_ledger(inp.table("shipment_ledger"), inp.table("shipment_changes"))
    changes = ledger.ledger_to_changes(cur)
    seqs = sorted(r.change_seq for r in changes.select("change_seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))
    # Replaying the log in any order and twice gives the ledger back.
    back = ledger.apply_changes(changes.unionByName(changes).repartition(7)).select(*ledger.LEDGER_COLUMNS)
    assert back.exceptAll(cur.select(*ledger.LEDGER_COLUMNS)).count() == 0
    assert cur.select(*ledger.LEDGER_COLUMNS).exceptAll(back).count() == 0


def test_apply_changes_example(spark):
    # Made up for the test: one leg, its arrival listed before its dispatch, each twice.
    base = dict(dispatch_id="D1", shipment_id="S", customer_id="C", vehicle_id="V", vehicle_type="human_driven",
                route_id="R", origin_depot_id="A", dest_depot_id="B", planned_distance_km=10, cargo_weight_kg=5,
                dispatched_at=pd.Timestamp("2025-01-01 08:00"), promised_arrival_at=pd.Timestamp("2025-01-01 10:00"),
                is_deadhead=False, message_type="shipment")
    arrived = dict(base, actual_arrival_at=pd.Timestamp("2025-01-01 09:00"), delivered_on_time=True,
                   change_type="ARRIVED", change_seq=9, changed_at=pd.Timestamp("2025-01-01 09:00"))
    dispatched = dict(base, actual_arrival_at=None, delivered_on_time=None, change_type="DISPATCHED", change_seq=4,
                      changed_at=pd.Timestamp("2025-01-01 08:00"))
    pdf = pd.DataFrame([arrived, dispatched, arrived, dispatched])
    got = ledger.apply_changes(spark.createDataFrame(pdf)).collect()
    assert len(got) == 1 and got[0].change_type == "ARRIVED" and got[0].change_seq == 9


def test_chronological_positions(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/odd")
    got = ledger.chronological_ledger(inp.table("shipment_ledger")).orderBy("position").toPandas()
    exp = pd.read_parquet(f"{data_dir}/odd/shipment_ledger.parquet").sort_values(["dispatched_at", "dispatch_id"])
    assert list(got.position) == list(range(1, len(exp) + 1))
    assert list(got.dispatch_id) == list(exp.dispatch_id)


def test_deadhead_total_row(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.1")
    cur = ledger.current_ledger(inp.table("shipment_ledger"), inp.table("shipment_changes"))
    d = {r.route_id: r for r in ledger.deadhead_ratio(cur).collect()}
    assert d["ALL"].legs == cur.count()
    assert d["ALL"].total_km == sum(r.total_km for k, r in d.items() if k != "ALL")
    assert cur.where(F.col("is_deadhead")).count() >= 0


def test_ndjson_export_round_trip(spark, data_dir, tmp_path):
    import json

    inp = Inputs(spark, f"{data_dir}/sf0.1")
    cur = ledger.current_ledger(inp.table("shipment_ledger"), inp.table("shipment_changes"))
    lines = ledger.ndjson_lines(cur)
    first = lines.first().line
    assert list(json.loads(first)) == list(ledger.LEDGER_COLUMNS) and ": " not in first and ", " not in first
    path = str(tmp_path / "ledger")
    lines.select("line").write.text(path)
    back = spark.read.schema(cur.schema).json(path)
    cols = list(ledger.LEDGER_COLUMNS)
    assert back.select(*cols).exceptAll(cur.select(*cols)).count() == 0
    assert cur.select(*cols).exceptAll(back.select(*cols)).count() == 0
