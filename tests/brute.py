"""Brute-force versions of the jobs in plain Python/pandas, used as test oracles.

They follow the written definitions row by row, with no Spark, so a test can
compare the distributed jobs against them on small tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pandas as pd

TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
WS = " \t\r\n"


def clean(body: str) -> str:
    if body.startswith("﻿"):
        body = body[1:]
    return body.strip(WS)


def reason(body: str):
    t = clean(body)
    if t == "":
        return "empty", None
    try:
        v = json.loads(t)
    except ValueError:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None
    if v.get("event_id") is None or v.get("timestamp") is None or (v.get("truck_id") is None and v.get("pod_id") is None):
        return "missing_field", None
    ts = v["timestamp"]
    if not isinstance(ts, str) or not TS_RE.match(ts):
        return "bad_timestamp", None
    try:
        datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "bad_timestamp", None
    return None, v


def maker_keys(mapping: pd.DataFrame) -> dict:
    content = mapping.loc[mapping.file_name == "oem_config.json", "content"].iloc[0]
    obj = json.loads(content)
    if isinstance(obj, list):
        obj = obj[0]
    return {name: spec["telemetry_fields"] for name, spec in obj.items()}


def _f(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def silver(raw: pd.DataFrame, mapping: pd.DataFrame) -> pd.DataFrame:
    makers = maker_keys(mapping)
    lower = {k.lower(): k for k in makers}
    rows = []
    for body, source, received_at in zip(raw.body, raw.source, raw.received_at):
        why, v = reason(body)
        if why:
            continue
        raw_oem = v.get("oem")
        raw_oem = raw_oem.strip(WS) if isinstance(raw_oem, str) else raw_oem
        name = lower.get(raw_oem.lower()) if isinstance(raw_oem, str) else None
        keys = makers.get(name) if name else None
        alerts = v.get("alerts")
        codes = None
        if isinstance(alerts, list):
            codes = [a.get("code") if isinstance(a, dict) else a for a in alerts]
        rows.append(dict(
            event_id=str(v["event_id"]), vehicle_id=v.get("truck_id") or v.get("pod_id"),
            vehicle_type=v.get("vehicle_type"), oem=name if name else raw_oem, oem_known=name is not None,
            ts=pd.Timestamp(v["timestamp"]), trigger_type=v.get("trigger_type"),
            soc_pct=_f(v.get(keys["soc"])) if keys else None,
            speed_kmh=_f(v.get(keys["speed"])) if keys else None,
            energy_kwh=_f(v.get(keys["energy"])) if keys else None,
            cumulative_distance_km=_f(v.get("cumulative_distance_km")),
            state_of_health_pct=_f(v.get("state_of_health_pct")),
            cargo_weight_kg=v.get("cargo_weight_kg"), route_id=v.get("route_id"),
            charge_session_id=v.get("charge_session_id"), is_charging=v.get("is_charging"),
            alert_codes=codes, is_legacy=source.startswith("legacy/"), source=source,
            received_at=pd.Timestamp(received_at), body=body))
    df = pd.DataFrame(rows)
    df = df.sort_values(["event_id", "received_at", "source"], kind="stable")
    return df.drop_duplicates("event_id", keep="first").reset_index(drop=True)


def quarantine_reasons(raw: pd.DataFrame) -> pd.Series:
    return pd.Series([reason(b)[0] for b in raw.body]).dropna().value_counts().sort_index()


def counter_deltas(pings: pd.DataFrame) -> pd.DataFrame:
    p = pings[~pings.is_legacy].sort_values(["vehicle_id", "ts", "event_id"]).copy()
    g = p.groupby("vehicle_id")
    out = []
    for col, name in (("cumulative_distance_km", "d_km"), ("energy_kwh", "d_kwh")):
        prev = g[col].shift(1)
        d = p[col] - prev
        p[name] = d.where(prev.notna() & p[col].notna() & (d >= 0))
    prev_ts = g["ts"].shift(1)
    p["elapsed_s"] = (p.ts - prev_ts).dt.total_seconds()
    out = p
    return out


def utc_now():
    return datetime.now(timezone.utc)


def runs(p: pd.DataFrame, col: str) -> pd.DataFrame:
    """Label maximal stretches of consecutive rows (per vehicle) with one non-null ``col``."""
    p = p.sort_values(["vehicle_id", "ts", "event_id"]).reset_index(drop=True)
    run_id, rid, prev_vid, prev_val = [], -1, None, None
    for vid, val in zip(p.vehicle_id, p[col]):
        if vid != prev_vid:
            prev_val = None
        if val is None or (isinstance(val, float) and pd.isna(val)):
            run_id.append(None)
        else:
            if prev_val is None or val != prev_val:
                rid += 1
            run_id.append(rid)
        prev_vid, prev_val = vid, (None if val is None or (isinstance(val, float) and pd.isna(val)) else val)
    p["run"] = run_id
    return p


def charge_sessions(pings: pd.DataFrame, capacity: dict) -> pd.DataFrame:
    p = runs(pings[~pings.is_legacy].copy(), "charge_session_id")
    out = []
    for rid, g in p[p.run.notna()].groupby("run"):
        first, last = g.index[0], g.index[-1]
        nxt = last + 1 if last + 1 < len(p) and p.vehicle_id[last + 1] == p.vehicle_id[last] else None
        end_ts = p.ts[nxt] if nxt is not None else p.ts[last]
        end_soc = p.soc_pct[nxt] if nxt is not None else p.soc_pct[last]
        gain = end_soc - p.soc_pct[first]
        cap = capacity.get(p.vehicle_id[first])
        usable = cap * p.state_of_health_pct[first] / 100 if cap is not None else None
        pack = max(gain, 0) * usable / 100 if usable is not None and not pd.isna(gain) else None
        out.append(dict(vehicle_id=p.vehicle_id[first], session_id=p.charge_session_id[first], start_ts=p.ts[first],
                        end_ts=end_ts, soc_gain=gain, pack_kwh=pack))
    return pd.DataFrame(out)


def trip_segments(pings: pd.DataFrame) -> pd.DataFrame:
    p = runs(pings[~pings.is_legacy].copy(), "route_id")
    out = []
    for rid, g in p[p.run.notna()].groupby("run"):
        first, last = g.index[0], g.index[-1]
        nxt = last + 1 if last + 1 < len(p) and p.vehicle_id[last + 1] == p.vehicle_id[last] else None
        end = nxt if nxt is not None else last
        km = p.cumulative_distance_km[end] - p.cumulative_distance_km[first]
        out.append(dict(vehicle_id=p.vehicle_id[first], start_ts=p.ts[first], end_ts=p.ts[end],
                        route_id=p.route_id[first], km=km if km >= 0 else None,
                        cargo_kg=g.cargo_weight_kg.max()))
    return pd.DataFrame(out)


LATCHING = ("brake_fault", "tyre_pressure_low", "coolant_temp_high", "charging_system_fault", "lamp_failure",
            "low_state_of_charge")


def latching_reports(pings: pd.DataFrame) -> pd.DataFrame:
    rows = {(v, t, c) for v, t, codes in zip(pings.vehicle_id, pings.ts, pings.alert_codes)
            if codes is not None for c in codes if c in LATCHING}
    return pd.DataFrame(sorted(rows), columns=["vehicle_id", "ts", "code"])


def episodes_and_heartbeats(reports: pd.DataFrame, gap=3600, every=900):
    eps, kept = [], []
    for (v, c), g in reports.sort_values("ts").groupby(["vehicle_id", "code"]):
        onset = last = last_kept = None
        n = 0
        for t in g.ts:
            if onset is None or (t - last).total_seconds() > gap:
                if onset is not None:
                    eps.append((v, c, onset, last, n))
                onset, last, last_kept, n = t, t, t, 1
                kept.append((v, c, t, onset))
            else:
                last, n = t, n + 1
                if (t - last_kept).total_seconds() >= every:
                    last_kept = t
                    kept.append((v, c, t, onset))
        eps.append((v, c, onset, last, n))
    return (pd.DataFrame(eps, columns=["vehicle_id", "code", "onset_ts", "last_ts", "reports"]),
            pd.DataFrame(kept, columns=["vehicle_id", "code", "ts", "episode_onset_ts"]))


def current_ledger(snapshot: pd.DataFrame, changes: pd.DataFrame, cols) -> pd.DataFrame:
    s = snapshot[list(cols)].copy()
    s["_src"], s["_seq"], s["_chg"] = 1, 0, pd.NaT
    c = changes[list(cols)].copy()
    c["_src"], c["_seq"], c["_chg"] = 0, changes.change_seq.values, changes.changed_at.values
    a = pd.concat([s, c], ignore_index=True)
    a["_arr"] = a.actual_arrival_at.isna().astype(int)
    a["_neg_seq"] = -a["_seq"]
    a["_neg_chg"] = -a["_chg"].fillna(pd.Timestamp(0, tz="UTC") if getattr(a["_chg"].dtype, "tz", None) else pd.Timestamp(0)).astype("int64")
    rank = ["_arr", "_src", "_neg_seq", "_neg_chg"]
    a = a.sort_values(["dispatch_id", *rank], kind="stable")
    top = a.groupby("dispatch_id").head(2)
    tied = set()
    for did, g in top.groupby("dispatch_id"):
        if len(g) == 2 and tuple(g.iloc[0][rank]) == tuple(g.iloc[1][rank]) and \
                g.iloc[0][list(cols)].astype(str).tolist() != g.iloc[1][list(cols)].astype(str).tolist():
            tied.add(did)
    out = a.drop_duplicates("dispatch_id")[list(cols)].reset_index(drop=True)
    out["tied"] = out.dispatch_id.isin(tied)
    return out
