"""The live fault monitor on pings that land late, against episodes counted by hand. All pings are made up."""

from datetime import datetime, timedelta, timezone

from voltlane.params import LATCHING_CODES
from voltlane.streaming import faults

START = datetime(2025, 1, 6, 23, tzinfo=timezone.utc)
CODE = LATCHING_CODES[0]
SCHEMA = "vehicle_id string, ts timestamp, alert_codes array<string>"


def _pings(spark, *minutes, codes=(CODE,)):
    return spark.createDataFrame([("v1", START + timedelta(minutes=m), list(codes) if codes is not None else None) for m in minutes], SCHEMA)


def _signals(spark, out):
    rows = faults.sent_signals(spark, out).collect()
    assert sorted(rows) == sorted(faults.fault_signals(spark, out).collect())
    assert all((r.vehicle_id, r.code) == ("v1", CODE) for r in rows)
    return sorted((r.kind, (r.ts.astimezone(timezone.utc) - START) // timedelta(minutes=1)) for r in rows)


def test_late_report_joins_two_episodes(spark, tmp_path):
    out = str(tmp_path)
    faults.monitor_batch(_pings(spark, 0, 90), 0, out)
    assert _signals(spark, out) == [("clear", 60), ("onset", 0), ("onset", 90)]
    faults.monitor_batch(_pings(spark, 300, codes=None), 1, out)
    assert _signals(spark, out) == [("clear", 60), ("clear", 150), ("onset", 0), ("onset", 90)]
    late = _pings(spark, 45, 50)
    expected = [("clear", 150), ("heartbeat", 45), ("heartbeat", 90), ("onset", 0)]
    for _ in range(2):  # a batch replayed after a failure changes nothing
        faults.monitor_batch(late, 2, out)
        assert _signals(spark, out) == expected


def test_signals_go_out_with_the_batch_that_brings_them_about(spark, tmp_path):
    out = str(tmp_path)

    def sent(batch_id, pings):
        faults.monitor_batch(pings, batch_id, out)
        rows = spark.read.parquet(f"{out}/signals").where(f"batch_id = {batch_id}").collect()
        return sorted((r.holds, r.kind, (r.ts.astimezone(timezone.utc) - START) // timedelta(minutes=1)) for r in rows)

    assert sent(0, _pings(spark, 0, 5, 20)) == [(True, "heartbeat", 20), (True, "onset", 0)]
    assert sent(1, _pings(spark, 79, codes=None)) == []  # the timeout has not passed yet
    assert sent(2, _pings(spark, 80, codes=())) == [(True, "clear", 80)]
    assert sent(3, _pings(spark, 500, codes=None)) == []
    assert sent(4, _pings(spark, 70)) == [(False, "clear", 80), (True, "clear", 130), (True, "heartbeat", 70)]
    assert _signals(spark, out) == [("clear", 130), ("heartbeat", 20), ("heartbeat", 70), ("onset", 0)]


def test_monitor_runs_until_stopped(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _pings(spark, 0, 5).coalesce(1).write.parquet(landing)
    query = faults.start_fault_monitor(spark.readStream.schema(SCHEMA).parquet(landing), out, processingTime="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and _signals(spark, out) == [("onset", 0)]
    finally:
        query.stop()
