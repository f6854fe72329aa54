"""File readers: NDJSON lines land with their file and time; keyed objects unwrap in every shape."""

import json

from voltlane.operators import silver
from voltlane.plans import ingest
from voltlane.sources import landing


def test_ndjson_lines_keep_bad_lines(spark, tmp_path):
    # Made-up feed lines for the test: one valid ping, one truncated line, one blank line.
    feed = tmp_path / "feed.ndjson"
    feed.write_text('{"event_id":"x1","timestamp":"2025-01-06T10:00:00Z","truck_id":"T9","oem":"Nobody"}\n'
                    '{"event_id":"x2","timest\n'
                    '\n', encoding="utf-8")
    raw = landing.read_ndjson_lines(spark, str(feed))
    rows = raw.collect()
    assert len(rows) == 3 and all(r.source.endswith("feed.ndjson") and r.received_at is not None for r in rows)
    reasons = sorted(r.reason for r in silver.quarantine(raw).collect())
    assert reasons == ["empty", "not_json"]


def test_keyed_json_shapes(spark, tmp_path):
    # Made-up lookup files in the three accepted shapes.
    (tmp_path / "rooted.json").write_text('{"things": {"a": {"v": 1}, "b": {"v": 2}}}', encoding="utf-8")
    (tmp_path / "wrapped.json").write_text('[{"c": {"v": 3}, "d": {"v": 4}}]', encoding="utf-8")
    (tmp_path / "bare.json").write_text('{"e": {"v": 5}}', encoding="utf-8")
    for name, keys in (("rooted.json", {"a", "b"}), ("wrapped.json", {"c", "d"})):
        got = landing.read_keyed_json(spark, str(tmp_path / name)).collect()
        assert {r.entry_name for r in got} == keys
    bare = landing.read_keyed_json(spark, str(tmp_path / "bare.json")).collect()
    assert [r.entry_name for r in bare] == ["e"] and bare[0].entry_json == '{"v":5}'


def test_folder_ingest_reports_every_file(spark, tmp_path):
    # A made-up landing folder with a broken file, an empty one, a feed in two parts, and names that differ in case.
    manifest = [{"folder": "mapping", "file": f, "format": "json"} for f in ("one.json", "wrapped.json", "rooted.json", "broken.json", "cut.json", "gone.json", "Case.json")]
    manifest += [{"folder": "data", "file": f, "format": "ndjson"} for f in ("feed.ndjson", "parts.ndjson", "empty.ndjson")]
    files = {
        "mapping/files_array_config.json": json.dumps(manifest + manifest[:1]), "mapping/one.json": '[{"driver_id": "D1", "name": "x", "depot": "y"}]',
        "mapping/wrapped.json": '[{"a": {"v": 1}, "b": {"v": 2}}]', "mapping/rooted.json": '{\n "all": {"a": {}, "b": {}, "c": {}}\n}\n',
        "mapping/broken.json": '[{"a": 1}', "mapping/cut.json": '[{"a": 1}]]', "mapping/case.json": "[]", "mapping/extra one.json": "{}",
        "data/feed.ndjson": '{"a": 1}\n\n  \n{"a":\n', "data/parts.ndjson/part-0.txt": "{}\n{}\n", "data/parts.ndjson/part-1.txt": "{}\n",
        "data/empty.ndjson": "", "data/other.ndjson": "{}\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    rows = ingest.landing_folder_ingest(spark, str(tmp_path)).collect()
    assert {f"{r.folder}/{r.file}": (r.status, r.records) for r in rows} == {
        "mapping/one.json": ("loaded", 1), "mapping/wrapped.json": ("loaded", 2), "mapping/rooted.json": ("loaded", 3),
        "mapping/broken.json": ("unreadable", None), "mapping/cut.json": ("unreadable", None), "mapping/gone.json": ("missing", None),
        "mapping/Case.json": ("missing", None), "mapping/case.json": ("unlisted", None), "mapping/extra one.json": ("unlisted", None),
        "data/feed.ndjson": ("loaded", 2), "data/parts.ndjson": ("loaded", 3), "data/empty.ndjson": ("loaded", 0), "data/other.ndjson": ("unlisted", None)}
    assert len(rows) == 13
