"""Work stays spread over tasks when one folder, family or landing time holds most rows. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltlane.functions.timecols import hour_floor, utc_date
from voltlane.operators import mart, numbering, sequence, silver
from voltlane.plans.inputs import Inputs, deduplication_tasks
from voltlane.session import shared_dir
from voltlane.sources import mapping
from voltlane.sources.sinks import write_table

DAY = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def test_tasks_share_a_folder_that_holds_most_rows(spark):
    shared_dir(spark)
    rows = spark.range(0, 400, 1, 4).withColumn("family", F.lit("a"))
    written = write_table(rows, "one_large_folder", ["family"], few=True)
    assert len(written.inputFiles()) == 4 and written.count() == 400


def test_deduplication_shares_lines_among_as_many_tasks_as_asked(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    landed = silver.landed_pings(inp.table("telemetry_raw"), inp.mapping)
    assert silver.deduped_landings(landed, tasks=13).rdd.getNumPartitions() == 13


def test_deduplication_shares_one_busy_vehicle_hour_among_tasks(spark, data_dir):
    line = F.format_string('{"event_id":"e%d","timestamp":"2025-01-06T10:00:00Z","pod_id":"P1"}', F.col("id") % 400)
    raw = spark.range(800).select(line.alias("body"), F.lit("event_hub/telemetry").alias("source"), F.lit(DAY).alias("received_at"))
    kept = silver.deduped_landings(silver.landed_pings(raw, Inputs(spark, f"{data_dir}/sf0.001").mapping), tasks=4)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 200


@pytest.mark.parametrize("lines, tasks", [(0, 12), (3_000_000, 30), (45_000_000, 200), (900_000_000, 900)])
def test_more_lines_first_fill_the_tasks_that_need_no_sorted_parsing(lines, tasks):
    assert deduplication_tasks(lines, at_least=12) == tasks


def test_valid_and_invalid_lines_are_written_apart_without_a_second_sort(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    kept = silver.deduped_landings(silver.landed_pings(inp.table("telemetry_raw"), inp.mapping), tasks=4)
    assert kept.sortWithinPartitions("valid")._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


@pytest.mark.parametrize("intervals", [(60,), (60, 5), (0, 7200), (100_000,)])
def test_thinning_over_days_with_changing_intervals(spark, intervals):
    rows, at = [], DAY + dt.timedelta(hours=20)
    for i in range(600):
        at += dt.timedelta(seconds=(i * 7919) % 97 if i % 50 else 9000)
        rows.append(("v", f"e{i:03}", at, intervals[i % len(intervals)]))
    expected, last = set(), None
    for _, event, ts, interval in rows:
        if last is None or (ts - last).total_seconds() >= interval:
            expected.add(event)
            last = ts
    df = spark.createDataFrame(rows, "vehicle_id string, event_id string, ts timestamp, every long").withColumn("event_hour", hour_floor(F.col("ts")))
    kept = sequence.greedy_thin(df, ["vehicle_id"], "ts", "event_id", F.col("every"))
    assert sorted(r.event_id for r in kept.collect()) == sorted(expected)


def test_budget_prefix_brings_no_group_to_one_task(spark):
    rows = spark.range(100).select(F.lit("a").alias("family"), F.timestamp_seconds(F.col("id") * 1800).alias("ts"),
                                   F.col("id").cast("string").alias("event_id"), F.lit(1).alias("size"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the totals looked large
    try:
        kept = numbering.budget_prefix(rows, "family", "size", 70)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString() and kept.count() == 70
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_mart_from_pings_stored_by_landing_day(spark, tmp_path):
    rows = [(f"e{i}", "v", DAY + dt.timedelta(hours=i), float(i), float(i), DAY + dt.timedelta(hours=i + 30 * (i % 3))) for i in range(60)]
    pings = spark.createDataFrame(rows, "event_id string, vehicle_id string, ts timestamp, cumulative_distance_km double, energy_kwh double, received_at timestamp")
    pings = pings.withColumn("event_date", utc_date(F.col("ts")))
    pings.withColumn("landed", utc_date(F.col("received_at"))).drop("received_at").write.partitionBy("landed", "event_date").parquet(str(tmp_path / "pings"))
    stored = spark.read.parquet(str(tmp_path / "pings"))
    for day in mart.landing_days(pings):
        mart.refresh_mart(pings, day, str(tmp_path / "a"))
        mart.refresh_mart(stored, day, str(tmp_path / "b"))
    a, b = (sorted(mart.current_mart(spark, str(tmp_path / p)).select(*mart.MART_COLUMNS).collect()) for p in "ab")
    assert a == b and sum(r.pings for r in a) == 60
