"""Results do not depend on the session time zone: all calendar parts are taken in UTC."""

import pytest
from pyspark.sql import functions as F

from voltlane.plans import battery, fleet, telemetry


def _as_utc_text(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c) for c, t in df.dtypes]
    return df.select(*cols)


@pytest.mark.parametrize("job", [battery.daily_vehicle_rollup, fleet.ops_dashboard_daily, telemetry.utilisation,
                                 fleet.hourly_profile, telemetry.activity_states, fleet.daily_weather,
                                 fleet.grid_rates_at_charging, battery.charging_cost])
def test_same_result_in_other_zone(spark, data_dir, job):
    root = f"{data_dir}/sf0.001"
    utc = _as_utc_text(job(spark, root)).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = _as_utc_text(job(spark, root)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, utc)) == sorted(map(tuple, other))
