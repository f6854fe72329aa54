WITH h AS (SELECT region, hour_ts FROM (SELECT DISTINCT region FROM weather_hourly),
             (SELECT CAST(unnest(generate_series(min(observed_at), max(observed_at), INTERVAL 1 HOUR)) AS TIMESTAMP) AS hour_ts FROM weather_hourly)),
g AS (SELECT h.region, hour_ts, w.region IS NOT NULL AS observed, w.condition AS own,
        last_value(w.condition IGNORE NULLS) OVER (PARTITION BY h.region, CAST(hour_ts AS DATE) ORDER BY hour_ts) AS condition
      FROM h LEFT JOIN weather w ON w.region = h.region AND w.hour = hour_ts)
SELECT region, hour_ts, observed, condition, own IS NULL AND condition IS NOT NULL AS carried FROM g
