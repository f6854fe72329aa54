-- A peak is reached when some session starts, or at midnight with the sessions that go on.
WITH s AS (SELECT home_depot_id AS depot_id, start_ts, greatest(end_ts, start_ts + INTERVAL 1 MICROSECOND) AS until FROM sessions JOIN vehicles USING (vehicle_id)),
d AS (SELECT depot_id, start_ts, until, CAST(unnest(generate_series(date_trunc('day', start_ts), until - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM s),
i AS (SELECT depot_id, day, greatest(start_ts, day) AS instant, start_ts >= day AS started FROM d),
n AS (SELECT i.depot_id, i.day, i.instant, count(*) AS active FROM (SELECT DISTINCT depot_id, day, instant FROM i) i
      JOIN s ON s.depot_id = i.depot_id AND s.start_ts <= i.instant AND i.instant < s.until GROUP BY ALL)
SELECT depot_id, CAST(day AS DATE) AS date, (SELECT count(*) FROM i WHERE i.depot_id = n.depot_id AND i.day = n.day AND started) AS sessions_started,
  max(active) AS peak_concurrent, charger_count, max(active) > charger_count AS over_capacity
FROM n LEFT JOIN depots USING (depot_id) GROUP BY depot_id, day, charger_count
