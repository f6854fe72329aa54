WITH one AS (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY event_id DESC) = 1),
spans AS (SELECT vehicle_id, day, activity, epoch(lead(ts) OVER (PARTITION BY vehicle_id ORDER BY ts)) - epoch(ts) AS s FROM one)
SELECT vehicle_id, day AS date,
  CAST(sum(CASE WHEN s <= 3600 AND activity = 'en_route' THEN s ELSE 0 END) AS BIGINT) AS driving_s,
  CAST(sum(CASE WHEN s <= 3600 AND activity = 'charging' THEN s ELSE 0 END) AS BIGINT) AS charging_s,
  CAST(sum(CASE WHEN s <= 3600 AND activity = 'idle' THEN s ELSE 0 END) AS BIGINT) AS idle_s,
  CAST(sum(CASE WHEN s > 3600 THEN s ELSE 0 END) AS BIGINT) AS unknown_s
FROM spans WHERE s IS NOT NULL GROUP BY ALL
