WITH legs AS (SELECT l.*, o.latitude AS o_lat, o.longitude AS o_lon, d.latitude AS d_lat, d.longitude AS d_lon,
    (SELECT min(n.dispatched_at) FROM ledger n WHERE n.vehicle_id = l.vehicle_id AND n.dispatched_at > l.dispatched_at) AS next_at
  FROM ledger l LEFT JOIN depots o ON o.depot_id = origin_depot_id LEFT JOIN depots d ON d.depot_id = dest_depot_id),
seen AS (SELECT dispatch_id, ts, event_id,
    2 * 6371 * asin(sqrt(pow(sin(radians(o_lat - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(o_lat)) * pow(sin(radians(o_lon - longitude) / 2), 2))) > 1 AS away,
    2 * 6371 * asin(sqrt(pow(sin(radians(d_lat - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(d_lat)) * pow(sin(radians(d_lon - longitude) / 2), 2))) <= 1 AS there
  FROM legs l JOIN pings p ON p.vehicle_id = l.vehicle_id AND p.ts >= dispatched_at AND (next_at IS NULL OR p.ts < next_at)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
gone AS (SELECT *, coalesce(bool_or(away) OVER (PARTITION BY dispatch_id ORDER BY ts, event_id), false) AS has_left FROM seen),
found AS (SELECT dispatch_id, min(ts) FILTER (has_left) AS left_ts, min(ts) FILTER (has_left AND there) AS seen_ts FROM gone GROUP BY dispatch_id)
SELECT dispatch_id, vehicle_id, left_ts, seen_ts, actual_arrival_at, CAST(epoch(actual_arrival_at) - epoch(seen_ts) AS BIGINT) AS gap_s, delivered_on_time,
  seen_ts <= promised_arrival_at AS seen_on_time,
  CASE WHEN actual_arrival_at IS NULL AND seen_ts IS NULL THEN 'open' WHEN actual_arrival_at IS NULL THEN 'unlogged' WHEN seen_ts IS NULL THEN 'unseen'
    WHEN abs(epoch(actual_arrival_at) - epoch(seen_ts)) > 300 THEN 'differs' ELSE 'agrees' END AS finding
FROM ledger LEFT JOIN found USING (dispatch_id)
