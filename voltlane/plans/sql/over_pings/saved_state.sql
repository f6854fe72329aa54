SELECT v.vehicle_id, event_id IS NOT NULL AS from_saved, ts, CASE WHEN event_id IS NULL THEN 90 ELSE soc_pct END AS soc_pct,
  CASE WHEN event_id IS NULL THEN 0 ELSE cumulative_distance_km END AS cumulative_distance_km
FROM vehicles v LEFT JOIN (SELECT * FROM pings WHERE ts < TIMESTAMP '2025-02-10'
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, event_id DESC) = 1) USING (vehicle_id)
