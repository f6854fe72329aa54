SELECT event_id, vehicle_id, ts, activity, CASE WHEN activity = 'en_route' THEN speed_kmh ELSE 0 END AS speed_clean_kmh,
  hour(ts) BETWEEN 5 AND 20 AS in_dispatch_window
FROM steps
