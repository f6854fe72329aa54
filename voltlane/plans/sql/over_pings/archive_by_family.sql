SELECT vehicle_type, count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles, min(ts) AS first_ts, max(ts) AS last_ts FROM silver GROUP BY ALL
