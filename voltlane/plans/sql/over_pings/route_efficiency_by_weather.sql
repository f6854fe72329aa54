SELECT t.route_id, condition, count(*) AS trips, sum(km) AS km, sum(kwh) AS kwh, sum(kwh) / nullif(sum(km), 0) AS kwh_per_km, sum(kwh) / nullif(sum(km), 0) / 1.400175 AS vs_plan
FROM trips t LEFT JOIN routes r ON t.route_id = r.route_id LEFT JOIN vehicles v ON t.vehicle_id = v.vehicle_id
LEFT JOIN depots d ON d.depot_id = CASE WHEN r.route_id IS NULL THEN v.home_depot_id ELSE r.origin END
LEFT JOIN weather w ON w.region = d.region AND w.hour = date_trunc('hour', start_ts) WHERE km IS NOT NULL AND kwh IS NOT NULL GROUP BY t.route_id, condition
