SELECT event_id, r.region, condition, air_temp_c, consumption_factor, CASE WHEN condition IS NOT NULL THEN coalesce(rolling_resistance, 1.0) END AS rolling_resistance
FROM (SELECT p.event_id, p.ts, CASE WHEN x.route_id IS NULL THEN h.region ELSE o.region END AS region FROM pings p
      LEFT JOIN routes x ON p.route_id = x.route_id LEFT JOIN depots o ON x.origin = o.depot_id
      LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id LEFT JOIN depots h ON v.home_depot_id = h.depot_id) r
LEFT JOIN weather w ON w.region = r.region AND w.hour = date_trunc('hour', ts) LEFT JOIN weather_mapping m ON m.name = condition
