SELECT event_id, p.vehicle_id, v.vehicle_id IS NOT NULL AS vehicle_known, v.home_depot_id, d.region AS depot_region, battery_capacity_kwh,
  coalesce(s.name, 'NMC') AS battery_chemistry, coalesce(s.cycle_life, n.cycle_life) AS cycle_life, coalesce(payload_capacity_kg, 26000) AS payload_capacity_kg,
  r.distance_km AS route_distance_km, CASE WHEN p.route_id IS NOT NULL THEN r.route_id IS NOT NULL END AS route_known,
  c.sla_otif_target_pct AS customer_sla_target_pct, CASE WHEN p.customer_id IS NOT NULL THEN c.customer_id IS NOT NULL END AS customer_known,
  e.license_class AS driver_license_class, CASE WHEN p.driver_id IS NOT NULL THEN e.driver_id IS NOT NULL END AS driver_known
FROM pings p LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id LEFT JOIN depots d ON v.home_depot_id = depot_id
LEFT JOIN battery_specs s ON s.name = battery_chemistry CROSS JOIN (SELECT cycle_life FROM battery_specs WHERE name = 'NMC') n
LEFT JOIN routes r ON p.route_id = r.route_id LEFT JOIN customers c ON p.customer_id = c.customer_id LEFT JOIN drivers e ON p.driver_id = e.driver_id
