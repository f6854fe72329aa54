-- One vehicle table from the truck and pod registries.
SELECT truck_id AS vehicle_id, vehicle_type, oem, home_depot_id, battery_capacity_kwh, purchase_date AS in_service_at,
       battery_chemistry, payload_capacity_kg, vin, model, NULL::VARCHAR AS autonomy_level, NULL::BIGINT AS max_range_km
FROM trucks
UNION ALL
SELECT pod_id, vehicle_type, oem, home_depot_id, battery_capacity_kwh, deployment_date, battery_chemistry,
       payload_capacity_kg, NULL, NULL, autonomy_level, max_range_km
FROM pods
