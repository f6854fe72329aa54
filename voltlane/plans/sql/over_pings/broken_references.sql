-- Distinct unknown values of some references, to compare with the job's full report.
SELECT 'telemetry_silver' AS table_name, 'driver_id' AS column_name, count(driver_id) AS filled,
  count(*) FILTER (driver_id NOT IN (SELECT driver_id FROM drivers)) AS orphans, count(DISTINCT driver_id) FILTER (driver_id NOT IN (SELECT driver_id FROM drivers)) AS orphan_values FROM silver
UNION ALL SELECT 'shipment_changes', 'customer_id', count(customer_id), count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)),
  count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)) FROM shipment_changes
UNION ALL SELECT 'weather_hourly', 'weather_condition', count(weather_condition), count(*) FILTER (weather_condition NOT IN (SELECT name FROM weather_mapping)),
  count(DISTINCT weather_condition) FILTER (weather_condition NOT IN (SELECT name FROM weather_mapping)) FROM weather_hourly
UNION ALL SELECT 'delivery_log', 'partition_key', count(partition_key), count(*) FILTER (partition_key NOT IN (SELECT vehicle_id FROM vehicles)),
  count(DISTINCT partition_key) FILTER (partition_key NOT IN (SELECT vehicle_id FROM vehicles)) FROM delivery_log
UNION ALL SELECT 'trucks', 'battery_chemistry', count(battery_chemistry), count(*) FILTER (battery_chemistry NOT IN (SELECT name FROM battery_specs)),
  count(DISTINCT battery_chemistry) FILTER (battery_chemistry NOT IN (SELECT name FROM battery_specs)) FROM trucks
