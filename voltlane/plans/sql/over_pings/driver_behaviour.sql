WITH hits AS (SELECT DISTINCT driver_id, vehicle_id, ts, unnest(alert_codes) AS code FROM pings WHERE driver_id IS NOT NULL),
n AS (SELECT driver_id, count(*) FILTER (code = 'harsh_braking') AS harsh_braking, count(*) FILTER (code = 'harsh_acceleration') AS harsh_acceleration,
        count(*) FILTER (code = 'over_speed') AS over_speed FROM hits GROUP BY ALL),
km AS (SELECT driver_id, coalesce(sum(d_km) FILTER (route_id IS NOT NULL), 0) AS km FROM steps WHERE driver_id IS NOT NULL GROUP BY ALL)
SELECT driver_id, coalesce(harsh_braking, 0) AS harsh_braking, coalesce(harsh_acceleration, 0) AS harsh_acceleration,
  coalesce(over_speed, 0) AS over_speed, km,
  (coalesce(harsh_braking, 0) + coalesce(harsh_acceleration, 0) + coalesce(over_speed, 0)) * 100 / nullif(km, 0) AS rate_per_100km
FROM km LEFT JOIN n USING (driver_id)
