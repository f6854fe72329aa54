SELECT CASE grouping(vehicle_type, oem, day) WHEN 0 THEN 'detail' WHEN 1 THEN 'maker' WHEN 3 THEN 'family' ELSE 'total' END AS level,
  vehicle_type, oem, day AS date, sum(d_km) AS km, sum(d_kwh) AS kwh, sum(d_kwh) / nullif(sum(d_km), 0) AS kwh_per_km
FROM steps WHERE d_km IS NOT NULL AND d_kwh IS NOT NULL GROUP BY ROLLUP (vehicle_type, oem, day)
