SELECT oem, count(DISTINCT vehicle_id) FILTER (d_km + d_kwh IS NOT NULL) AS vehicles, coalesce(sum(d_km) FILTER (d_kwh IS NOT NULL), 0) AS km,
  coalesce(sum(d_kwh) FILTER (d_km IS NOT NULL), 0) AS kwh, sum(d_kwh) FILTER (d_km IS NOT NULL) / nullif(sum(d_km) FILTER (d_kwh IS NOT NULL), 0) AS kwh_per_km
FROM steps GROUP BY oem
