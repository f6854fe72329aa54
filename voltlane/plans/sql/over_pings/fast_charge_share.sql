SELECT vehicle_type, oem, count(*) AS sessions, count(*) FILTER (is_fast) AS fast_sessions, coalesce(sum(grid_kwh), 0) AS grid_kwh,
  coalesce(sum(grid_kwh) FILTER (is_fast), 0) AS fast_grid_kwh, count(*) FILTER (is_fast) / count(*) AS count_share,
  coalesce(sum(grid_kwh) FILTER (is_fast), 0) / nullif(sum(grid_kwh), 0) AS energy_share
FROM sessions JOIN (SELECT vehicle_id, vehicle_type, oem FROM last_pings) USING (vehicle_id) GROUP BY ALL
