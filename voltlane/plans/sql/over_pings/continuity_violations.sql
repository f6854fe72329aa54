WITH g AS (SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - p_lat) / 2), 2)
  + cos(radians(latitude)) * cos(radians(p_lat)) * pow(sin(radians(longitude - p_lon) / 2), 2)))) AS moved FROM steps),
k AS (SELECT *, unnest([CASE WHEN cumulative_distance_km < p_km THEN 'odometer_fall' END, CASE WHEN energy_kwh < p_kwh THEN 'energy_fall' END,
  CASE WHEN state_of_health_pct > p_soh THEN 'soh_rise' END, CASE WHEN abs(soc_pct - p_soc) > 25 THEN 'soc_jump' END,
  CASE WHEN elapsed_s > 0 AND moved / elapsed_s * 3600 > 160 THEN 'gps_speed' END]) AS kind FROM g)
SELECT event_id, kind, vehicle_id, ts, p_event AS previous_event_id FROM k WHERE kind IS NOT NULL
