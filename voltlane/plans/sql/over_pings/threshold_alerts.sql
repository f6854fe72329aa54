SELECT event_id, 'WARN_LOW_SOC' AS code, vehicle_id, ts, 'medium' AS severity FROM silver WHERE soc_pct < 20
UNION ALL SELECT event_id, 'WARN_BATTERY_COLD', vehicle_id, ts, 'low' FROM silver WHERE battery_temp_c < 5
