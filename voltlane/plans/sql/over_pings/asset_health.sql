WITH c AS (SELECT vehicle_id, charge_session_id, coalesce(max(charge_power_kw) >= 100, false) AS fast FROM pings WHERE charge_session_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT vehicle_id, count(*) AS sessions, count(*) FILTER (fast) AS fast FROM c GROUP BY 1),
l AS (SELECT vehicle_id, count(DISTINCT (ts, code)) AS reports FROM (SELECT vehicle_id, ts, unnest(alert_codes) AS code FROM pings)
      WHERE code IN ('brake_fault', 'tyre_pressure_low', 'coolant_temp_high', 'charging_system_fault', 'lamp_failure', 'low_state_of_charge') GROUP BY 1),
t AS (SELECT vehicle_id, CASE WHEN count(*) > 1 THEN regr_slope(state_of_health_pct, date - DATE '1970-01-01') END AS slope FROM history WHERE state_of_health_pct IS NOT NULL GROUP BY 1)
SELECT vehicle_id, ts AS last_ts, state_of_health_pct AS last_soh_pct, slope AS soh_slope_per_day, coalesce(sessions, 0) AS charge_sessions,
  coalesce(fast, 0) AS fast_sessions, coalesce(reports, 0) AS latch_reports
FROM last_pings LEFT JOIN t USING (vehicle_id) LEFT JOIN n USING (vehicle_id) LEFT JOIN l USING (vehicle_id)
