WITH d AS (SELECT * FROM pings QUALIFY row_number() OVER (PARTITION BY vehicle_id, day ORDER BY ts DESC, event_id DESC) = 1),
c AS (SELECT vehicle_id, charge_session_id, min(day) AS day, coalesce(max(charge_power_kw) >= 100, false) AS fast FROM pings WHERE charge_session_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT vehicle_id, day, count(*) AS s, count(*) FILTER (fast) AS f FROM c GROUP BY ALL)
SELECT vehicle_id, day AS date, soc_pct AS end_of_day_soc_pct, state_of_health_pct, energy_kwh AS cumulative_energy_kwh, cumulative_distance_km,
  energy_kwh / battery_capacity_kwh AS full_cycle_equivalents, coalesce(s, 0) AS sessions_day, coalesce(f, 0) AS fast_sessions_day,
  CAST(sum(coalesce(s, 0)) OVER w AS BIGINT) AS charge_sessions_total, CAST(sum(coalesce(f, 0)) OVER w AS BIGINT) AS fast_charge_sessions_total
FROM d LEFT JOIN n USING (vehicle_id, day) LEFT JOIN vehicles USING (vehicle_id) WINDOW w AS (PARTITION BY vehicle_id ORDER BY day)
