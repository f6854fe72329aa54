WITH f AS (SELECT vehicle_id, charge_session_id, min(day) AS day FROM pings WHERE charge_session_id IS NOT NULL GROUP BY ALL HAVING max(charge_power_kw) >= 100),
d AS (SELECT vehicle_id, day, coalesce(sum(d_kwh), 0) AS throughput_kwh, (vehicle_id, day) IN (SELECT (vehicle_id, day) FROM f) AS fast_day FROM steps GROUP BY vehicle_id, day),
w AS (SELECT d.*, throughput_kwh / battery_capacity_kwh * 20 / coalesce(s.cycle_life, n.cycle_life) * CASE WHEN fast_day THEN 1.6 ELSE 1 END
        + coalesce(s.degradation_rate, n.degradation_rate) AS fade, soh
      FROM d LEFT JOIN vehicles USING (vehicle_id) LEFT JOIN battery_specs s ON s.name = battery_chemistry
      CROSS JOIN (SELECT * FROM battery_specs WHERE name = 'NMC') n
      LEFT JOIN (SELECT truck_id AS vehicle_id, initial_state_of_health_pct AS soh FROM trucks UNION ALL SELECT pod_id, initial_state_of_health_pct FROM pods) USING (vehicle_id))
SELECT vehicle_id, day AS date, throughput_kwh, fast_day, fade,
  CASE WHEN fade IS NOT NULL THEN greatest(60, soh - sum(fade) OVER (PARTITION BY vehicle_id ORDER BY day)) END AS soh_model FROM w
