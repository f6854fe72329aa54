WITH p AS (SELECT vehicle_id, day AS date, 'pings' AS origin, soc_pct AS soc, state_of_health_pct AS soh, energy_kwh AS kwh, cumulative_distance_km AS km
           FROM pings QUALIFY row_number() OVER (PARTITION BY vehicle_id, day ORDER BY ts DESC, event_id DESC) = 1),
r AS (SELECT vehicle_id, date, 'rollup' AS origin, end_of_day_soc_pct AS soc, state_of_health_pct AS soh, cumulative_energy_kwh AS kwh, cumulative_distance_km AS km
      FROM daily_rollup ANTI JOIN p USING (vehicle_id, date)
      QUALIFY row_number() OVER (PARTITION BY vehicle_id, date ORDER BY cumulative_distance_km DESC NULLS LAST, state_of_health_pct DESC NULLS LAST) = 1)
SELECT vehicle_id, date, origin, soc AS end_of_day_soc_pct, soh AS state_of_health_pct, kwh AS cumulative_energy_kwh, km AS cumulative_distance_km,
  coalesce(date - lag(date) OVER w > 1, false) AS gap_before, coalesce(km < lag(km) OVER w, false) OR coalesce(kwh < lag(kwh) OVER w, false) AS counter_fall
FROM (FROM p UNION ALL FROM r) WINDOW w AS (PARTITION BY vehicle_id ORDER BY date)
