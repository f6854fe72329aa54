WITH s AS (SELECT *, battery_capacity_kwh * p_soh / 100 AS usable, CASE WHEN p_soc >= 80 THEN 0.35 WHEN p_soc < 80 THEN 1 END AS taper
           FROM steps LEFT JOIN vehicles USING (vehicle_id) WHERE p_event IS NOT NULL),
e AS (SELECT *, CASE activity WHEN 'en_route' THEN p_soc - 100 * d_kwh / usable WHEN 'idle' THEN p_soc
        ELSE p_soc + 100 * charge_power_kw * elapsed_s / 3600 * taper * 0.94 / usable END AS raw FROM s),
b AS (SELECT *, CASE WHEN raw IS NULL THEN NULL WHEN activity = 'en_route' THEN greatest(0, raw) WHEN activity = 'charging' THEN least(100, raw) ELSE raw END AS expected_soc FROM e)
SELECT event_id, vehicle_id, ts, activity, expected_soc, soc_pct - expected_soc AS residual FROM b
