WITH s AS (SELECT *, elapsed_s / 3600 AS h, CASE WHEN p_soc >= 80 THEN 0.35 WHEN p_soc < 80 THEN 1 END AS taper FROM steps WHERE p_event IS NOT NULL),
e AS (SELECT *, CASE activity WHEN 'charging' THEN p_temp + 1.4 * h * taper WHEN 'idle' THEN p_temp + (12 - p_temp) * least(h, 1) * 0.3
        ELSE p_temp + 0.02 * d_kwh END AS raw FROM s),
b AS (SELECT *, CASE WHEN raw IS NULL THEN NULL WHEN activity = 'charging' THEN least(48, raw) WHEN activity = 'en_route' THEN least(52, raw) ELSE raw END AS expected_temp_c FROM e)
SELECT event_id, vehicle_id, ts, activity, expected_temp_c, battery_temp_c - expected_temp_c AS residual FROM b
