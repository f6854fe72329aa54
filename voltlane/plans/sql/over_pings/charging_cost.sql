WITH h AS (SELECT s.*, region, unnest(generate_series(date_trunc('hour', start_ts), greatest(end_ts - INTERVAL 1 SECOND, start_ts), INTERVAL 1 HOUR)) AS hour
           FROM sessions s LEFT JOIN vehicles USING (vehicle_id) LEFT JOIN depots ON home_depot_id = depot_id),
p AS (SELECT h.*, CASE WHEN end_ts = start_ts THEN grid_kwh ELSE grid_kwh * (epoch(least(end_ts, h.hour + INTERVAL 1 HOUR)) - epoch(greatest(start_ts, h.hour)))
        / (epoch(end_ts) - epoch(start_ts)) END AS kwh, t.price_sek_per_kwh AS price, g.carbon
      FROM h LEFT JOIN tariffs t ON t.price_zone = region AND t.hour_of_day = hour(h.hour)
        AND t.day_type = CASE WHEN dayofweek(h.hour) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
      LEFT JOIN grid g ON g.price_zone = region AND g.hour = h.hour)
SELECT vehicle_id, session_id, start_ts, any_value(grid_kwh) AS grid_kwh, count(*) AS hours_spanned,
  CASE WHEN count(price) = count(*) THEN sum(kwh * price) END AS cost_sek, CASE WHEN count(carbon) = count(*) THEN sum(kwh * carbon) END AS co2_g
FROM p GROUP BY vehicle_id, session_id, start_ts
