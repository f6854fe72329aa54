SELECT event_id, vehicle_id, region AS price_zone, CASE WHEN dayofweek(ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
  CAST(hour(ts) AS INTEGER) AS hour_of_day, t.price_sek_per_kwh AS tariff_sek_per_kwh, g.price AS spot_sek_per_kwh, g.carbon AS carbon_intensity
FROM pings LEFT JOIN vehicles USING (vehicle_id) LEFT JOIN depots ON home_depot_id = depot_id
LEFT JOIN tariffs t ON t.price_zone = region AND t.hour_of_day = hour(ts) AND t.day_type = CASE WHEN dayofweek(ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
LEFT JOIN grid g ON g.price_zone = region AND g.hour = date_trunc('hour', ts) WHERE is_charging
