SELECT region, observed_at, lower(trim(weather_condition)) AS condition,
  CASE lower(trim(weather_condition)) WHEN 'snow' THEN 'snow_covered' WHEN 'rain' THEN 'wet' ELSE 'dry' END AS road_state, consumption_factor AS factor,
  8 - 9 * cos(2 * pi() * (dayofyear(observed_at) - 15) / 365) + 4 * sin(2 * pi() * (hour(observed_at) - 9) / 24) AS norm_c,
  air_temp_c - (8 - 9 * cos(2 * pi() * (dayofyear(observed_at) - 15) / 365) + 4 * sin(2 * pi() * (hour(observed_at) - 9) / 24)) AS departure_c
FROM (SELECT region, observed_at, weather_condition, air_temp_c FROM weather_hourly) LEFT JOIN weather_mapping ON name = lower(trim(weather_condition))
