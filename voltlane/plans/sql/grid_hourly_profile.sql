-- Mean price and carbon per zone, day type and hour over distinct grid rows, with the tariff band.
WITH g AS (
    SELECT DISTINCT * FROM grid_hourly
), t AS (
    SELECT price_zone, CAST(datetime_hour AS TIMESTAMP) AS ts, price_sek_per_kwh, carbon_intensity_gco2_per_kwh FROM g
)
SELECT price_zone,
       CASE WHEN dayofweek(ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CASE WHEN dayofweek(ts) IN (0, 6) THEN 'weekend' WHEN hour(ts) BETWEEN 8 AND 19 THEN 'peak' ELSE 'off_peak' END AS band,
       count(*) AS samples, avg(price_sek_per_kwh) AS mean_price, avg(carbon_intensity_gco2_per_kwh) AS mean_carbon
FROM t GROUP BY ALL
