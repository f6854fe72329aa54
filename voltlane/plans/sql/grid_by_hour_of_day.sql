-- Grid series re-keyed to the hour of day, row for row.
SELECT price_zone, CAST(substr(datetime_hour, 12, 2) AS INTEGER) AS hour_of_day, price_sek_per_kwh,
       carbon_intensity_gco2_per_kwh
FROM grid_hourly
