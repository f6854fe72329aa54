WITH v AS (SELECT vehicle_id, sum(d_km) AS km, sum(d_kwh) / sum(d_km) AS kwh_per_km FROM steps WHERE d_km IS NOT NULL AND d_kwh IS NOT NULL GROUP BY ALL HAVING sum(d_km) >= 100)
SELECT oem, CAST(row_number() OVER w AS INTEGER) AS rank, vehicle_id, km, kwh_per_km FROM v JOIN (SELECT vehicle_id, oem FROM last_pings) USING (vehicle_id)
WINDOW w AS (PARTITION BY oem ORDER BY kwh_per_km, vehicle_id) QUALIFY rank <= 5
