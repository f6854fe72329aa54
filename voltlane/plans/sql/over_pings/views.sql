-- Views that the other files here read, over pings (all silver rows, as table silver), lookups and stored tables.
CREATE VIEW pings AS SELECT *, CAST(ts AS DATE) AS day FROM silver WHERE NOT is_legacy;
CREATE VIEW steps AS
SELECT *, epoch(ts) - epoch(p_ts) AS elapsed_s,
  CASE WHEN cumulative_distance_km >= p_km THEN cumulative_distance_km - p_km END AS d_km,
  CASE WHEN energy_kwh >= p_kwh THEN energy_kwh - p_kwh END AS d_kwh
FROM (SELECT *, lag(ts) OVER w AS p_ts, lag(event_id) OVER w AS p_event, lag(cumulative_distance_km) OVER w AS p_km,
        lag(energy_kwh) OVER w AS p_kwh, lag(soc_pct) OVER w AS p_soc, lag(state_of_health_pct) OVER w AS p_soh,
        lag(battery_temp_c) OVER w AS p_temp, lag(latitude) OVER w AS p_lat, lag(longitude) OVER w AS p_lon,
        CASE WHEN is_charging THEN 'charging' WHEN route_id IS NOT NULL THEN 'en_route' ELSE 'idle' END AS activity
      FROM pings WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, event_id));
CREATE VIEW vehicles AS
SELECT truck_id AS vehicle_id, home_depot_id, battery_capacity_kwh, battery_chemistry, payload_capacity_kg FROM trucks
UNION ALL SELECT pod_id, home_depot_id, battery_capacity_kwh, battery_chemistry, payload_capacity_kg FROM pods;
CREATE VIEW last_pings AS SELECT * FROM pings QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, event_id DESC) = 1;
CREATE VIEW weather AS
SELECT region, observed_at AS hour, min(lower(trim(weather_condition))) AS condition, avg(air_temp_c) AS air_temp_c
FROM weather_hourly GROUP BY ALL;
CREATE VIEW grid AS
SELECT price_zone, CAST(datetime_hour AS TIMESTAMP) AS hour, avg(price_sek_per_kwh) AS price, avg(carbon_intensity_gco2_per_kwh) AS carbon
FROM grid_hourly GROUP BY ALL;
CREATE VIEW leg_weather AS
SELECT l.*, coalesce(f.consumption_factor, 1.0) AS factor, coalesce(f.rolling_resistance, 1.0) AS rolling, d.region
FROM ledger l LEFT JOIN depots d ON l.origin_depot_id = d.depot_id
LEFT JOIN weather w ON w.region = d.region AND w.hour = date_trunc('hour', l.dispatched_at) LEFT JOIN weather_mapping f ON f.name = w.condition;
CREATE VIEW leg_energy AS
SELECT l.*, cargo_weight_kg / greatest(coalesce(payload_capacity_kg, 26000), 1) AS load_ratio,
  planned_distance_km * 1.05 * (1 + 0.45 * cargo_weight_kg / greatest(coalesce(payload_capacity_kg, 26000), 1)) * factor AS expected_kwh
FROM leg_weather l LEFT JOIN vehicles USING (vehicle_id);
CREATE VIEW spots AS
SELECT p.vehicle_id, p.ts, p.soc_pct, p.is_charging, p.route_id, battery_capacity_kwh * state_of_health_pct / 100 AS usable,
  coalesce(l.dest_depot_id, v.home_depot_id) AS depot
FROM last_pings p LEFT JOIN vehicles v USING (vehicle_id)
LEFT JOIN (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY dispatched_at DESC, dispatch_id DESC) = 1) l USING (vehicle_id);
CREATE VIEW edges AS
SELECT route_id, origin AS from_depot, dest AS to_depot, distance_km FROM routes
UNION SELECT route_id, dest, origin, distance_km FROM routes;
CREATE VIEW reachable AS
SELECT vehicle_id, from_depot, route_id, to_depot, distance_km, usable * soc_pct / 100 / 1.400175 AS range_km
FROM (SELECT vehicle_id, depot AS from_depot, usable, soc_pct FROM spots) JOIN edges USING (from_depot)
WHERE distance_km * 1.400175 <= usable * soc_pct / 100;
