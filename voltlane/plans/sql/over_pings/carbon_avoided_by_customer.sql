WITH l AS (SELECT customer_id, cargo_weight_kg / 1000 * planned_distance_km AS tonne_km, expected_kwh, carbon FROM leg_energy e
           LEFT JOIN grid g ON g.price_zone = e.region AND g.hour = date_trunc('hour', dispatched_at) WHERE NOT is_deadhead AND actual_arrival_at IS NOT NULL)
SELECT c.customer_id, any_value(sustainability_reporting_required) AS sustainability_reporting_required, count(l.customer_id) AS legs, coalesce(sum(tonne_km), 0) AS tonne_km,
  coalesce(sum(tonne_km), 0) * any_value(diesel_baseline_gco2_per_tonkm) / 1000 AS baseline_kg, coalesce(sum(expected_kwh), 0) AS expected_kwh,
  coalesce(sum(expected_kwh * carbon), 0) / 1000 AS grid_kg,
  coalesce(sum(tonne_km), 0) * any_value(diesel_baseline_gco2_per_tonkm) / 1000 - coalesce(sum(expected_kwh * carbon), 0) / 1000 AS avoided_kg,
  count(*) FILTER (l.customer_id IS NOT NULL AND carbon IS NULL) AS legs_without_intensity
FROM customers c LEFT JOIN l USING (customer_id) GROUP BY c.customer_id
