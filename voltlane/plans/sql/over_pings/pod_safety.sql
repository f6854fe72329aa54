WITH b AS (SELECT s.event_id, s.vehicle_id, l.body FROM silver s JOIN (SELECT DISTINCT body, json_extract_string(body, '$.event_id') AS event_id FROM telemetry_raw
             WHERE json_valid(body) AND json_type(body) = 'OBJECT') l USING (event_id) WHERE vehicle_type = 'autonomous_pod'),
f AS (SELECT vehicle_id, CAST(body->>'$.safety.disengagement_count' AS BIGINT) AS n, CAST(body->>'$.safety.emergency_stop_triggered' AS BOOLEAN) AS stop,
        CAST(body->>'$.safety.fallback_mode_active' AS BOOLEAN) AS fallback, CAST(body->>'$.safety.teleoperation_active' AS BOOLEAN) AS teleop,
        body->>'$.safety.system_health' AS health, CAST(body->>'$.perception.closest_object_distance_m' AS DOUBLE) AS closest,
        CAST(body->>'$.safety_confidence_score' AS DOUBLE) AS confidence FROM b),
k AS (SELECT vehicle_id, coalesce(sum(d_km), 0) AS km FROM steps GROUP BY 1)
SELECT vehicle_id, count(*) AS messages, CAST(coalesce(sum(n), 0) AS BIGINT) AS disengagements, coalesce(any_value(km), 0) AS km,
  coalesce(sum(n), 0) * 1000 / nullif(any_value(km), 0) AS per_1000km, count(*) FILTER (stop) AS emergency_stops,
  count(*) FILTER (fallback) / nullif(count(fallback), 0) AS fallback_share, count(*) FILTER (teleop) / nullif(count(teleop), 0) AS teleop_share,
  count(*) FILTER (health = 'degraded') / nullif(count(health), 0) AS degraded_share, min(closest) AS min_closest_m, avg(confidence) AS mean_confidence
FROM f LEFT JOIN k USING (vehicle_id) GROUP BY vehicle_id
