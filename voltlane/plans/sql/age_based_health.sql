-- Days in service at 2025-01-06 and the age-based baseline health per vehicle.
WITH v AS (
    SELECT truck_id AS vehicle_id, vehicle_type, purchase_date AS since, initial_state_of_health_pct, 'truck' AS fam FROM trucks
    UNION ALL
    SELECT pod_id, vehicle_type, deployment_date, initial_state_of_health_pct, 'pod' FROM pods
), d AS (
    SELECT *, greatest(0, DATE '2025-01-06' - CAST(timezone('UTC', since) AS DATE)) AS days FROM v
), b AS (
    SELECT *, CASE WHEN fam = 'pod' THEN least(100.0, greatest(92.0, 100.0 - 0.003 * days))
                   ELSE least(100.0, greatest(85.0, 100.0 - 0.005 * days)) END AS baseline_soh
    FROM d
)
SELECT vehicle_id, vehicle_type, CAST(days AS BIGINT) AS days_in_service, baseline_soh, initial_state_of_health_pct,
       initial_state_of_health_pct - baseline_soh AS gap
FROM b
