-- Reads charging costs per session as table costs.
WITH on_leg AS (SELECT p.vehicle_id, p.ts, p.event_id, p.d_kwh, l.dispatch_id IS NOT NULL AS found, l.customer_id
  FROM steps p LEFT JOIN ledger l ON l.vehicle_id = p.vehicle_id AND dispatched_at <= p.ts AND (actual_arrival_at IS NULL OR p.ts <= actual_arrival_at)
  QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY dispatched_at DESC, dispatch_id DESC) = 1),
used AS (SELECT *, CASE WHEN found THEN customer_id ELSE lag(customer_id) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) END AS payer FROM on_leg),
windows AS (SELECT *, lag(start_ts) OVER (PARTITION BY vehicle_id ORDER BY start_ts, session_id) AS after_ts FROM costs),
replaced AS (SELECT w.vehicle_id, w.session_id, payer, sum(d_kwh) AS kwh FROM windows w
  JOIN used u ON u.vehicle_id = w.vehicle_id AND u.ts <= start_ts AND (after_ts IS NULL OR u.ts > after_ts) WHERE d_kwh > 0 GROUP BY ALL),
shares AS (SELECT *, kwh / sum(kwh) OVER (PARTITION BY vehicle_id, session_id) AS part FROM replaced)
SELECT payer AS customer_id, count(*) AS sessions, coalesce(sum(kwh), 0) AS driven_kwh, sum(grid_kwh * coalesce(part, 1)) AS grid_kwh,
  sum(cost_sek * coalesce(part, 1)) AS cost_sek, sum(co2_g * coalesce(part, 1)) AS co2_g
FROM costs LEFT JOIN shares USING (vehicle_id, session_id) GROUP BY payer
