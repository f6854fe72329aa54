-- Current ledger: per dispatch_id the first candidate by arrival known, change images before
-- snapshot rows, higher change_seq, later changed_at, then column values.
WITH cand AS (
    SELECT dispatch_id, shipment_id, customer_id, vehicle_id, vehicle_type, route_id, origin_depot_id,
           dest_depot_id, planned_distance_km, cargo_weight_kg, dispatched_at, promised_arrival_at,
           actual_arrival_at, delivered_on_time, is_deadhead, 1 AS src, 0 AS seq, 0 AS changed
    FROM shipment_ledger
    UNION ALL
    SELECT dispatch_id, shipment_id, customer_id, vehicle_id, vehicle_type, route_id, origin_depot_id,
           dest_depot_id, planned_distance_km, cargo_weight_kg, dispatched_at, promised_arrival_at,
           actual_arrival_at, delivered_on_time, is_deadhead, 0, change_seq, epoch_us(changed_at)
    FROM shipment_changes
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY dispatch_id
        ORDER BY (actual_arrival_at IS NULL), src, seq DESC, changed DESC,
                 shipment_id NULLS FIRST, customer_id NULLS FIRST, vehicle_id NULLS FIRST,
                 vehicle_type NULLS FIRST, route_id NULLS FIRST, origin_depot_id NULLS FIRST,
                 dest_depot_id NULLS FIRST, planned_distance_km NULLS FIRST, cargo_weight_kg NULLS FIRST,
                 dispatched_at NULLS FIRST, promised_arrival_at NULLS FIRST, actual_arrival_at NULLS FIRST,
                 delivered_on_time NULLS FIRST, is_deadhead NULLS FIRST) AS rn
    FROM cand
)
SELECT dispatch_id, shipment_id, customer_id, vehicle_id, vehicle_type, route_id, origin_depot_id,
       dest_depot_id, planned_distance_km, cargo_weight_kg, dispatched_at, promised_arrival_at,
       actual_arrival_at, delivered_on_time, is_deadhead
FROM ranked WHERE rn = 1
