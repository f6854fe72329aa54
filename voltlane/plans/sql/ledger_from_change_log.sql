-- Ledger from the change log alone: highest change_seq, then later changed_at, then ARRIVED.
SELECT dispatch_id, shipment_id, customer_id, vehicle_id, vehicle_type, route_id, origin_depot_id,
       dest_depot_id, planned_distance_km, cargo_weight_kg, dispatched_at, promised_arrival_at,
       actual_arrival_at, delivered_on_time, is_deadhead, change_seq, change_type
FROM (
    SELECT *, row_number() OVER (PARTITION BY dispatch_id
                                 ORDER BY change_seq DESC, changed_at DESC, (change_type = 'ARRIVED') DESC) AS rn
    FROM shipment_changes
) WHERE rn = 1
