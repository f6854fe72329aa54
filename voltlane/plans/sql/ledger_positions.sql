-- Every ledger row with its position in (dispatched_at, dispatch_id) order.
SELECT row_number() OVER (ORDER BY dispatched_at, dispatch_id) AS position, dispatch_id, dispatched_at, vehicle_id
FROM shipment_ledger
