SELECT p.vehicle_id, ts, soc_pct, state_of_health_pct, energy_kwh, cumulative_distance_km, latitude, longitude, dispatch_id AS open_dispatch_id
FROM last_pings p LEFT JOIN (SELECT vehicle_id, dispatch_id FROM ledger WHERE actual_arrival_at IS NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY dispatched_at DESC, dispatch_id DESC) = 1) USING (vehicle_id)
