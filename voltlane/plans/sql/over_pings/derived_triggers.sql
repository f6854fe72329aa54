WITH t AS (SELECT *, list_filter(coalesce(alert_codes, []), lambda c: c IN ('brake_fault', 'tyre_pressure_low', 'coolant_temp_high', 'charging_system_fault', 'lamp_failure', 'low_state_of_charge')) AS latched
           FROM pings WHERE trigger_type = 'TIMER' QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY event_id DESC) = 1),
l AS (SELECT *, lag(event_id) OVER w AS p, lag(route_id) OVER w AS p_route, coalesce(lag(is_charging) OVER w, false) AS p_on, lag(latched) OVER w AS p_latched,
        coalesce(is_charging, false) AS is_on, vehicle_type = 'human_driven' AS truck FROM t WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)),
k AS (SELECT vehicle_id, ts, unnest([CASE WHEN p_route IS NULL AND route_id IS NOT NULL THEN 'IGNITION_ON' END, CASE WHEN p_route IS NULL AND route_id IS NOT NULL AND truck THEN 'DRIVER_LOGIN' END,
  CASE WHEN p_route IS NOT NULL AND route_id IS NULL THEN 'IGNITION_OFF' END, CASE WHEN p_route IS NOT NULL AND route_id IS NULL AND truck THEN 'DRIVER_LOGOUT' END,
  CASE WHEN is_on AND NOT p_on THEN 'CHARGING_STARTED' END, CASE WHEN p_on AND NOT is_on THEN 'CHARGING_STOPPED' END,
  CASE WHEN len(list_filter(latched, lambda c: NOT list_contains(p_latched, c))) > 0 THEN 'TELL_TALE' END]) AS trigger_type FROM l WHERE p IS NOT NULL)
SELECT * FROM k WHERE trigger_type IS NOT NULL
