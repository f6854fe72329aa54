SELECT vehicle_id, ts AS as_of, depot AS current_depot, soc_pct, n AS reachable,
  CASE WHEN soc_pct IS NULL THEN NULL WHEN soc_pct < 22 THEN 'charge' WHEN hour(ts) < 5 OR hour(ts) >= 21 THEN 'wait' WHEN n > 0 THEN 'dispatch'
    WHEN depot IN (SELECT from_depot FROM edges) AND soc_pct < 90 THEN 'charge' ELSE 'stranded' END AS decision
FROM (SELECT *, (SELECT count(*) FROM reachable r WHERE r.vehicle_id = s.vehicle_id) AS n FROM spots s)
WHERE is_charging IS NOT TRUE AND route_id IS NULL
