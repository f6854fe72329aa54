WITH v AS (SELECT vehicle_id, home_depot_id, least(max_charger_power_kw, battery_capacity_kwh * coalesce(s.max_charge_rate_c, n.max_charge_rate_c)) AS limit_kw
           FROM vehicles LEFT JOIN depots ON home_depot_id = depot_id LEFT JOIN battery_specs s ON s.name = battery_chemistry
           CROSS JOIN (SELECT max_charge_rate_c FROM battery_specs WHERE name = 'NMC') n)
SELECT vehicle_id, home_depot_id, limit_kw, name AS charger_type, power_kw, power_kw >= 100 AS is_fast FROM v CROSS JOIN charger_types
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY power_kw <= limit_kw DESC, CASE WHEN power_kw <= limit_kw THEN -power_kw ELSE power_kw END) = 1
