SELECT customer_id, coalesce(finished, 0) AS finished, coalesce(on_time, 0) AS on_time, 100.0 * on_time / nullif(finished, 0) AS otif_pct,
  sla_otif_target_pct AS target_pct, 100.0 * on_time / nullif(finished, 0) < sla_otif_target_pct AS breach
FROM (SELECT customer_id, count(delivered_on_time) AS finished, count(*) FILTER (delivered_on_time) AS on_time FROM ledger WHERE NOT is_deadhead GROUP BY ALL)
FULL JOIN customers USING (customer_id)
