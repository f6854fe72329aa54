WITH o AS (SELECT customer_id, sla_otif_target_pct AS target_pct, 100.0 * count(*) FILTER (delivered_on_time) / nullif(count(delivered_on_time), 0) AS otif_pct
           FROM customers FULL JOIN (SELECT * FROM ledger WHERE NOT is_deadhead) USING (customer_id) GROUP BY customer_id, sla_otif_target_pct)
SELECT customer_id, target_pct, otif_pct, otif_pct < target_pct AS breach, name AS tier,
  CASE WHEN name IS NOT NULL AND otif_pct < target_pct THEN penalty_rate WHEN name IS NOT NULL AND otif_pct >= target_pct THEN 0 END AS penalty_rate
FROM o LEFT JOIN sla_tiers ON otif_target <= target_pct QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY otif_target DESC NULLS LAST, name DESC) = 1
